from __future__ import annotations

import hashlib

import pytest

from keelson.llm import warc


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(warc, "BLOCK_LINES", 7)


def expected(rows):
    texts = [(i, (h or "").encode()) for i, _, h in rows]
    for page_id, payload in texts:
        same = [i for i, p in texts if p == payload and i is not None]
        first = min(same) if len(payload) >= 100 and same else None
        revisit = first is not None and first != page_id
        yield page_id, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if revisit else "response", first if revisit else None


def test_every_page_is_read_back(spark, shared_folder, small_blocks):
    rows = [(i, f"https://h{i % 5}.example.org/p/{i % 40}?q#f{i}", f"<p>{i % 30}</p>" * 40) for i in range(120)]
    rows += [(200, None, None), (201, "", ""), (202, "a b\r\nX: y", "short"), (203, "http://x.example/é", "\r\n\r\né" * 90)]
    rows += [(204, "http://x.example/é", "\r\n\r\né" * 90), (None, "u", "\U0001f600" * 50)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = f"{shared_folder}/archive"
    warc.write_index(warc.write_archives(pages, folder), folder)
    key = lambda row: str(row)
    found = warc.lookup(pages.select("url"), folder).drop("url")
    assert sorted(map(tuple, found.collect()), key=key) == sorted(expected(rows), key=key)

    wanted = spark.createDataFrame([("http://H3.example.org/p/3?q",), ("https://h3.example.org/none",)], "url string")
    some = warc.lookup(wanted, folder, payloads=True).collect()
    assert sorted(r.page_id for r in some) == [3, 43, 83]
    assert all(r.payload.decode() == rows[r.page_id][2] for r in some if r.record_type == "response")


def test_no_pages(spark, shared_folder):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    folder = f"{shared_folder}/empty"
    warc.write_index(warc.write_archives(pages, folder), folder)
    assert warc.lookup(pages.select("url"), folder).count() == 0
