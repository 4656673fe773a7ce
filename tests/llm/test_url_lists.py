from __future__ import annotations

from datetime import datetime

from keelson.llm.url_lists import judge

day = lambda n: datetime(2024, 1, n)


def test_verdict_is_that_of_the_fetch_time(spark):
    entries = spark.createDataFrame(
        [
            ("l", "Bad.example", "block", day(5), True),
            ("l", "bad.example", None, day(10), False),
            ("l", "bad.example/good", "allow", day(7), True),
            ("m", "http://tie.example/", "block", day(1), True),
            ("n", "tie.example", "allow", day(1), True),
            ("n", None, "block", day(1), True),
            ("n", "later.example", "block", None, True),
            ("l", "Bad.example", "block", day(5), True),
            ("l", "deep.example/2024/05/12/news/one-page", "block", day(1), True),
        ],
        "list string, pattern string, action string, at timestamp, listed boolean",
    )
    rows = [
        (1, "https://www.bad.example:80/x?y#z", day(4), False, None),
        (2, "https://www.bad.example/x", day(5), True, "bad.example"),
        (3, "https://bad.example/x", day(10), False, None),
        (4, "https://bad.example/good/page", day(8), False, "bad.example/good"),
        (5, "https://bad.example/good/page", day(6), True, "bad.example"),
        (6, "http://notbad.example/", day(6), False, None),
        (7, "http://tie.example/a", day(6), False, "tie.example"),
        (10, "http://www.deep.example/2024/05/12/news/one-page/2?x", day(6), True, "deep.example/2024/05/12/news/one-page"),
        (11, "http://deep.example/2024/05/12/news/other-page", day(6), False, None),
        (8, None, day(6), False, None),
        (9, "http://bad.example", None, False, None),
        (9, "http://bad.example", None, False, None),
        (None, "", day(6), False, None),
    ]
    captures = spark.createDataFrame([r[:3] for r in rows], "page_id long, url string, fetched_at timestamp")
    found = [(r.page_id, r.url, r.fetched_at, r.blocked, r.decided_by) for r in judge(captures, entries).collect()]
    assert sorted(found, key=str) == sorted(rows, key=str)
    assert judge(captures.selectExpr("*", "1 as best", "'x' as list"), entries).count() == len(rows)
    assert judge(captures.where("false"), entries).count() == 0
    assert judge(captures, entries.where("false")).where("blocked").count() == 0
