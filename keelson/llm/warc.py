"""Write web pages as WARC archives and read them back through a two-level capture index.

Archives hold one gzip member per record, so a record can be read alone. The
index sorts captures by URL key (host names reversed) into compressed blocks;
beside each index file lies a sparse directory with the first key of every
block. A lookup searches the file list, then the directory, then one block, and
reads only the bytes of the records it wants.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.session import run_dir

#: Shorter payloads are always stored, as a reference would save nothing.
LEAST_REVISIT_BYTES = 100
ARCHIVE_BYTES = 1 << 30
BLOCK_LINES = 3000
#: Time of capture written where the pages have none.
UNDATED = "1970-01-01T00:00:00Z"

CAPTURE = "key string, file string, offset long, length long"
RECORD = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"
RECORD_SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload", pa.binary()),
    ]
)


def url_key(url: Column) -> Column:
    """Sort key of a URL: host names from the last to the first, then port, path and query.

    Scheme and fragment are left out, blanks and control signs are escaped; a
    null URL has the empty key.
    """
    clean = F.regexp_replace(F.coalesce(url.cast("string"), F.lit("")), r"[\x00-\x20\x7f]", "%20")
    bare = F.regexp_replace(F.regexp_replace(clean, r"#.*$", ""), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#@]*@)?", "")
    host = F.regexp_extract(bare, r"^[^/:?]*", 0)
    names = F.array_join(F.reverse(F.split(F.lower(host), r"\.")), ",")
    rest = F.substring(bare, F.length(host) + 1, F.length(bare))
    return F.when(clean == "", "").otherwise(F.concat(names, F.lit(")"), rest))


def with_record_types(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) with columns digest and refers_to.

    refers_to is the smallest page_id with the same payload of at least
    LEAST_REVISIT_BYTES; null for that page itself and for shorter payloads.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    hashed = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), payload.alias("html"), F.sha2(payload, 256).alias("digest")
    )
    repeated = (
        hashed.where(F.octet_length("html") >= LEAST_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1")
        .select("digest", "first")
    )
    refers = F.when(F.coalesce(F.col("first") != F.col("page_id"), F.col("first").isNotNull()), F.col("first"))
    return hashed.join(repeated, "digest", "left").select("page_id", "url", "html", "digest", refers.alias("refers_to"))


def _headers(lines: list[tuple[str, object]]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in lines).encode("utf-8") + b"\r\n"


def record_bytes(page_id, url: str, payload: bytes, digest: str, refers_to, date: str = UNDATED) -> bytes:
    """One WARC record. A revisit keeps the HTTP headers and refers to the record that has the payload."""
    size = [("Content-Type", "text/html; charset=utf-8"), ("Content-Length", len(payload))]
    content = b"HTTP/1.1 200 OK\r\n" + _headers(size)
    kind = [("WARC-Type", "response")]
    if refers_to is not None:
        kind = [
            ("WARC-Type", "revisit"),
            ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            ("WARC-Refers-To", f"<urn:page:{refers_to}>"),
        ]
    else:
        content += payload
    safe = "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url)
    about = [
        *kind,
        ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
        ("WARC-Date", date),
        ("WARC-Target-URI", safe),
        ("WARC-Payload-Digest", f"sha256:{digest}"),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(content)),
    ]
    return b"WARC/1.1\r\n" + _headers(about) + content + b"\r\n\r\n"


def _parsed(block: bytes) -> tuple[dict[str, str], bytes]:
    head, _, content = block.partition(b"\r\n\r\n")
    lines = head.decode("utf-8").split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines), content


def _page(urn: str | None) -> int | None:
    number = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number else None


def read_record(member: bytes) -> dict:
    """The fields of one compressed record; digest and size are those of the full payload."""
    about, content = _parsed(gzip.decompress(member))
    content = content[: int(about["Content-Length"])]
    http, payload = _parsed(content)
    stored = about["WARC-Type"] == "response"
    return {
        "page_id": _page(about["WARC-Record-ID"]),
        "url": about["WARC-Target-URI"],
        "payload_bytes": len(payload) if stored else int(http["Content-Length"]),
        "payload_digest": hashlib.sha256(payload).hexdigest()
        if stored
        else about["WARC-Payload-Digest"].removeprefix("sha256:"),
        "record_type": about["WARC-Type"],
        "refers_to": _page(about.get("WARC-Refers-To")),
        "payload": payload if stored else None,
    }


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of ``pages`` below ``folder`` and return its captures (key, file, offset, length).

    Each task writes files of its own name. The captures are kept as a table, so
    a file of a task that failed and ran again is never read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(f"{path}/archives", recursive=True)
        out, name, at = None, "", 0
        for batch in batches:
            places = []
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "html", "digest", "refers_to"))):
                page_id, url, text, digest, refers_to = (value.as_py() for value in row)
                if out is None or at >= ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name, at = f"archives/{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                member = gzip.compress(
                    record_bytes(page_id, url or "", text.encode("utf-8"), digest, refers_to), 6, mtime=0
                )
                out.write(member)
                places.append((name, at, len(member)))
                at += len(member)
            columns = [batch.column("key"), *map(pa.array, zip(*places))]
            if places:
                yield pa.RecordBatch.from_arrays(columns, ["key", "file", "offset", "length"])
        if out:
            out.close()

    keyed = with_record_types(pages).withColumn("key", url_key(F.col("url")))
    keyed.mapInArrow(run, CAPTURE).write.parquet(f"{folder}/captures")
    return pages.sparkSession.read.schema(CAPTURE).parquet(f"{folder}/captures")


def write_index(captures: DataFrame, folder: str) -> None:
    """Sort ``captures`` into index files of compressed blocks, each with its directory, below ``folder``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(f"{path}/index", recursive=True)
        name, directory, lines, last, at = f"index/{uuid.uuid4().hex}", [], [], "", 0

        with store.open_output_stream(f"{path}/{name}.blocks", compression=None) as out:

            def close_block(at: int) -> int:
                block = zlib.compress(json.dumps(lines).encode())
                directory.append((lines[0][0], at, len(block)))
                out.write(block)
                lines.clear()
                return at + len(block)

            for batch in batches:
                for line in zip(*(batch.column(c).to_pylist() for c in ("key", "file", "offset", "length"))):
                    lines.append(line)
                    last = line[0]
                    if len(lines) == BLOCK_LINES:
                        at = close_block(at)
            if lines:
                close_block(at)
        if directory:
            with store.open_output_stream(f"{path}/{name}.directory", compression=None) as out:
                out.write(json.dumps(directory).encode())
            yield pa.RecordBatch.from_pylist([{"first": directory[0][0], "last": last, "name": name}])

    ordered = captures.repartitionByRange("key", "file", "offset").sortWithinPartitions("key", "file", "offset")
    ordered.mapInArrow(run, "first string, last string, name string").write.parquet(f"{folder}/index-files")


def _read(store: fs.FileSystem, path: str, offset: int, length: int) -> bytes:
    with store.open_input_file(path) as file:
        return file.read_at(length, offset)


def lookup(urls: DataFrame, folder: str, payloads: bool = False) -> DataFrame:
    """The records below ``folder`` of all captures of the URLs in the first column of ``urls``.

    Each record is returned once, however often a URL is repeated. The list of
    index files, one entry per file, is sent to every task; directories and
    blocks are read where they are needed. A URL with very many captures spans
    many blocks, which are read by different tasks. With ``payloads`` the stored
    bytes are returned too (null for revisits).
    """
    spark = urls.sparkSession
    listed = spark.read.schema("first string, last string, name string").parquet(f"{folder}/index-files")
    files = sorted((r["first"], r["last"], r["name"]) for r in listed.collect())
    ends = [last for _, last, _ in files]

    def find_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)

        @lru_cache(maxsize=4)
        def directory(name: str) -> tuple[list[str], list]:
            with store.open_input_file(f"{path}/{name}.directory") as file:
                blocks = json.loads(file.read())
            return [first for first, *_ in blocks], blocks

        for batch in batches:
            found = []
            for key in batch.column("key").to_pylist():
                for first, _, name in files[bisect_left(ends, key) :]:
                    if first > key:
                        break
                    firsts, blocks = directory(name)
                    for _, offset, length in blocks[max(0, bisect_left(firsts, key) - 1) : bisect_right(firsts, key)]:
                        found.append({"key": key, "name": name, "offset": offset, "length": length})
            if found:
                yield pa.RecordBatch.from_pylist(found)

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        fields = RECORD_SCHEMA if payloads else RECORD_SCHEMA.remove(len(RECORD_SCHEMA) - 1)

        @lru_cache(maxsize=1)
        def block(name: str, offset: int, length: int) -> tuple[list[str], list]:
            lines = json.loads(zlib.decompress(_read(store, f"{path}/{name}.blocks", offset, length)))
            return [line[0] for line in lines], lines

        archive = lru_cache(maxsize=16)(lambda name: store.open_input_file(f"{path}/{name}"))
        for batch in batches:
            records = []
            for key, *at in zip(*(batch.column(c).to_pylist() for c in ("key", "name", "offset", "length"))):
                keys, lines = block(*at)
                for _, name, offset, length in lines[bisect_left(keys, key) : bisect_right(keys, key)]:
                    records.append(read_record(archive(name).read_at(length, offset)))
                    if len(records) == 500:
                        yield pa.RecordBatch.from_pylist(records, fields)
                        records = []
            if records:
                yield pa.RecordBatch.from_pylist(records, fields)

    keys = urls.select(url_key(urls[urls.columns[0]]).alias("key")).distinct()
    blocks = keys.sortWithinPartitions("key").mapInArrow(find_blocks, "key string, name string, offset long, length long")
    # The rows are small but stand for much to read, so their number of tasks is set here, not by their size.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    grouped = blocks.repartition(tasks, "name", "offset").sortWithinPartitions("name", "offset", "key")
    return grouped.mapInArrow(read_records, RECORD + (", payload binary" if payloads else ""))


def run_archive(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Archive all pages under ``root``, index the captures and read every record back."""
    pages = spark.read.parquet(f"{root}/pages.parquet")
    folder = folder or run_dir(spark, "web-archive")
    write_index(write_archives(pages, folder), folder)
    return lookup(pages.select("url"), folder)
