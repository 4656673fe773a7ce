"""Filter web captures by dated URL lists as they stood when each page was fetched.

A list is a log of dated entries that add or remove a pattern: a host name,
which covers its subdomains, or a host name with the start of a path. The log
becomes intervals of validity, and every capture is joined to the intervals of
its host names and paths that hold at its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def _split_url(url: Column) -> tuple[Column, Column]:
    """Host names and path folders of a URL or pattern, in lower case and as written."""
    bare = F.regexp_replace(
        F.regexp_replace(F.trim(F.coalesce(url, F.lit(""))), r"[?#].*$", ""),
        r"^[A-Za-z][A-Za-z0-9+.-]*://([^/@]*@)?",
        "",
    )
    host = F.regexp_replace(F.regexp_extract(F.lower(bare), r"^[^/:]*", 0), r"\.$", "")
    path = F.regexp_replace(bare, r"^[^/]*/?", "")
    return F.split(host, r"\."), F.array_remove(F.split(path, "/"), "")


def pattern_key(pattern: Column) -> Column:
    """A pattern in the form that ``url_keys`` looks up; empty if it names no host."""
    names, folders = _split_url(pattern)
    return F.concat_ws("/", F.array_join(names, "."), folders)


def url_keys(url: Column, depth: int) -> Column:
    """All patterns of up to ``depth`` folders that cover a URL: its host names from any name on, and each with the start of the path."""
    names, folders = _split_url(url)
    hosts = F.transform(
        F.sequence(F.lit(1), F.size(names)),
        lambda i: F.array_join(F.slice(names, i, F.size(names)), "."),
    )
    deepest = F.least(F.size(folders), F.lit(depth))
    starts = F.transform(F.sequence(F.lit(0), deepest), lambda n: F.slice(folders, F.lit(1), n))
    keys = F.transform(hosts, lambda host: F.transform(starts, lambda start: F.concat_ws("/", host, start)))
    return F.array_distinct(F.flatten(keys))


def validity(entries: DataFrame) -> DataFrame:
    """Intervals (list, action, key, valid_from, valid_to) from dated ``entries``.

    ``entries`` has columns list, pattern, action, at and listed. An entry with
    listed true adds the pattern to the list with its action from then on, one
    with listed false removes it; a later entry for the same pattern replaces an
    earlier one. valid_to is exclusive, null for an interval that still holds.
    Of entries at the same time, removals count first and then "allow" last.
    Entries without a pattern, action or time are left out; repeats count once.
    """
    keyed = (
        entries.select("list", pattern_key(F.col("pattern")).alias("key"), "action", "at", "listed")
        .where("key <> '' and at is not null and (action is not null or not listed)")
        .distinct()
    )
    order = Window.partitionBy("list", "key").orderBy("at", "listed", F.desc("action"))
    return (
        keyed.withColumn("valid_to", F.lead("at").over(order))
        .where("listed and (valid_to is null or valid_to > at)")
        .select("list", "action", "key", F.col("at").alias("valid_from"), "valid_to")
    )


def judge(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` (page_id, url, fetched_at) with the verdict of the lists at fetch time.

    The longest pattern that covers a URL decides, on a tie "allow"; blocked is
    true if its action is "block". decided_by, list and valid_from name the
    deciding entry and are null where none held. Captures with equal URL and time are
    judged once. A capture without a URL or time is not blocked. Repeated rows stay repeated.
    """
    asked = captures.select("url", "fetched_at").where("url is not null and fetched_at is not null").distinct()
    held = (F.col("fetched_at") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))
    )
    intervals = validity(entries)
    depth = intervals.agg(F.max(F.size(F.split("key", "/")) - 1)).first()[0] or 0
    keyed = asked.select("*", F.explode(url_keys(F.col("url"), depth)).alias("key"))
    rank = F.struct(
        F.length("key").alias("length"), (F.col("action") == "allow").alias("allowed"), "key", "action", "list", "valid_from"
    )
    verdicts = (
        keyed.join(intervals, "key")
        .where(held)
        .groupBy("url", "fetched_at")
        .agg(F.max(rank).alias("best"))
        .select("url", "fetched_at", "best")
    )
    return captures.select("page_id", "url", "fetched_at").join(verdicts, ["url", "fetched_at"], "left").select(
        "page_id",
        "url",
        "fetched_at",
        F.coalesce(F.col("best.action") == "block", F.lit(False)).alias("blocked"),
        F.col("best.key").alias("decided_by"),
        F.col("best.list").alias("list"),
        F.col("best.valid_from").alias("valid_from"),
    )
