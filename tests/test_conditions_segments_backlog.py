"""Lap conditions, customer segments, crawl backlog and session data against SQL and small cases worked out by hand."""

from __future__ import annotations

import json

import pytest

from keelson.jobs import race_control
from keelson.jobs.store_dump import load_dump
from keelson.plans import crawl_backlog, lap_conditions, segments
from keelson.sources.schemas import CATALOG_RESPONSES, RACE_EVENTS, RACE_LAPS, RACE_TRACK_STATUS, RACE_WEATHER, STORE_ORDERS, TABLES
from oracle import assert_matches_sql

CASES = {
    "conditions": (lap_conditions.run_lap_conditions, lap_conditions.LAP_CONDITIONS_SQL),
    "segments": (segments.run_customer_segments, segments.CUSTOMER_SEGMENTS_SQL),
    "backlog": (crawl_backlog.run_fetch_backlog, crawl_backlog.FETCH_BACKLOG_SQL),
    "session data": (race_control.run_load_session_data, race_control.LOAD_SESSION_DATA_SQL),
}


def table(spark, schema, rows):
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


@pytest.mark.parametrize("case", CASES)
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, case):
    run, sql = CASES[case]
    root = request.getfixturevalue(which)
    assert_matches_sql(run(spark, root), root, sql)


def test_statuses_touching_a_lap_only_at_its_ends_do_not_count(spark):
    keys = [{"season": 2020, "round_number": 1, "session": s} for s in ("Q", "R")]
    laps = [{**k, "driver": "AAA", "lap_number": n, "lap_start_time_us": a, "time_us": b} for k in keys for n, a, b in ((1, 0, 100), (2, 100, 200), (3, 200, 300))]
    status = [{**keys[0], "time_us": t, "status": s} for t, s in ((0, "1"), (100, "4"), (150, "2"), (150, "2"), (160, "4"), (200, "1"))]
    weather = [{**keys[0], "time_us": 50, "air_temp": 20.0}, {**keys[0], "time_us": 200, "track_temp": 30.0}, {**keys[1], "time_us": 301, "air_temp": 9.0}]
    found = lap_conditions.lap_conditions(table(spark, RACE_LAPS, laps), table(spark, RACE_WEATHER, weather), table(spark, RACE_TRACK_STATUS, status))
    got = {(r.session, r.lap_number): (r.air_temp, r.track_temp, r.track_statuses, r.neutralised) for r in found.collect()}
    assert got == {
        ("Q", 1): (None, None, "1", False), ("Q", 2): (20.0, None, "24", True), ("Q", 3): (None, 30.0, "1", False),
        ("R", 1): (None, None, None, False), ("R", 2): (None, None, None, False), ("R", 3): (None, None, None, False),
    }


def test_equal_customers_get_equal_scores(spark):
    sales = {"a": 1.0, "b": 2.0, "c": 2.0, "d": 3.0, "e": 4.0}
    rows = [{"customer_id": c, "order_id": f"o{c}", "order_date": "3/2/2016", "sales": s} for c, s in sales.items()]
    rows += [{"customer_id": "e", "order_id": "late", "order_date": "13/2/2016", "sales": 0.5}, {"customer_id": "x", "order_date": "2016-02-03"}]
    found = {r.customer_id: r.segment for r in segments.customer_segments(table(spark, STORE_ORDERS, rows)).collect()}
    assert found == {"a": "111", "b": "112", "c": "112", "d": "114", "e": "555"}


def test_backlog_lists_missing_pages_albums_and_failures(spark):
    # Replies made up for the test.
    listing = {"endpoint": "artist_albums", "request_key": "x", "album_type": "album", "status_code": 200}
    body = {"limit": 2, "total": 5, "items": [{"id": "a1"}, {"id": "a2"}, {"id": None}]}
    rows = [
        {**listing, "page_offset": 0, "body": json.dumps(body)},
        {**listing, "page_offset": 2, "status_code": 429, "body": "{}"},
        {**listing, "page_offset": 2, "body": '{"limit": 2'},
        {**listing, "request_key": "y", "page_offset": 0, "body": '{"limit": 0, "total": 9}'},
        {"endpoint": "album", "request_key": "a1", "status_code": 200, "body": "{}"},
        {"endpoint": "search", "request_key": "q", "page_offset": 0, "status_code": 500, "body": "{}"},
    ]
    found = {(r.endpoint, r.request_key, r.page_offset): r.attempts for r in crawl_backlog.fetch_backlog(table(spark, CATALOG_RESPONSES, rows)).collect()}
    assert found == {("artist_albums", "x", 2): 2, ("artist_albums", "x", 4): 0, ("album", "a2", None): 0, ("search", "q", 0): 1}


def test_a_rerun_season_replaces_only_itself(spark, tmp_path):
    key = {"session": "R", "driver": "AAA", "team": "t"}

    def load(name, rounds):
        root = f"{tmp_path}/{name}"
        events = [{"season": s, "round_number": 1, "event_name": "e", "event_format": "conventional"} for s in (2020, 2021)]
        table(spark, RACE_EVENTS, events).write.parquet(f"{root}/race_events.parquet")
        for source, _ in race_control.SOURCES.values():
            schema = TABLES[source]
            table(spark, schema, [{**key, "season": s, "round_number": r} for s, r in rounds] * 2).write.parquet(f"{root}/{source}.parquet")
        return {(r.season, r.round_number): (r.valid, r.results, r.messages) for r in race_control.run_load_session_data(spark, root, f"{tmp_path}/out").collect()}

    assert load("first", [(2020, 1), (2021, 1), (2021, 9)]) == {(2020, 1): (True, 1, 1), (2021, 1): (True, 1, 1), (2021, 9): (False, 1, 1)}
    assert load("again", [(2021, 1)]) == {(2020, 1): (True, 1, 1), (2021, 1): (True, 1, 1)}
    assert spark.read.parquet(f"{tmp_path}/out/weather_samples").count() == 2


def test_dump_keeps_text_and_fails_on_a_wrong_number(spark, tmp_path):
    names = ",".join(STORE_ORDERS.names)
    line = '1,o1,3/2/2016,,Second,c1," Zoë ",s,c,"a\r\nb",NA,00501,r,p,cat,sub,"6"" pipe, steel",0.1,2,0.2,-1.5\n'
    (tmp_path / "good.csv").write_bytes(f"{names}\n{line}".encode("latin-1"))
    row = load_dump(spark, f"{tmp_path}/good.csv", f"{tmp_path}/out").first()
    assert (row.customer_name, row.city, row.state, row.postal_code, row.product_name) == (" Zoë ", "a\r\nb", "NA", "00501", '6" pipe, steel')
    assert (row.ship_date, row.sales, row.quantity, row.profit) == (None, 0.1, 2, -1.5)
    (tmp_path / "bad.csv").write_bytes(f"{names}\n{line.replace(',2,0.2', ',two,0.2')}".encode("latin-1"))
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        load_dump(spark, f"{tmp_path}/bad.csv", f"{tmp_path}/out2")
