"""Batch load jobs: written tables against reference SQL, quarantine and counts."""

from __future__ import annotations

import pytest

from keelson.jobs import delivery, movies, music, race_control, racing, sales, store
from keelson.plans import movies as movie_plans
from oracle import assert_matches_sql, duck

CASES = [
    (delivery.run_clean_orders, delivery.CLEAN_ORDERS_SQL),
    (sales.run_load_orders, sales.LOAD_ORDERS_SQL),
    (store.run_load_orders, store.LOAD_ORDERS_SQL),
    (movies.run_load_catalogue, movie_plans.FINAL_SQL),
    (music.run_load_responses, music.LOAD_RESPONSES_SQL),
    (racing.run_load_timing, racing.LOAD_TIMING_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__module__ + "." + c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, run, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(run(spark, root), root, sql)


def test_delivery_counts_add_up_and_rerun_is_stable(spark, odd, tmp_path):
    out = str(tmp_path / "clean")
    first = delivery.load(spark, odd, out)
    rows_first = sorted(spark.read.parquet(first.output).collect())
    second = delivery.load(spark, odd, out)
    assert sorted(spark.read.parquet(second.output).collect()) == rows_first
    total = duck(odd).execute("SELECT count(*) FROM delivery_orders").fetchone()[0]
    assert first.read == total
    bad = spark.read.parquet(first.quarantine)
    assert bad.where("reason IS NULL").count() == 0
    assert first.quarantined == bad.count()
    assert first.written == spark.read.parquet(first.output).select("order_id").distinct().count()


def test_store_quarantine_and_table_partition_the_input(spark, odd, tmp_path):
    rep = store.load(spark, odd, str(tmp_path / "store"))
    assert rep.read == rep.quarantined + rep.written
    reasons = {r.reason for r in spark.read.parquet(rep.quarantine).select("reason").distinct().collect()}
    assert reasons <= {"order_date does not parse day-first", "ship_date does not parse day-first",
                       "quantity is not positive"}


def test_racing_rerun_replaces_its_season_and_keeps_the_others(spark, sf001, tmp_path):
    tables = ["race_laps", "car_samples", "car_positions"]

    def write_input(name, keys):
        root = str(tmp_path / name)
        spark.read.parquet(f"{sf001}/race_events.parquet").write.parquet(f"{root}/race_events.parquet")
        wanted = spark.createDataFrame(keys, "season long, round_number long")
        for table in tables:
            rows = spark.read.parquet(f"{sf001}/{table}.parquet")
            few = rows.drop("season", "round_number").limit(20)
            few.crossJoin(wanted).select(rows.columns).write.parquet(f"{root}/{table}.parquet")
        return root

    # Season 1900 is not in the calendar, so its rows go to quarantine.
    first = write_input("first", [(1900, 1), (2015, 1), (2016, 1), (2016, 2)])
    out = str(tmp_path / "seasons")
    paths = racing.load(spark, first, out)
    paths = racing.load(spark, write_input("second", [(2016, 2)]), out)
    rounds = lambda path: {tuple(r) for r in spark.read.parquet(path).select("season", "round_number").distinct().collect()}
    assert rounds(paths["sessions"]) == {(1900, 1), (2015, 1), (2016, 2)}
    for name in ("laps", "car_samples", "positions"):
        assert rounds(paths[name]) | rounds(f"{out}/quarantine/{name}") == {(1900, 1), (2015, 1), (2016, 2)}


@pytest.mark.parametrize("job,table", [(sales, "model_orders"), (store, "store_orders"), (delivery, "delivery_orders")])
def test_input_without_rows_gives_an_empty_table(spark, sf001, tmp_path, job, table):
    root = str(tmp_path / "none")
    spark.read.parquet(f"{sf001}/{table}.parquet").where("false").write.parquet(f"{root}/{table}.parquet")
    report = job.load(spark, root, str(tmp_path / "out"))
    assert (report.read, report.quarantined, report.written) == (0, 0, 0)


@pytest.mark.parametrize("job", [racing.run_load_timing, race_control.run_load_session_data])
def test_racing_tables_without_rows_give_an_empty_index(spark, sf001, tmp_path, job):
    tables = ["race_laps", "car_samples", "car_positions", *[source for source, _ in race_control.SOURCES.values()]]
    spark.read.parquet(f"{sf001}/race_events.parquet").write.parquet(f"{tmp_path}/in/race_events.parquet")
    for table in tables:
        spark.read.parquet(f"{sf001}/{table}.parquet").where("false").write.parquet(f"{tmp_path}/in/{table}.parquet")
    found, whole = job(spark, f"{tmp_path}/in", f"{tmp_path}/out"), job(spark, sf001, f"{tmp_path}/whole")
    assert found.count() == 0 and found.schema == whole.schema


def test_racing_rerun_of_the_same_input_changes_nothing(spark, sf001, tmp_path):
    out = str(tmp_path / "timing")
    paths = racing.load(spark, sf001, out)
    before = spark.read.parquet(paths["laps"]).count()
    racing.load(spark, sf001, out)
    assert spark.read.parquet(paths["laps"]).count() == before
