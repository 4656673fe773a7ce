"""Film reports against their reference SQL, plus stage and rounding rules."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from keelson.plans import movies as m
from keelson.sources.schemas import FILMS
from oracle import assert_matches_sql, duck

CASES = [
    (m.run_row_nulls, m.ROW_NULLS_SQL),
    (m.run_clean, m.CLEAN_SQL),
    (m.run_retained_percent, m.RETAINED_PERCENT_SQL),
    (m.run_profit, m.PROFIT_SQL),
    (m.run_top_profit, m.TOP_PROFIT_SQL),
    (m.run_top_profit_distinct, m.TOP_PROFIT_DISTINCT_SQL),
    (m.run_top_rated, m.TOP_RATED_SQL),
    (m.run_top_foreign, m.TOP_FOREIGN_SQL),
    (m.run_top_directors, m.TOP_DIRECTORS_SQL),
    (m.run_genre_pairs, m.GENRE_PAIRS_SQL),
    (m.run_top_genre_pairs, m.TOP_GENRE_PAIRS_SQL),
    (m.run_by_lead_actors, m.BY_LEAD_ACTORS_SQL),
    (m.run_actor_reviews, m.ACTOR_REVIEWS_SQL),
    (m.run_actor_reviews_overall, m.ACTOR_REVIEWS_OVERALL_SQL),
    (m.run_reviews_by_decade, m.REVIEWS_BY_DECADE_SQL),
    (m.run_votes_by_decade, m.VOTES_BY_DECADE_SQL),
    (m.run_distinct_catalogue, m.DISTINCT_CATALOGUE_SQL),
    (m.run_export, m.EXPORT_SQL),
]


@pytest.mark.parametrize("run,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, which, run, sql):
    root = request.getfixturevalue(which)
    assert_matches_sql(run(spark, root), root, sql)


def test_rounding_is_half_even_on_scaled_value(spark):
    # 1.015 * 100 is just below 101.5; 0.125 * 100 and 2.675 * 100 are exact halves.
    df = spark.createDataFrame([(1_015_000.0,), (125_000.0,), (2_675_000.0,)], "budget double")
    got = [r.b for r in df.select(m.round_half_even(F.col("budget") / 1e6, 2).alias("b")).collect()]
    assert got == [1.01, 0.12, 2.68]


def test_column_profile_counts_nan_as_null(spark, odd):
    raw = m.read_films(spark, odd)
    prof = {r.column_name: r for r in m.column_profile_report(raw).collect()}
    assert [prof[f.name].position for f in FILMS.fields] == list(range(1, 29))
    pdf = duck(odd).execute("SELECT * FROM films").df()
    for f in FILMS.fields:
        r = prof[f.name]
        assert r.data_type == f.dataType.simpleString()
        assert r.rows == len(pdf)
        assert r.nulls == int(pdf[f.name].isna().sum())
        assert math.isclose(r.percent_null, r.nulls / r.rows * 100)


def test_lead_actor_filter_with_names_in_data(spark, sf001):
    p = m.priced_stage(m.read_films(spark, sf001))
    names = [r.actor_1_name for r in p.groupBy("actor_1_name").count()
             .where("actor_1_name IS NOT NULL").orderBy(F.desc("count"), "actor_1_name").limit(3).collect()]
    rows = m.by_lead_actors(p, names + names[:1]).count()
    assert rows == p.where(F.col("actor_1_name").isin(names)).count() > 0
    per = {r.actor_1_name: r for r in m.actor_reviews(p, names).collect()}
    assert set(per) == set(names)
    overall = m.actor_reviews_overall(p, names).collect()[0]
    want = p.where(F.col("actor_1_name").isin(names)).agg(F.avg("num_user_for_reviews")).collect()[0][0]
    assert math.isclose(overall.mean_user_reviews, want)


def test_profit_fit_matches_closed_form(spark, sf001):
    p = m.priced_stage(m.read_films(spark, sf001)).select("budget", "profit").toPandas()
    fit = m.profit_fit(m.priced_stage(m.read_films(spark, sf001))).collect()[0]
    n = len(p)
    xbar, ybar = p.budget.mean(), p.profit.mean()
    sxx = ((p.budget - xbar) ** 2).sum()
    sxy = ((p.budget - xbar) * (p.profit - ybar)).sum()
    syy = ((p.profit - ybar) ** 2).sum()
    slope = sxy / sxx
    s2 = (syy - sxy * sxy / sxx) / (n - 2)
    assert fit.n == n
    assert math.isclose(fit.slope, slope, rel_tol=1e-9)
    assert math.isclose(fit.intercept, ybar - slope * xbar, rel_tol=1e-9, abs_tol=1e-9)
    assert math.isclose(fit.r2, sxy * sxy / (sxx * syy), rel_tol=1e-9)
    assert math.isclose(fit.slope_se, math.sqrt(s2 / sxx), rel_tol=1e-7)
    assert math.isclose(fit.intercept_se, math.sqrt(s2 * (1 / n + xbar * xbar / sxx)), rel_tol=1e-7)


def test_profit_fit_constant_budget_gives_null_r2(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 5.0)], "budget double, profit double")
    r = m.profit_fit(df).collect()[0]
    assert r.n == 3 and r.r2 is None and r.slope is None


def test_top_rated_tail_matches_sql(spark, sf001):
    assert_matches_sql(m.run_top_rated_tail(spark, sf001), sf001, m.TOP_RATED_TAIL_SQL)
    ranks = [r.rank for r in m.run_top_rated_tail(spark, sf001).collect()]
    assert ranks == sorted(ranks) and len(ranks) <= 10


def test_default_actors_lead_most_rows(spark):
    led = {"Bo": 2, "Al": 2, "Cy": 2, "Di": 3, None: 9}  # made up for the test
    rows = [(name, "t", 2000, 1, 1) for name, n in led.items() for _ in range(n)]
    p = spark.createDataFrame(rows, "actor_1_name string, movie_title string, title_year long, num_critic_for_reviews long, num_user_for_reviews long")
    assert sorted(r.actor_1_name for r in m.by_lead_actors(p).collect()) == ["Al", "Al", "Bo", "Bo", "Di", "Di", "Di"]
