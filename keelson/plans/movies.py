"""Film catalogue analyses over ``films``.

Stages, each a function of the previous one; exact repeated rows survive in
every stage:

* ``raw``: the table as read, floating NaN turned into null.
* ``clean``: 15 columns dropped, rows lacking gross or budget dropped, missing
  language set to 'English'.
* ``priced``: budget and gross in millions rounded half-even to two places,
  then profit = gross - budget (not rounded again).
* ``final``: priced plus the first two genres, their label and the decade.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import exact_mean, percent, round_half_even, split_literal
from keelson.operators.dedupe import distinct_with_counts
from keelson.operators.profiling import column_profile, row_null_count
from keelson.operators.ranking import last_k, top_k, top_k_ranked
from keelson.operators.sets import drop_columns
from keelson.operators.statistics import linear_fit, quantiles_from_histogram
from keelson.plans.sqltext import exact_mean_sql, round2_sql
from keelson.session import run_dir
from keelson.sources import nan_to_null, read_table
from keelson.sources.csv import read_csv, write_csv
from keelson.sources.schemas import FILMS

TABLE = "films"

# The 15 columns the clean stage drops.
DROPPED = [
    "color", "director_facebook_likes", "actor_1_facebook_likes", "actor_2_facebook_likes",
    "actor_3_facebook_likes", "actor_2_name", "cast_total_facebook_likes", "actor_3_name",
    "duration", "facenumber_in_poster", "content_rating", "country", "movie_imdb_link",
    "aspect_ratio", "plot_keywords",
]
KEPT = [f.name for f in FILMS.fields if f.name not in DROPPED]

# Lead actors compared by default.
LEADING_ACTORS = 3


def read_films(spark: SparkSession, root: str) -> DataFrame:
    """The raw stage: declared schema, NaN read as null."""
    return nan_to_null(read_table(spark, root, TABLE))


# --------------------------------------------------------------------------
# Stages


def clean(raw: DataFrame, drop_if_null: Sequence[str] = ("gross", "budget")) -> DataFrame:
    return (
        drop_columns(raw, DROPPED)
        .na.drop(how="any", subset=list(drop_if_null))
        .na.fill({"language": "English"})
        .select(*KEPT)
    )


def priced(cleaned: DataFrame) -> DataFrame:
    millions = {c: round_half_even(F.col(c) / F.lit(1_000_000.0), 2) for c in ("budget", "gross")}
    return cleaned.withColumns(millions).withColumn("profit", F.col("gross") - F.col("budget"))


def genre_pairs(df: DataFrame) -> DataFrame:
    """genre_1, genre_2 (defaulting to genre_1) and genre_combo 'first+second'."""
    parts = split_literal("genres", "|")
    return df.withColumns({"genre_1": F.get(parts, 0)}).withColumns(
        {"genre_2": F.coalesce(F.get(parts, 1), F.col("genre_1"))}
    ).withColumn("genre_combo", F.concat(F.col("genre_1"), F.lit("+"), F.col("genre_2")))


def decade(year: str = "title_year"):
    """'1990s' style label from a year; null for a null year."""
    return F.concat((F.floor(F.col(year) / 10) * 10).cast("bigint").cast("string"), F.lit("s"))


def final(priced_df: DataFrame) -> DataFrame:
    return genre_pairs(priced_df).withColumn("decade", decade())


def priced_stage(raw: DataFrame) -> DataFrame:
    return priced(clean(raw))


# --------------------------------------------------------------------------
# Reports


def column_profile_report(raw: DataFrame) -> DataFrame:
    return column_profile(raw)


def row_nulls(raw: DataFrame) -> DataFrame:
    return raw.select("movie_imdb_link", "movie_title", row_null_count(raw).alias("nulls"))


def retained_percent(raw: DataFrame) -> DataFrame:
    kept = F.col("gross").isNotNull() & F.col("budget").isNotNull()
    return raw.agg(
        F.count(F.lit(1)).alias("raw_rows"), F.count_if(kept).alias("clean_rows")
    ).withColumn("percent", percent(F.col("clean_rows"), F.col("raw_rows")))


def profit_listing(p: DataFrame) -> DataFrame:
    return p.select("movie_title", "title_year", "director_name", "budget", "gross", "profit")


def profit_fit(p: DataFrame) -> DataFrame:
    return linear_fit(p, "budget", "profit")


def _profit_order():
    return [
        F.col("profit").desc_nulls_last(),
        F.col("movie_title").asc_nulls_last(),
        F.col("title_year").asc_nulls_last(),
        F.col("director_name").asc_nulls_last(),
    ]


def top_profit(p: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k_ranked(p, k, _profit_order())
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "movie_title", "profit", "language", "director_name", "title_year",
    )


def top_profit_distinct(p: DataFrame, k: int = 10) -> DataFrame:
    """The k most profitable rows, then exact repeats among those k removed."""
    return top_k(p, k, _profit_order()).distinct().select(
        "movie_title", "profit", "language", "director_name", "title_year"
    )


def top_rated(p: DataFrame, votes_above: int = 25000, k: int = 250) -> DataFrame:
    order = [
        F.col("imdb_score").desc_nulls_last(),
        F.col("num_voted_users").desc_nulls_last(),
        F.col("movie_title").asc_nulls_last(),
        F.col("title_year").asc_nulls_last(),
        F.col("language").asc_nulls_last(),
        F.col("director_name").asc_nulls_last(),
    ]
    ranked = top_k_ranked(p.where(F.col("num_voted_users") > F.lit(votes_above)), k, order)
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        "movie_title", "title_year", "language", "director_name", "num_voted_users", "imdb_score",
    )


def top_rated_tail(p: DataFrame, n: int = 10, votes_above: int = 25000, k: int = 250) -> DataFrame:
    """The last ``n`` rows of the top-rated list, by rank."""
    return last_k(top_rated(p, votes_above, k), n, [("rank", True)])


def top_foreign(p: DataFrame, language: str = "English") -> DataFrame:
    """Top-rated rows not in ``language`` (null kept), with their top-rated rank."""
    return top_rated(p).where(~F.col("language").eqNullSafe(F.lit(language))).drop("imdb_score")


def top_directors(p: DataFrame, k: int | None = 10) -> DataFrame:
    means = (
        p.where(F.col("director_name").isNotNull())
        .groupBy("director_name")
        .agg(exact_mean("imdb_score").alias("mean_score"))
    )
    return top_k(means, k, [F.col("mean_score").desc_nulls_last(), F.col("director_name")])


def genre_pair_listing(p: DataFrame) -> DataFrame:
    return genre_pairs(p).select("movie_title", "title_year", "genres", "genre_1", "genre_2", "genre_combo")


def top_genre_pairs(p: DataFrame, k: int = 5) -> DataFrame:
    means = (
        genre_pairs(p)
        .where(F.col("genre_combo").isNotNull())
        .groupBy("genre_combo")
        .agg(exact_mean("gross").alias("mean_gross"))
    )
    return top_k(means, k, [F.col("mean_gross").desc_nulls_last(), F.col("genre_combo")])


def by_lead_actors(p: DataFrame, actors: Sequence[str] | None = None) -> DataFrame:
    """Rows led by any listed actor, by default by the three who lead most rows (ties by name)."""
    if actors is None:
        films = p.where(F.col("actor_1_name").isNotNull()).groupBy("actor_1_name").agg(F.count(F.lit(1)).alias("films"))
        leading = films.orderBy(F.desc("films"), "actor_1_name").limit(LEADING_ACTORS)
        led = p.join(leading, "actor_1_name", "left_semi")
    else:
        led = p.where(F.col("actor_1_name").isin(list(dict.fromkeys(actors))))
    return led.select("actor_1_name", "movie_title", "title_year", "num_critic_for_reviews", "num_user_for_reviews")


def actor_reviews(p: DataFrame, actors: Sequence[str] | None = None) -> DataFrame:
    return by_lead_actors(p, actors).groupBy("actor_1_name").agg(
        F.avg("num_critic_for_reviews").alias("mean_critic_reviews"),
        F.avg("num_user_for_reviews").alias("mean_user_reviews"),
    )


def actor_reviews_overall(p: DataFrame, actors: Sequence[str] | None = None) -> DataFrame:
    return by_lead_actors(p, actors).agg(
        F.avg("num_critic_for_reviews").alias("mean_critic_reviews"),
        F.avg("num_user_for_reviews").alias("mean_user_reviews"),
    )


def reviews_by_decade(p: DataFrame) -> DataFrame:
    """Summed user reviews per decade label, label descending (null years left out)."""
    return (
        p.withColumn("decade", decade())
        .where(F.col("decade").isNotNull())
        .groupBy("decade")
        .agg(F.coalesce(F.sum("num_user_for_reviews"), F.lit(0)).cast("bigint").alias("user_reviews"))
        .orderBy(F.col("decade").desc())
    )


def votes_by_decade(p: DataFrame) -> DataFrame:
    """Count, min, exact quartiles and max of voted users per decade, all from one count of films by votes."""
    with_decade = p.withColumn("decade", decade()).where(F.col("decade").isNotNull())
    hist = with_decade.groupBy("decade", "num_voted_users").agg(F.count(F.lit(1)).alias("_n"))
    # A condition on the count stays above it, so that both uses share the same shuffle.
    voted = hist.where(F.when(F.col("num_voted_users").isNotNull(), F.col("_n")) > 0)
    q = quantiles_from_histogram(voted, ["decade"], "num_voted_users", (0.25, 0.5, 0.75), ("q1", "median", "q3"))
    films = hist.groupBy("decade").agg(F.sum("_n").alias("films"))
    return films.join(q, "decade", "left").select(
        "decade",
        F.col("films").cast("bigint").alias("films"),
        F.col("_min").alias("min_votes"),
        "q1", "median", "q3",
        F.col("_max").alias("max_votes"),
    )


def distinct_catalogue(raw: DataFrame) -> DataFrame:
    return distinct_with_counts(raw, "copies").select(
        "movie_imdb_link", "movie_title", "title_year", "director_name", "copies"
    )


def export(final_df: DataFrame, path: str) -> DataFrame:
    """Write the final stage as headed CSV to ``path`` and read the folder back."""
    write_csv(final_df, path)
    return read_csv(final_df.sparkSession, path, final_df.schema)


# --------------------------------------------------------------------------
# Entry points


def _priced(spark: SparkSession, root: str) -> DataFrame:
    return priced_stage(read_films(spark, root))


def run_column_profile(spark: SparkSession, root: str) -> DataFrame:
    return column_profile_report(read_films(spark, root))


def run_row_nulls(spark: SparkSession, root: str) -> DataFrame:
    return row_nulls(read_films(spark, root))


def run_clean(spark: SparkSession, root: str) -> DataFrame:
    return clean(read_films(spark, root))


def run_retained_percent(spark: SparkSession, root: str) -> DataFrame:
    return retained_percent(read_films(spark, root))


def run_profit(spark: SparkSession, root: str) -> DataFrame:
    return profit_listing(_priced(spark, root))


def run_profit_fit(spark: SparkSession, root: str) -> DataFrame:
    return profit_fit(_priced(spark, root))


def run_top_profit(spark: SparkSession, root: str) -> DataFrame:
    return top_profit(_priced(spark, root))


def run_top_profit_distinct(spark: SparkSession, root: str) -> DataFrame:
    return top_profit_distinct(_priced(spark, root))


def run_top_rated(spark: SparkSession, root: str) -> DataFrame:
    return top_rated(_priced(spark, root))


def run_top_rated_tail(spark: SparkSession, root: str) -> DataFrame:
    return top_rated_tail(_priced(spark, root))


def run_top_foreign(spark: SparkSession, root: str) -> DataFrame:
    return top_foreign(_priced(spark, root))


def run_top_directors(spark: SparkSession, root: str) -> DataFrame:
    return top_directors(_priced(spark, root))


def run_genre_pairs(spark: SparkSession, root: str) -> DataFrame:
    return genre_pair_listing(_priced(spark, root))


def run_top_genre_pairs(spark: SparkSession, root: str) -> DataFrame:
    return top_genre_pairs(_priced(spark, root))


def run_by_lead_actors(spark: SparkSession, root: str) -> DataFrame:
    return by_lead_actors(_priced(spark, root))


def run_actor_reviews(spark: SparkSession, root: str) -> DataFrame:
    return actor_reviews(_priced(spark, root))


def run_actor_reviews_overall(spark: SparkSession, root: str) -> DataFrame:
    return actor_reviews_overall(_priced(spark, root))


def run_reviews_by_decade(spark: SparkSession, root: str) -> DataFrame:
    return reviews_by_decade(_priced(spark, root))


def run_votes_by_decade(spark: SparkSession, root: str) -> DataFrame:
    return votes_by_decade(_priced(spark, root))


def run_distinct_catalogue(spark: SparkSession, root: str) -> DataFrame:
    return distinct_catalogue(read_films(spark, root))


def run_export(spark: SparkSession, root: str) -> DataFrame:
    return export(final(_priced(spark, root)), run_dir(spark, "movies_export") + "/final_csv")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB)

_RAW = "(SELECT * REPLACE (CASE WHEN isnan(gross) THEN NULL ELSE gross END AS gross, CASE WHEN isnan(budget) THEN NULL ELSE budget END AS budget, CASE WHEN isnan(imdb_score) THEN NULL ELSE imdb_score END AS imdb_score, CASE WHEN isnan(aspect_ratio) THEN NULL ELSE aspect_ratio END AS aspect_ratio) FROM films)"

_CLEAN_COLS = ", ".join(KEPT)

_CLEAN = f"""(SELECT {_CLEAN_COLS.replace('language', "coalesce(language, 'English') AS language")}
  FROM {_RAW} WHERE gross IS NOT NULL AND budget IS NOT NULL)"""

_PRICED = f"""(SELECT * REPLACE ({round2_sql('budget / 1000000.0')} AS budget,
    {round2_sql('gross / 1000000.0')} AS gross),
    {round2_sql('gross / 1000000.0')} - {round2_sql('budget / 1000000.0')} AS profit
  FROM {_CLEAN})"""

_GENRES = f"""(SELECT *, string_split(genres, '|')[1] AS genre_1,
    coalesce(string_split(genres, '|')[2], string_split(genres, '|')[1]) AS genre_2,
    string_split(genres, '|')[1] || '+' || coalesce(string_split(genres, '|')[2], string_split(genres, '|')[1]) AS genre_combo
  FROM {_PRICED})"""

_DECADE = "(floor(title_year / 10) * 10)::BIGINT::VARCHAR || 's'"

ROW_NULLS_SQL = (
    "SELECT movie_imdb_link, movie_title, ("
    + " + ".join(f"({c} IS NULL)::INTEGER" for c in [f.name for f in FILMS.fields])
    + f")::INTEGER AS nulls FROM {_RAW}"
)

CLEAN_SQL = f"SELECT * FROM {_CLEAN}"

RETAINED_PERCENT_SQL = f"""
SELECT count(*)::BIGINT AS raw_rows,
  count(*) FILTER (WHERE gross IS NOT NULL AND budget IS NOT NULL)::BIGINT AS clean_rows,
  (count(*) FILTER (WHERE gross IS NOT NULL AND budget IS NOT NULL))::DOUBLE / nullif(count(*), 0) * 100.0 AS percent
FROM {_RAW}
"""

PROFIT_SQL = f"SELECT movie_title, title_year, director_name, budget, gross, profit FROM {_PRICED}"

TOP_PROFIT_SQL = f"""
SELECT row_number() OVER (ORDER BY profit DESC, movie_title, title_year, director_name)::INTEGER AS rank,
  movie_title, profit, language, director_name, title_year
FROM {_PRICED} ORDER BY profit DESC, movie_title, title_year, director_name LIMIT 10
"""

TOP_PROFIT_DISTINCT_SQL = f"""
SELECT movie_title, profit, language, director_name, title_year FROM (
  SELECT DISTINCT * FROM (SELECT * FROM {_PRICED}
    ORDER BY profit DESC, movie_title, title_year, director_name LIMIT 10))
"""

_TOP_RATED_ORDER = "imdb_score DESC, num_voted_users DESC, movie_title, title_year, language, director_name"

TOP_RATED_SQL = f"""
SELECT row_number() OVER (ORDER BY {_TOP_RATED_ORDER})::INTEGER AS rank,
  movie_title, title_year, language, director_name, num_voted_users, imdb_score
FROM {_PRICED} WHERE num_voted_users > 25000 ORDER BY {_TOP_RATED_ORDER} LIMIT 250
"""

TOP_RATED_TAIL_SQL = f"""
SELECT * FROM ({TOP_RATED_SQL}) ORDER BY rank DESC LIMIT 10
"""

TOP_FOREIGN_SQL = f"""
SELECT rank, movie_title, title_year, language, director_name, num_voted_users
FROM ({TOP_RATED_SQL}) WHERE language IS DISTINCT FROM 'English'
"""

TOP_DIRECTORS_SQL = f"""
SELECT director_name, {exact_mean_sql('imdb_score')} AS mean_score FROM {_PRICED}
WHERE director_name IS NOT NULL GROUP BY director_name ORDER BY mean_score DESC, director_name LIMIT 10
"""

GENRE_PAIRS_SQL = f"SELECT movie_title, title_year, genres, genre_1, genre_2, genre_combo FROM {_GENRES}"

TOP_GENRE_PAIRS_SQL = f"""
SELECT genre_combo, {exact_mean_sql('gross')} AS mean_gross FROM {_GENRES}
WHERE genre_combo IS NOT NULL GROUP BY genre_combo ORDER BY mean_gross DESC, genre_combo LIMIT 5
"""

_ACTORS_IN = f"""SELECT actor_1_name FROM {_PRICED} WHERE actor_1_name IS NOT NULL
  GROUP BY actor_1_name ORDER BY count(*) DESC, actor_1_name LIMIT 3"""

BY_LEAD_ACTORS_SQL = f"""
SELECT actor_1_name, movie_title, title_year, num_critic_for_reviews, num_user_for_reviews
FROM {_PRICED} WHERE actor_1_name IN ({_ACTORS_IN})
"""

ACTOR_REVIEWS_SQL = f"""
SELECT actor_1_name, avg(num_critic_for_reviews)::DOUBLE AS mean_critic_reviews,
  avg(num_user_for_reviews)::DOUBLE AS mean_user_reviews
FROM {_PRICED} WHERE actor_1_name IN ({_ACTORS_IN}) GROUP BY actor_1_name
"""

ACTOR_REVIEWS_OVERALL_SQL = f"""
SELECT avg(num_critic_for_reviews)::DOUBLE AS mean_critic_reviews,
  avg(num_user_for_reviews)::DOUBLE AS mean_user_reviews
FROM {_PRICED} WHERE actor_1_name IN ({_ACTORS_IN})
"""

REVIEWS_BY_DECADE_SQL = f"""
SELECT {_DECADE} AS decade, coalesce(sum(num_user_for_reviews), 0)::BIGINT AS user_reviews
FROM {_PRICED} WHERE title_year IS NOT NULL GROUP BY 1
"""

VOTES_BY_DECADE_SQL = f"""
SELECT {_DECADE} AS decade, count(*)::BIGINT AS films, min(num_voted_users) AS min_votes,
  quantile_cont(num_voted_users, 0.25)::DOUBLE AS q1, quantile_cont(num_voted_users, 0.5)::DOUBLE AS median,
  quantile_cont(num_voted_users, 0.75)::DOUBLE AS q3, max(num_voted_users) AS max_votes
FROM {_PRICED} WHERE title_year IS NOT NULL GROUP BY 1
"""

DISTINCT_CATALOGUE_SQL = f"""
SELECT movie_imdb_link, movie_title, title_year, director_name, count(*)::BIGINT AS copies
FROM {_RAW} GROUP BY {", ".join(f.name for f in FILMS.fields)}
"""

FINAL_SQL = f"SELECT *, CASE WHEN title_year IS NULL THEN NULL ELSE {_DECADE} END AS decade FROM {_GENRES}"

EXPORT_SQL = FINAL_SQL
