"""Artists that are related by the searches that return them.

Implicit matrix factorisation learns a short vector for every search and every
artist from who is returned for what. Beside the real searches each artist gets
one of its own that returns nobody else; what the model would add to it are the
artists related to that one, whether or not any search returned both.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions import fold_text
from keelson.operators.ranks import with_rows_below
from keelson.plans.music import latest_replies, read_responses, search_items

RELATED = 10
FACTORS = 16
# So many times the relations asked for are taken from the model and then compared by their vectors.
CANDIDATES = 3
CONFIDENCE = 10.0
# Strong enough to keep chance meetings of two artists out of the vectors.
REGULARISATION = 3.0
# An artist's own search hardly moves the vectors; its direction does not depend on its weight.
OWN_WEIGHT = 0.01
COLUMNS = (
    "artist_id string, artist_name string, rank int, related_id string, related_name string,"
    " relatedness double, shared_searches bigint"
)


def returned_artists(items: DataFrame) -> DataFrame:
    """Distinct (term, artist_id) of searches, texts that differ in case or spacing being one."""
    known = items.where("artist_id is not null")
    return known.select(fold_text("search_text").alias("term"), "artist_id").distinct()


def _numbered(returned: DataFrame) -> DataFrame:
    """``returned`` with whole numbers for searches and artists, as the factorisation needs them.

    Names are numbered by the order of their 64-bit hashes, without sorting them in one task.
    """
    hashed = returned.select(F.xxhash64(F.lit("search"), "term").alias("search"), F.xxhash64(F.lit("artist"), "artist_id").alias("artist"), "artist_id")
    names = hashed.select(F.explode(F.array("search", "artist")).alias("name")).distinct()
    numbers = with_rows_below(names.withColumn("_n", F.lit(1)), [], "name").select("name", F.col("_below").cast("int").alias("number"))
    return (
        hashed.join(numbers.toDF("search", "search_number"), "search")
        .join(numbers.toDF("artist", "artist_number"), "artist")
        .select("search_number", "artist_number", "artist_id")
    )


def related_artists(items: DataFrame, related: int = RELATED, factors: int = FACTORS) -> DataFrame:
    """Up to ``related`` artists for each artist in ``items`` (search_text, artist_id, artist_name), closest first.

    An artist that many searches return says little about any of them, so it
    counts for less. ``relatedness`` is the cosine of the artists' vectors;
    ``shared_searches`` is the number of searches that returned both; 0 marks
    relations that only the model sees.
    """
    spark = items.sparkSession
    returned = returned_artists(items).checkpoint()
    if returned.isEmpty():
        return spark.createDataFrame([], COLUMNS)
    numbered = _numbered(returned).checkpoint()
    searches = numbered.agg(F.count_distinct("search_number")).first()[0]
    artists = numbered.groupBy("artist_number", "artist_id").agg(F.log1p(F.lit(searches) / F.count("*")).alias("weight"))
    real = numbered.join(artists.select("artist_number", "weight"), "artist_number")
    own = artists.select(F.col("artist_number").alias("search_number"), "artist_number", (F.col("weight") * OWN_WEIGHT).alias("weight"))
    model = ALS(
        rank=factors, implicitPrefs=True, alpha=CONFIDENCE, regParam=REGULARISATION, seed=1,
        userCol="search_number", itemCol="artist_number", ratingCol="weight",
    ).fit(real.select(own.columns).union(own))
    found = model.recommendForUserSubset(own.select("search_number"), CANDIDATES * related + 1)
    size = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x))
    known = model.itemFactors.join(artists, F.col("id") == F.col("artist_number")).select(
        "artist_number", "artist_id", F.transform("features", lambda x: x / size).alias("vector")
    )
    products = F.zip_with("vector", "related_vector", lambda x, y: x * y)
    closest = Window.partitionBy("artist_id").orderBy(F.desc("relatedness"), "related_id")
    pairs = (
        found.select("search_number", F.explode("recommendations.artist_number").alias("other"))
        .where("search_number <> other")
        .join(known.toDF("search_number", "artist_id", "vector"), "search_number")
        .join(known.toDF("other", "related_id", "related_vector"), "other")
        .select("artist_id", "related_id", F.aggregate(products, F.lit(0.0), lambda total, x: total + x).alias("relatedness"))
        .where("relatedness > 0")
        .withColumn("rank", F.row_number().over(closest))
        .where(F.col("rank") <= related)
        .checkpoint()
    )
    # Each returned artist meets its few relations, never all artists of its searches.
    shared = (
        returned.join(pairs.select("artist_id", "related_id"), "artist_id")
        .join(returned.toDF("term", "related_id"), ["term", "related_id"], "left_semi")
        .groupBy("artist_id", "related_id")
        .agg(F.count("*").alias("shared_searches"))
    )
    names = items.groupBy("artist_id").agg(F.min("artist_name").alias("artist_name"))
    return (
        pairs.join(shared, ["artist_id", "related_id"], "left")
        .join(names, "artist_id")
        .join(names.toDF("related_id", "related_name"), "related_id")
        .select("artist_id", "artist_name", "rank", "related_id", "related_name", "relatedness", F.coalesce("shared_searches", F.lit(0)).alias("shared_searches"))
    )


def run_related_artists(spark: SparkSession, root: str) -> DataFrame:
    return related_artists(search_items(latest_replies(read_responses(spark, root))))
