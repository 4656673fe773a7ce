"""How likely new delivery orders are to end in a refund request, learnt from past ones."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import clean_label
from keelson.sources import read_table

CUTOFF = datetime(2024, 7, 1)
KINDS = ["rating", "delay", "platform_name", "category"]
NUMBERS = ["minutes", "value", "no_minutes", "no_value"]


def order_facts(orders: DataFrame) -> DataFrame:
    """One row per order: what its first record tells, and ``refunded`` (1, 0 or null) by its last."""
    known = ["ordered_at", "service_rating", "delivery_delay", "platform", "product_category", "delivery_minutes", "order_value"]
    # Of records that arrived together, the values decide, so the choice is the same in every run.
    first = F.min(F.struct("ingested_at", *known)).alias("first")
    last = F.max(F.struct("ingested_at", "refund_requested")).alias("last")
    answer = F.lower(F.regexp_replace("last.refund_requested", r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))
    order = orders.where("order_id is not null").groupBy("order_id").agg(first, last)

    def kind(text: F.Column) -> F.Column:
        return F.coalesce(text.cast("string"), F.lit("unknown"))

    return order.select(
        "order_id",
        "first.ordered_at",
        F.when(answer == "yes", 1.0).when(answer == "no", 0.0).alias("refunded"),
        kind(F.col("first.service_rating")).alias("rating"),
        kind(clean_label("first.delivery_delay")).alias("delay"),
        kind(clean_label("first.platform")).alias("platform_name"),
        kind(clean_label("first.product_category")).alias("category"),
        F.log1p(F.greatest(F.coalesce("first.delivery_minutes", F.lit(0)), F.lit(0))).alias("minutes"),
        F.log1p(F.greatest(F.coalesce("first.order_value", F.lit(0)), F.lit(0))).alias("value"),
        F.col("first.delivery_minutes").isNull().cast("double").alias("no_minutes"),
        F.col("first.order_value").isNull().cast("double").alias("no_value"),
    )


def refund_risk(orders: DataFrame, cutoff: datetime = CUTOFF) -> DataFrame:
    """Orders made at or after ``cutoff`` with a risk from 0 to 1, by logistic regression on all earlier ones.

    Where the earlier orders hold no refund, or nothing else, every order gets
    their share of refunds (0.5 if there are none at all).
    """
    facts = order_facts(orders)
    at = F.lit(cutoff.isoformat(" ")).cast("timestamp_ntz")
    past = facts.where((F.col("ordered_at") < at) & F.col("refunded").isNotNull())
    new = facts.where(F.col("ordered_at") >= at)
    share = past.agg(F.avg("refunded")).first()[0]
    if share in (None, 0.0, 1.0):
        return new.select("order_id", "ordered_at", F.lit(0.5 if share is None else share).alias("refund_risk"))
    codes, flags = [f"{k}_code" for k in KINDS], [f"{k}_flags" for k in KINDS]
    model = Pipeline(
        stages=[
            StringIndexer(inputCols=KINDS, outputCols=codes, handleInvalid="keep"),
            OneHotEncoder(inputCols=codes, outputCols=flags, handleInvalid="keep"),
            VectorAssembler(inputCols=[*flags, *NUMBERS], outputCol="features"),
            LogisticRegression(labelCol="refunded", regParam=0.001),
        ]
    ).fit(past)
    return model.transform(new).select("order_id", "ordered_at", vector_to_array("probability")[1].alias("refund_risk"))


def run_refund_risk(spark: SparkSession, root: str) -> DataFrame:
    return refund_risk(read_table(spark, root, "delivery_orders"))
