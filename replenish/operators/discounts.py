"""How demand reacts to discounts: one regression per category, pooled by how certain each is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replenish.config import INSUFFICIENT_HISTORY, OK

LEAST_FREEDOM = 10
LEAST_SPREAD = 1e-9


def discount_response(daily: DataFrame) -> DataFrame:
    """The effect of the discount rate on the logarithm of daily quantity, for every category of ``daily``.

    Days are compared within their month, so that trend and season don't count.
    A category's own effect is drawn towards the common one, the more the less
    certain it is (a random-effects model with the moment estimate of the spread
    between categories). Categories with few or undiscounted days get the common effect.
    """
    month = Window.partitionBy("category", F.trunc("order_date", "month"))
    known = daily.where((F.col("quantity") > 0) & F.col("avg_discount_rate").isNotNull())
    log = F.log(F.col("quantity").cast("double"))
    rows = known.select(
        "category",
        (F.col("avg_discount_rate") - F.avg("avg_discount_rate").over(month)).alias("x"),
        (log - F.avg(log).over(month)).alias("y"),
        (F.lit(1.0) / F.count(F.lit(1)).over(month)).alias("part_of_month"),
    )
    # The slope comes first: squared errors can't be had from the sums of products without losing digits.
    own = Window.partitionBy("category")
    sloped = rows.select("*", F.try_divide(F.sum(F.col("x") * F.col("y")).over(own), F.sum(F.col("x") * F.col("x")).over(own)).alias("b"))
    error = F.col("y") - F.col("b") * F.col("x")
    sums = sloped.groupBy("category").agg(
        (F.count(F.lit(1)) - F.round(F.sum("part_of_month")) - 1).alias("freedom"),
        F.sum(F.col("x") * F.col("x")).alias("xx"), F.sum(error * error).alias("errors"), F.first("b").alias("b"),
    )
    sums = sums.withColumn("v", F.when(F.col("freedom") > 0, F.try_divide("errors", F.col("freedom") * F.col("xx"))))
    usable = (F.col("freedom") >= LEAST_FREEDOM) & (F.col("xx") > LEAST_SPREAD) & (F.col("v") > LEAST_SPREAD)
    fitted = sums.where(usable).select("category", F.col("b").alias("own_effect"), "v")

    w, b = 1 / F.col("v"), F.col("own_effect")
    mean = fitted.agg(F.sum(w * b) / F.sum(w)).scalar()
    excess = F.sum(w * (b - mean) * (b - mean)) - F.count(F.lit(1)) + 1
    spread = F.coalesce(F.greatest(F.try_divide(excess, F.sum(w) - F.sum(w * w) / F.sum(w)), F.lit(0.0)), F.lit(0.0))
    between = fitted.agg(F.when(F.count(F.lit(1)) > 1, spread).otherwise(0.0)).scalar()
    u = 1 / (F.col("v") + between)
    common = fitted.agg(F.sum(u * b) / F.sum(u)).scalar()

    out = daily.select("category").distinct().join(fitted, "category", "left").select("*", between.alias("t"), common.alias("common_effect"))
    pooled = (F.col("t") * b + F.col("v") * F.col("common_effect")) / (F.col("t") + F.col("v"))
    out = out.withColumn("effect", F.coalesce(pooled, "common_effect"))
    return out.select(
        "category", F.when(b.isNull(), F.lit(INSUFFICIENT_HISTORY)).otherwise(F.lit(OK)).alias("status"), "own_effect", "common_effect", "effect",
        (F.exp(0.1 * F.col("effect")) - 1).alias("uplift_at_10_percent"),
    )
