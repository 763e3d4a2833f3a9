"""Jobs that judge or extend the seasonal forecast: ranges, levels that add up, and tests as of past dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from replenish.models import seasonal
from replenish.operators import demand, discounts, intermittent, intervals, policy_replay, reconciliation, splits
from replenish.plans.forecasting import seasonal_backtest, seasonal_forecast_horizon
from replenish.plans.ingest import daily_demand, raw_lines
from replenish.plans.workspace import read_table, run_dir, write_parquet
from replenish.sources.order_lines import typed_order_lines

HORIZON = 28
CUTOFFS = 13
NAIVE_ROWS = 30


def intermittent_demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected daily demand of every product, the rarely sold ones included."""
    return intermittent.intermittent_forecast(demand.daily_demand_by_product(raw_lines(spark, data_dir)))


def discount_response_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more each category sells at a discount."""
    return discounts.discount_response(write_parquet(daily_demand(spark, data_dir), f"{run_dir(spark, 'discount_response')}/daily_demand"))


def forecast_intervals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seasonal forecast of the next 28 days with ranges that should hold four days in five."""
    backtest, out = seasonal_backtest(spark, data_dir)
    forecast = seasonal_forecast_horizon(spark.read.parquet(f"{out}/daily_demand"), HORIZON)
    return intervals.forecast_intervals(backtest, forecast)


def reconciled_forecasts(lines: DataFrame, categories: DataFrame, out: str, horizon: int = HORIZON) -> DataFrame:
    """Forecasts for categories, departments and the total of raw ``lines``, base and adding up."""
    items = demand.daily_demand_by(lines, "category_id")
    series = write_parquet(reconciliation.demand_by_level(items, categories), f"{out}/series")
    keyed = series.select(F.concat_ws(":", "level", "name").alias("category"), "order_date", "quantity")
    last = series.agg(F.max("order_date")).scalar()
    ends = keyed.groupBy("category").agg(F.count(F.lit(1)).alias("days"), F.first("quantity").alias("only"))
    ahead = ends.select("*", F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon))).alias("forecast_date"))
    fitted = seasonal.predict_seasonal(seasonal.fit_seasonal(keyed), ahead, date="forecast_date")
    single = ahead.where("days = 1").withColumn("seasonal_pred", seasonal.floor_at_zero(F.col("only").cast("double")))
    parts = F.split("category", ":", 2)
    base = fitted.unionByName(single).select(parts[0].alias("level"), parts[1].alias("name"), "forecast_date", F.col("seasonal_pred").alias("base_forecast"))
    parents = categories.select(F.col("category_name").alias("name"), F.col("department_name").alias("department"))
    return reconciliation.reconcile(write_parquet(base, f"{out}/base_forecasts"), parents)


def reconciled_forecasts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next 28 days for every category, department and the whole business, so that the figures add up."""
    return reconciled_forecasts(raw_lines(spark, data_dir), read_table(spark, data_dir, "categories"), run_dir(spark, "reconciled_forecasts"))


def known_at_cutoffs(lines: DataFrame, n_cutoffs: int = CUTOFFS, every: int = HORIZON) -> tuple[DataFrame, DataFrame]:
    """Final daily demand, and what of it was known at each of ``n_cutoffs`` dates before its end.

    ``lines`` are typed order lines with ``ingest_ts``. A line was known if it had
    arrived by midnight (UTC) after the cutoff. Known rows have ``cutoff_date``.
    """
    arrived = F.date_from_unix_date(F.floor(F.unix_micros("ingest_ts") / 86_400_000_000).cast("int"))
    sums = lines.distinct().groupBy("category", F.to_date("order_ts").alias("order_date"), arrived.alias("arrived")).agg(
        F.sum("quantity").alias("quantity"), F.count("order_ts").alias("dated")
    ).where((F.col("dated") > 0) & F.col("category").isNotNull()).drop("dated")
    sums = write_parquet(sums, f"{run_dir(lines.sparkSession, 'walk_forward')}/by_arrival")
    final = sums.groupBy("category", "order_date").agg(F.sum("quantity").alias("quantity"))
    end = F.lit(sums.agg(F.max("order_date")).first()[0]).cast("date")
    cutoffs = F.array(*(F.date_sub(end, k * every) for k in range(1, n_cutoffs + 1)))
    since = F.greatest("order_date", "arrived")
    known = sums.select("*", F.explode(F.filter(cutoffs, lambda c: c >= since)).alias("cutoff_date"))
    return final, known.groupBy("cutoff_date", "category", "order_date").agg(F.sum("quantity").alias("quantity"))


def walk_forward_backtest(lines: DataFrame, out: str) -> DataFrame:
    """Forecasts of the 28 days after each cutoff from what was known then, beside the final demand.

    Also writes the error of both forecasts per category and per cutoff to ``out``.
    """
    final, known = known_at_cutoffs(lines)
    known = write_parquet(known.withColumn("series", F.concat_ws(" ", "cutoff_date", "category")), f"{out}/known")
    newest = Window.partitionBy("series").orderBy(F.desc("order_date"))
    naive = known.withColumn("age", F.row_number().over(newest)).where(F.col("age") <= NAIVE_ROWS).groupBy("series", "cutoff_date", "category").agg(
        F.avg("quantity").alias("naive_pred")
    )
    due = final.join(naive, "category").where(F.col("order_date").between(F.date_add("cutoff_date", 1), F.date_add("cutoff_date", HORIZON)))
    due = due.withColumnsRenamed({"category": "name", "series": "category"})
    scored = seasonal.predict_seasonal(seasonal.fit_seasonal(known, category="series"), due)
    scored = write_parquet(scored.drop("category").withColumnRenamed("name", "category"), f"{out}/predictions")
    for by in ("category", "cutoff_date"):
        errors = [(100 * F.try_divide(F.sum(F.abs(F.col("quantity") - F.col(p))), F.sum("quantity"))).alias(p.replace("pred", "wape")) for p in ("seasonal_pred", "naive_pred")]
        write_parquet(scored.groupBy(by).agg(*errors), f"{out}/wape_by_{by}")
    return scored.select("cutoff_date", "category", "order_date", "quantity", "seasonal_pred", "naive_pred")


def walk_forward_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seasonal forecast as it would have run every four weeks for a year."""
    lines = typed_order_lines(raw_lines(spark, data_dir), extra=("ingest_ts",))
    return walk_forward_backtest(lines, run_dir(spark, "walk_forward_backtest"))


def inventory_policy_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's plan replayed on held-out demand of both channels, at four service levels."""
    lines = typed_order_lines(raw_lines(spark, data_dir)).unionByName(typed_order_lines(raw_lines(spark, data_dir, "wholesale_lines")))
    daily = write_parquet(demand.daily_demand(lines.distinct()), f"{run_dir(spark, 'inventory_policy_replay')}/daily_demand")
    return policy_replay.policy_replay(splits.split_per_series(daily))
