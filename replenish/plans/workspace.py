"""Where jobs write their tables: a fresh run folder inside the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from replenish import schemas


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, as named by ``spark.checkpoint.dir``.

    Every executor must see it, so a machine-local temporary folder never serves.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; name a folder all executors share")
    return d.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job``; runs never overwrite each other."""
    return f"{shared_dir(spark)}/replenish/{job}/{uuid.uuid4().hex}"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


_SCHEMAS = {
    "order_lines": schemas.ORDER_LINES,
    "wholesale_lines": schemas.WHOLESALE_LINES,
    "categories": schemas.CATEGORIES,
    "inventory_requests": schemas.INVENTORY_REQUESTS,
    "forecast_requests": schemas.FORECAST_REQUESTS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return the stored table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
