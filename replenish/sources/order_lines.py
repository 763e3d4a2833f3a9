"""The raw order-line export and its typed projection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish import schemas
from replenish.config import ORDER_TS_LAYOUT
from replenish.functions.dates import parse_timestamp_ntz


def read_raw_order_lines(spark: SparkSession, path: str, fmt: str = "parquet",
                         headers: dict[str, str] | None = None, multi_line: bool = True) -> DataFrame:
    """Read the export with its declared schema (never inferred).

    ``fmt="csv"`` reads a headed ISO-8859-1 (latin-1) CSV, the form in which the
    export is published; Parquet is the landing format of the ingest job.
    Columns are found by their header, in any order, and further ones are
    ignored. ``headers`` maps column names to the headers of a file that has
    others; columns that it leaves out are NULL. A missing header is an error.
    An empty cell is NULL.
    Without ``multi_line``, no value may hold a line break, and a large file is
    read by many tasks.
    """
    reader = spark.read.schema(schemas.ORDER_LINES)
    if fmt == "parquet":
        return reader.parquet(path)
    if fmt == "csv":
        text = (
            spark.read.option("header", True)
            .option("encoding", "ISO-8859-1")
            .option("multiLine", multi_line)
            .option("escape", '"')
            .csv(path)
        )
        headers = headers or {f.name: f.name for f in schemas.ORDER_LINES.fields}
        if missing := sorted(set(headers.values()) - set(text.columns)):
            raise ValueError(f"{path} has no column {', '.join(missing)}")
        return text.select(*[
            (F.nullif(F.col(f"`{headers[f.name]}`"), F.lit("")) if f.name in headers else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schemas.ORDER_LINES.fields
        ])
    raise ValueError(f"unknown format {fmt!r}")


def typed_order_lines(raw: DataFrame, layout: str = ORDER_TS_LAYOUT,
                      extra: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per raw row: id, category as given, parsed order time and the measures.

    Nothing is dropped: repeats stay, and a timestamp that does not match ``layout``
    exactly becomes NULL. The category text is kept byte for byte. ``extra`` names
    raw columns carried along unchanged.
    """
    return raw.select(
        "order_item_id",
        F.col("category_name").alias("category"),
        parse_timestamp_ntz("order_ts", layout).alias("order_ts"),
        "quantity",
        "sales",
        "discount_rate",
        F.col("late_delivery_risk").alias("late_flag"),
        *extra,
    )


def read_order_lines(spark: SparkSession, path: str, layout: str = ORDER_TS_LAYOUT,
                     fmt: str = "parquet") -> DataFrame:
    """Declared-schema read of the export, projected to typed lines."""
    return typed_order_lines(read_raw_order_lines(spark, path, fmt), layout)
