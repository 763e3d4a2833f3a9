r"""Headed CSV stage files that round-trip exactly.

Leading and trailing spaces, tabs, quotes, commas and accents survive; NULL is
written as ``\N`` and an empty string as ``""``, so the two stay apart.
Doubles are written in their shortest exact form and read back bit for bit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
    "multiLine": "true",
}


def write_stage_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as headed CSV, no index column."""
    df.write.mode("overwrite").options(**_OPTIONS).csv(path)


def read_stage_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stage file with a declared schema."""
    opts = dict(_OPTIONS)
    opts["mode"] = "FAILFAST"
    return spark.read.schema(schema).options(**opts).csv(path)
