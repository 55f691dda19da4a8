"""Headered CSV in and out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postacq.sources.tables import NAME_MAP


def read_csv_lookup(spark: SparkSession, path: str, schema=NAME_MAP,
                    key: str = "deal_id") -> DataFrame:
    """Read a headered UTF-8 mapping CSV with a declared schema.

    Malformed rows and other column names fail the read; rows without ``key``
    are dropped.  Values
    are kept exactly as written, surrounding spaces included.
    """
    df = (spark.read.schema(schema)
          .option("header", True).option("mode", "FAILFAST").option("encoding", "UTF-8")
          .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
          .option("multiLine", True).option("enforceSchema", False)
          .csv(path))
    return df.filter(F.col(key).isNotNull())


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as a headered CSV folder, replacing what is there."""
    (df.write.mode("overwrite").option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
