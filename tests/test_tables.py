"""Input tables whose files changed, and columns that are constant."""

import os

import pytest
from pyspark.sql import functions as F

from postacq.operators.stats import zscores
from postacq.plans import core, jobs, reports
from postacq.sources.tables import read_table
from support import data_dir


def _panel(spark, tmp_path, change):
    panel = spark.read.parquet(os.path.join(data_dir("sf0.001"), "panel_lines.parquet"))
    change(panel).write.parquet(str(tmp_path / "panel_lines.parquet"))
    return str(tmp_path)


def test_a_later_month_is_read(spark, tmp_path):
    folder = _panel(spark, tmp_path, lambda p: p.withColumn("m_2021_04", F.lit(7.0)))
    long = jobs.panel_long(spark, folder)
    assert long.agg(F.max("month")).first()[0].isoformat() == "2021-04-01"


@pytest.mark.parametrize("change", [
    lambda p: p.drop("name"),
    lambda p: p.withColumnRenamed("sheet_date", "date"),
    lambda p: p.withColumn("m_2020_01", F.col("m_2020_01").cast("string")),
])
def test_changed_columns_raise(spark, tmp_path, change):
    with pytest.raises(ValueError):
        read_table(spark, _panel(spark, tmp_path, change), "panel_lines")


def test_constant_columns_over_several_partitions(spark):
    # Merged deviations of equal values are not exactly zero.
    rows = spark.range(0, 147, 1, 3).select(F.lit(0.1).alias("same"), F.col("id").cast("double").alias("other"))
    assert zscores(rows, ["same", "other"]).filter("same is not null").count() == 0
    found = {(r[0], r[1]): r[3] for r in reports.driver_correlations(rows, ["same", "other"]).collect()}
    assert found["same", "other"] is None and found["other", "other"] == pytest.approx(1)
    driver = spark.range(0, 147, 1, 3).select("id", *[
        (F.lit(0.1) if c == core.DRIVER_COLUMNS[0] else F.rand(i)).alias(c) for i, c in enumerate(core.DRIVER_COLUMNS)])
    with pytest.raises(ValueError):
        core.driver_importance(driver)
