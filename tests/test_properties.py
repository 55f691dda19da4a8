"""Properties that hold whatever the data: the roll-up conserves monthly
totals, z-scores are standardised, and results do not depend on how the
input tables are split into files or ordered."""

import os

import pytest
from pyspark.sql import functions as F

from postacq.plans import core as C
from postacq.plans import jobs
from postacq.sources.tables import SCHEMAS, read_table
from support import data_dir, same_rows, spark_rows


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.001")


def test_rollup_conserves_monthly_totals(spark, folder):
    monthly = (jobs.monthly_panels(spark, folder)
               .filter(F.col("name").isNotNull() & F.col("deal_id").isNotNull())
               .groupBy("metric").agg(F.sum("value").alias("v")))
    rolled = jobs.annual_rollup(spark, folder).groupBy("metric").agg(F.sum("value").alias("v"))
    a = {r["metric"]: r["v"] for r in monthly.collect()}
    b = {r["metric"]: r["v"] for r in rolled.collect()}
    assert a.keys() == b.keys()
    assert all(a[k] == pytest.approx(b[k], rel=1e-9) for k in a)


def test_zscores_are_standardised(spark, folder):
    z = jobs.driver_zscores(spark, folder)
    stats = z.agg(*[F.avg(c).alias(f"m_{c}") for c in C.DRIVER_COLUMNS],
                  *[F.stddev_pop(c).alias(f"s_{c}") for c in C.DRIVER_COLUMNS]).first()
    for c in C.DRIVER_COLUMNS:
        if stats[f"m_{c}"] is not None:
            assert stats[f"m_{c}"] == pytest.approx(0, abs=1e-9)
            assert stats[f"s_{c}"] == pytest.approx(1, abs=1e-9)


@pytest.fixture(scope="module")
def reshuffled(spark, folder, tmp_path_factory):
    """The same tables rewritten as many small files in another row order."""
    out = str(tmp_path_factory.mktemp("reshuffled"))
    for name in SCHEMAS:
        df = read_table(spark, folder, name)
        (df.repartition(7, F.xxhash64(*df.columns)).sortWithinPartitions(F.rand(3))
         .write.parquet(os.path.join(out, f"{name}.parquet")))
    return out


@pytest.mark.parametrize("name", ["ebitda_variance", "growth_features_all", "driver_table",
                                  "scorecards", "attainment_by_vintage", "panel_coverage"])
def test_results_do_not_depend_on_file_layout(spark, folder, reshuffled, name):
    a = spark_rows(getattr(jobs, name)(spark, folder))
    b = spark_rows(getattr(jobs, name)(spark, reshuffled))
    assert same_rows(a, b)


def test_regression_does_not_depend_on_file_layout(spark, folder, reshuffled):
    a = {(r[0], r[1]): r[2] for r in jobs.driver_importance(spark, folder).collect()}
    b = {(r[0], r[1]): r[2] for r in jobs.driver_importance(spark, reshuffled).collect()}
    assert a.keys() == b.keys()
    assert all(a[k] == pytest.approx(b[k], abs=1e-9) for k in a)
