"""Jobs that also leave their result as CSV for review.

Each returns the rows of the job of the same name in ``postacq.plans.jobs`` and
publishes them in a folder that a rerun writes over (``export_folder``).  The
rows are computed once and stored; the export and the result read the store.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from postacq.plans import core as C
from postacq.plans import jobs
from postacq.plans import run as R
from postacq.session import shared_dir, shared_root
from postacq.sources.exports import publish


def export_folder(spark: SparkSession, folder: str, job: str) -> str:
    """Where ``job`` publishes its exports for the tables of ``folder``."""
    tables = hashlib.sha256(folder.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/exports-{tables}/{job}"


def _stored(rows: DataFrame, job: str) -> DataFrame:
    path = shared_dir(rows.sparkSession, job)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def acquisition_date_audit(spark: SparkSession, folder: str) -> DataFrame:
    """REVENUE lines resolved to valid deals, with both dates; exported."""
    rows = _stored(jobs.acquisition_date_audit(spark, folder), "acquisition_date_audit")
    publish(spark, {"acquisition_dates": rows}, export_folder(spark, folder, "acquisition_date_audit"))
    return rows


def scorecards(spark: SparkSession, folder: str) -> DataFrame:
    """Five yearly figures of every mapped practice sheet; exported as one wide
    file per measure."""
    publish(spark, R.scorecard_frames(C.Analysis(spark, folder)), export_folder(spark, folder, "scorecards"))
    return jobs.scorecards(spark, folder)


def ebitda_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Actual against planned EBITDA in deal and year order; exported in that order."""
    rows = C.sorted_variance(_stored(C.Analysis(spark, folder).variance, "ebitda_variance"))
    publish(spark, {"ebitda_variance": rows}, export_folder(spark, folder, "ebitda_variance"))
    return rows


def growth_features(spark: SparkSession, folder: str) -> DataFrame:
    """Growth features of the mature cohort; exported."""
    rows = _stored(jobs.growth_features(spark, folder), "growth_features")
    publish(spark, {"growth_features": rows}, export_folder(spark, folder, "growth_features"))
    return rows


def correlation_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Four raw driver-table columns; exported."""
    rows = _stored(jobs.correlation_inputs(spark, folder), "correlation_inputs")
    publish(spark, {"correlation_inputs": rows}, export_folder(spark, folder, "correlation_inputs"))
    return rows


def driver_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Standardised coefficients of both targets; exported as one file each."""
    rows = jobs.driver_importance(spark, folder)
    publish(spark, R.importance_frames(rows), export_folder(spark, folder, "driver_importance"))
    return rows


def sheet_map_proposals(spark: SparkSession, folder: str) -> DataFrame:
    """Deals proposed for unmapped sheets; the certain ones are exported as rows
    to append to the sheet map."""
    rows = _stored(jobs.sheet_map_proposals(spark, folder), "sheet_map_proposals")
    certain = rows.filter("deal_id IS NOT NULL").select(rows["sheet"].alias("name"), "deal_id")
    publish(spark, {"sheet_map": certain}, export_folder(spark, folder, "sheet_map_proposals"))
    return rows


def acquisition_analysis_run(spark: SparkSession, folder: str) -> DataFrame:
    """The whole analysis: rows written to each of its nine exports."""
    return R.run_analysis(spark, folder, export_folder(spark, folder, "acquisition_analysis_run"))
