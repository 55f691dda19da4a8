"""The whole analysis as one restartable batch with nine CSV exports.

Intermediates that exports share (deal master, dated lines, roll-up, scorecards
and the driver table) are checkpointed to the cluster's checkpoint folder, so a
lost executor costs at most one stage.  Each export is written once; all nine are
published together (see ``postacq.sources.exports``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postacq.plans import core as C
from postacq.plans import reports as R
from postacq.session import shared_dir
from postacq.sources.exports import publish

SCORECARD_EXPORTS = {"scorecard_actual": "actual_ebitda", "scorecard_expected": "expected_ebitda",
                     "scorecard_revenue": "revenue"}
IMPORTANCE_EXPORTS = {f"importance_{target}": target for target in C.TARGETS}
EXPORTS = ["acquisition_dates", *SCORECARD_EXPORTS, "ebitda_variance", "growth_features", "correlation_inputs",
           *IMPORTANCE_EXPORTS]
RESULT = T.StructType([T.StructField("export", T.StringType()),
                       T.StructField("rows", T.LongType())])


def _checkpointed(analysis: C.Analysis) -> C.Analysis:
    """Materialise the intermediates every export shares."""
    for name in ("master", "audit", "rollup", "cards", "driver"):
        analysis.__dict__[name] = getattr(analysis, name).checkpoint(eager=True)
    return analysis


def scorecard_frames(analysis: C.Analysis) -> dict[str, DataFrame]:
    """One wide export for each scorecard measure."""
    t = analysis.tables
    wide = R.scorecard_wide(t.sheet_cells, analysis.practice_sheets, t.scorecard_map)
    years = [f"y{y}" for y in range(5)]
    return {export: wide.filter(F.col("measure") == measure).select("workbook", "name", "deal_id", *years)
            for export, measure in SCORECARD_EXPORTS.items()}


def importance_frames(importance: DataFrame) -> dict[str, DataFrame]:
    """The coefficients of each target."""
    return {export: importance.filter(F.col("target") == target).select("term", "coefficient")
            for export, target in IMPORTANCE_EXPORTS.items()}


def export_frames(analysis: C.Analysis) -> dict[str, DataFrame]:
    return {
        "acquisition_dates": analysis.audit,
        **scorecard_frames(analysis),
        "ebitda_variance": C.sorted_variance(analysis.variance),
        "growth_features": analysis.features,
        "correlation_inputs": C.correlation_inputs(analysis.driver),
        **importance_frames(C.driver_importance(analysis.driver)),
    }


def publish_analysis(spark: SparkSession, folder: str, out_dir: str, cutoff: dt.date = C.CUTOFF,
                     cohort_cutoff: dt.date = C.COHORT_CUTOFF) -> tuple[C.Analysis, dict[str, int]]:
    """Run the analysis over ``folder`` and publish the nine exports in
    ``out_dir``.  Returns the analysis, whose shared intermediates are stored,
    and the rows of each export."""
    shared_dir(spark, "analysis")  # makes sure a checkpoint folder is set
    analysis = _checkpointed(C.Analysis(spark, folder, cutoff, cohort_cutoff))
    return analysis, publish(spark, export_frames(analysis), out_dir)


def run_analysis(spark: SparkSession, folder: str, out_dir: str,
                 cutoff: dt.date = C.CUTOFF, cohort_cutoff: dt.date = C.COHORT_CUTOFF) -> DataFrame:
    """``publish_analysis`` as a table: ``(export, rows)`` per export."""
    _, rows = publish_analysis(spark, folder, out_dir, cutoff, cohort_cutoff)
    return spark.createDataFrame(list(rows.items()), RESULT)
