"""Post-acquisition performance analytics on Spark.

Loads deal terms, a monthly financial panel and per-practice scorecards,
aligns each practice's months to its own acquisition date, rolls them up
into years since acquisition, compares actual with planned EBITDA, derives
growth features for a mature cohort and ranks the drivers of growth with
standardised least squares.  Every step is a function from DataFrames to a
DataFrame, so the whole analysis runs as Spark jobs.
"""

from postacq.session import build_session, shared_dir

__all__ = ["build_session", "shared_dir"]
