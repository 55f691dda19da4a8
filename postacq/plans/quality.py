"""Data-quality checks on the raw registers, maps and panel.

These find what the analysis would otherwise silently drop or multiply:
repeated and conflicting deal rows, names mapped to two deals, panel lines
that resolve to no deal, and repeated panel lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postacq.functions.metrics import nan_to_null
from postacq.operators import panel as P
from postacq.sources.tables import DEAL_MEASURES


def _null_safe_semi_join(left: DataFrame, right: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of ``left`` equal to some row of ``right`` in all ``columns``,
    NULL matching NULL."""
    keys = right.select(*[F.col(c).alias(f"k__{c}") for c in columns])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(keys[f"k__{c}"]) for c in columns])
    return left.join(keys, cond, "left_semi")


def deal_quality_issues(deal_terms: DataFrame, units_row: int = 1) -> DataFrame:
    """One row per deal-register row and issue that applies to it.

    Issues: null_deal_id, no_consideration, null_deal_date, nan_value,
    duplicate_row (another row is identical in every column) and
    conflicting_terms (another row of the same deal differs in some term).
    NaN compares equal to NaN here.  Repeat and conflict detection are
    aggregates joined back, never windows, so a deal or a row repeated very
    often is split across tasks like any other join key.
    """
    rows = deal_terms.filter(F.col("src_row") != units_row)
    all_cols = rows.columns
    content = [c for c in all_cols if c not in ("source_file", "src_row")]

    repeats = (rows.groupBy(*all_cols).agg(F.count(F.lit(1)).alias("copies"))
               .filter(F.col("copies") > 1).drop("copies"))
    duplicated = (_null_safe_semi_join(rows, repeats, all_cols)
                  .withColumn("issue", F.lit("duplicate_row")))

    conflicted_deals = (rows.filter(F.col("deal_id").isNotNull())
                        .select(*content).distinct()
                        .groupBy("deal_id").agg(F.count(F.lit(1)).alias("variants"))
                        .filter(F.col("variants") > 1).select("deal_id"))
    conflicting = (rows.join(conflicted_deals, "deal_id", "left_semi")
                   .withColumn("issue", F.lit("conflicting_terms")))

    any_nan = reduce(lambda a, b: a | b, [F.isnan(c) for c in DEAL_MEASURES])
    tc = F.col("total_consideration")
    flags = rows.select("source_file", "src_row", "deal_id", F.explode(F.array(
        F.when(F.col("deal_id").isNull(), F.lit("null_deal_id")),
        F.when(tc.isNull() | F.isnan(tc), F.lit("no_consideration")),
        F.when(F.col("deal_date").isNull(), F.lit("null_deal_date")),
        F.when(F.coalesce(any_nan, F.lit(False)), F.lit("nan_value")))).alias("issue")
    ).filter(F.col("issue").isNotNull())

    cols = ["source_file", "src_row", "deal_id", "issue"]
    return flags.unionByName(duplicated.select(*cols)).unionByName(conflicting.select(*cols))


def name_map_conflicts(name_map: DataFrame) -> DataFrame:
    """Names the map ties to two or more distinct deals."""
    return (name_map.groupBy("name").agg(
                F.array_sort(F.collect_set("deal_id")).alias("deal_ids"),
                F.count(F.lit(1)).alias("rows"))
            .filter(F.size("deal_ids") >= 2))


def orphan_panel_names(panel: DataFrame, name_map: DataFrame, master: DataFrame,
                       total_label: str = "TOTAL") -> DataFrame:
    """Panel names that resolve to no valid deal, with the reason.

    'unmapped': no map row with that exact name carries a deal ID.
    'no_deal': mapped, but none of its deal IDs is in the deal master.
    """
    lines = (panel.filter(F.col("name").isNotNull() & (F.col("name") != total_label))
             .groupBy("block", "name").agg(F.count(F.lit(1)).alias("lines")))
    mapped = name_map.filter(F.col("deal_id").isNotNull())
    mapped_names = mapped.select("name").distinct().withColumn("mapped", F.lit(True))
    resolved_names = (mapped.join(master.select("deal_id"), "deal_id", "left_semi")
                      .select("name").distinct().withColumn("resolved", F.lit(True)))
    flagged = (lines.join(mapped_names, "name", "left").join(resolved_names, "name", "left")
               .withColumn("reason", F.when(F.col("mapped").isNull(), F.lit("unmapped"))
                           .when(F.col("resolved").isNull(), F.lit("no_deal"))))
    return flagged.filter(F.col("reason").isNotNull()).select("block", "name", "lines", "reason")


def orphan_panel_lines(panel: DataFrame, orphans: DataFrame) -> DataFrame:
    """The quarantined panel lines themselves, tagged with their reason."""
    return panel.join(orphans.select("block", "name", "reason"), ["block", "name"])


def duplicate_panel_lines(panel: DataFrame) -> DataFrame:
    """Panel lines that occur more than once with identical content
    (NULL equal to NULL and NaN equal to NaN, as grouping does)."""
    return (panel.groupBy(*panel.columns).agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1).select("block", "name", "copies"))


def quarantine_orphan_lines(panel: DataFrame, name_map: DataFrame, master: DataFrame,
                            path: str) -> DataFrame:
    """Write the panel lines of orphan names to their own Parquet table at
    ``path`` (replacing it) and return the orphan names with their reason."""
    orphans = orphan_panel_names(panel, name_map, master)
    orphan_panel_lines(panel, orphans).write.mode("overwrite").parquet(path)
    return orphans


def panel_total_check(panel: DataFrame, total_label: str = "TOTAL") -> DataFrame:
    """The panel's own total lines against the sum of its practice lines, per
    metric and month with a figure.

    Lines that are equal in every column count once, NaN as null.  A side
    without a figure is null, and so is the difference then.
    """
    packed = P.pack_months(panel.filter(F.col("name").isNotNull()), ["block", "name", "sheet_date", "status"])
    lines = packed.withColumn("values", F.transform("values", nan_to_null)).distinct()
    # A name's lines are added up month by month while they are still whole, so
    # that no task has to keep one entry per name and month.
    months = P.month_columns(panel)
    names = lines.groupBy("block", "name").agg(*[F.sum(F.get("values", F.lit(i))).alias(m) for i, m in enumerate(months)])
    figures = P.unpivot_months(names, ["block", "name"], keep_missing=False)
    is_total = F.col("name") == total_label
    sums = figures.groupBy(F.col("block").alias("metric"), "month").agg(
        F.sum(F.when(is_total, F.col("value"))).alias("total_value"),
        F.sum(F.when(~is_total, F.col("value"))).alias("lines_value"),
        F.count_if(~is_total).alias("practices"))
    return sums.select("metric", "month", "total_value", "lines_value",
                       F.round(F.col("total_value") - F.col("lines_value"), 2).alias("difference"), "practices")
