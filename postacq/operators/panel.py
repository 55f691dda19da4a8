"""Monthly panel operators: unpivot, event alignment and annual roll-up.

The panel arrives wide (one column per calendar month).  Right after the
scan the month columns are folded into one array, joins that attach deal
IDs and acquisition dates run on those packed lines (one row per line), and
only then is each line exploded to month rows: the joins move far fewer,
denser rows than they would after the unpivot, and plans stay narrow.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postacq.functions.metrics import nan_to_null
from postacq.functions.periods import month_diff, relative_date, relative_year

REVENUE = "REVENUE"
GROSS_PROFIT = "GROSS PROFIT"
EBITDA = "EBITDA"
METRICS = (REVENUE, GROSS_PROFIT, EBITDA)


def month_columns(panel: DataFrame) -> list[str]:
    """The month columns (``m_YYYY_MM``) of a wide panel, in schema order."""
    return [c for c in panel.columns
            if len(c) == 9 and c.startswith("m_") and c[2:6].isdigit() and c[7:9].isdigit()]


def column_month(c: str) -> dt.date:
    return dt.date(int(c[2:6]), int(c[7:9]), 1)


def pack_months(panel: DataFrame, keep: list) -> DataFrame:
    """Keep ``keep`` and fold every month column into one ``values`` array.

    Carrying one array column through joins keeps plans narrow; the month
    of each element is recovered from its position after ``unpack_months``.
    """
    months = month_columns(panel)
    return panel.select(*keep, F.array(*[F.col(c) for c in months]).alias("values"))


def unpack_months(packed: DataFrame, ids: list[str], months: list[str],
                  keep_missing: bool = True) -> DataFrame:
    """``values`` array to ``(*ids, month, value)`` rows; NaN becomes NULL.

    With ``keep_missing`` every element yields a row; otherwise elements
    without a value are dropped.
    """
    calendar = F.array(*[F.lit(column_month(c)) for c in months])
    long = packed.select(*ids, F.posexplode("values").alias("pos", "value"))
    if not keep_missing:
        long = long.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    return long.select(*ids, F.element_at(calendar, F.col("pos") + 1).alias("month"),
                       nan_to_null(F.col("value")).alias("value"))


def unpivot_months(lines: DataFrame, ids: list[str], keep_missing: bool = True) -> DataFrame:
    """Wide month columns to ``(*ids, month, value)`` rows (see ``unpack_months``)."""
    months = month_columns(lines)
    return unpack_months(pack_months(lines, ids), ids, months, keep_missing)


def panel_long(panel: DataFrame) -> DataFrame:
    """Every panel line as one row per month column, missing months kept."""
    lines = panel.select(F.col("block").alias("metric"), "name", "sheet_date",
                         *month_columns(panel))
    return unpivot_months(lines, ["metric", "name", "sheet_date"], keep_missing=True)


def revenue_deal_lines(panel: DataFrame, name_map: DataFrame, deals: DataFrame,
                       null_keys_match: bool = False) -> DataFrame:
    """REVENUE lines resolved to valid deals: line x map row x deal row.

    Joins keep only matches and repeated lines, map rows and deal rows
    multiply rows.  NULL keys never match unless ``null_keys_match`` is set,
    in which case a missing name or deal ID matches another missing one
    (null-safe equality), as spreadsheet tools that treat blanks as equal do.
    """
    revenue = panel.filter(F.col("block") == REVENUE)
    if not null_keys_match:
        return (revenue.join(name_map.select("name", "deal_id"), "name")
                .join(deals.select("deal_id", "deal_date"), "deal_id"))
    m = name_map.select(F.col("name").alias("map_name"), "deal_id")
    d = deals.select(F.col("deal_id").alias("deal_key"), "deal_date")
    lines = revenue.join(m, revenue["name"].eqNullSafe(m["map_name"])).drop("map_name")
    return lines.join(d, lines["deal_id"].eqNullSafe(d["deal_key"])).drop("deal_key")


def align_to_acquisition(panel: DataFrame, name_map: DataFrame, deals: DataFrame,
                         null_keys_match: bool = False) -> DataFrame:
    """Long monthly rows of all three metrics, dated from each acquisition.

    REVENUE lines take the deal date of the deal they resolve to.  GROSS
    PROFIT and EBITDA lines carry no date of their own: they take the
    acquisition dates of the resolved REVENUE lines of the same name, and
    their deal IDs from the name map directly.  Lines without an acquisition
    date give no rows; months without a value give no rows.
    """
    months = month_columns(panel)
    packed = pack_months(panel, ["block", "name", "sheet_date"])
    return date_packed_lines(packed, months, name_map, deals, null_keys_match)


def date_packed_lines(packed: DataFrame, months: list[str], name_map: DataFrame,
                      deals: DataFrame, null_keys_match: bool = False) -> DataFrame:
    """``align_to_acquisition`` on lines whose months are already packed."""
    return explode_dated_lines(dated_lines(packed, name_map, deals, "values", null_keys_match), months)


def dated_lines(packed: DataFrame, name_map: DataFrame, deals: DataFrame, figures: str,
                null_keys_match: bool = False) -> DataFrame:
    """Lines of all metrics with deal and acquisition date; column ``figures``
    holds their months, packed in any form."""
    resolved = (revenue_deal_lines(packed, name_map, deals, null_keys_match)
                .filter(F.col("deal_date").isNotNull()))
    revenue_rows = resolved.select(
        F.col("block").alias("metric"), "name", "deal_id",
        F.col("deal_date").alias("acquisition_date"), figures)
    dates_by_name = resolved.select("name", F.col("deal_date").alias("acquisition_date"))
    other_rows = (packed.filter(F.col("block").isin(GROSS_PROFIT, EBITDA))
                  .join(dates_by_name, "name")
                  .join(name_map.select("name", "deal_id"), "name", "left")
                  .select(F.col("block").alias("metric"), "name", "deal_id",
                          "acquisition_date", figures))
    return revenue_rows.unionByName(other_rows)


def explode_dated_lines(lines: DataFrame, months: list[str]) -> DataFrame:
    """Dated packed lines ``(metric, name, deal_id, acquisition_date, values)``
    to month rows with their offset from the acquisition month."""
    return with_offsets(unpack_months(lines, ["metric", "name", "deal_id", "acquisition_date"], months,
                                      keep_missing=False))


def with_offsets(long: DataFrame) -> DataFrame:
    """Dated month rows with their distance from the acquisition month."""
    offset = month_diff(F.col("acquisition_date"), F.col("month"))
    return long.select(
        "metric", "name", "deal_id", "acquisition_date", "month",
        offset.alias("month_offset"),
        relative_date(offset).alias("relative_date"),
        "value")


def annual_rollup(monthly: DataFrame) -> DataFrame:
    """Sum monthly values per metric, practice, deal and year since acquisition.

    Rows with a NULL name or deal ID are dropped before grouping.  Partial
    years are summed as they are, not scaled.
    """
    return (monthly
            .filter(F.col("name").isNotNull() & F.col("deal_id").isNotNull())
            .groupBy("metric", "name", "deal_id",
                     relative_year(F.col("month_offset")).alias("year_index"))
            .agg(F.sum("value").alias("value")))
