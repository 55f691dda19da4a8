"""What acquisitions earned: effect on monthly figures, payback of the price,
growth of the same practices, their survival, and forecasts for recent deals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postacq.functions.periods import month_diff
from postacq.operators import effects, panel as P
from postacq.operators.stats import group_holdout_errors
from postacq.plans.core import COHORT_CUTOFF, CUTOFF, PREDICTORS


def _lines_once(panel: DataFrame) -> DataFrame:
    """Packed panel lines with a name; lines equal in every column count once."""
    return P.pack_months(panel.filter(F.col("name").isNotNull()), ["block", "name", "sheet_date", "status"]).distinct()


def acquisition_effect(panel: DataFrame, name_map: DataFrame, master: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """How much a month's revenue, gross profit and EBITDA change with the
    acquisition, net of each practice's level and of each calendar month.

    Equal monthly rows count once; see ``two_way_effect`` for the fit.
    """
    months = [c for c in P.month_columns(panel) if P.column_month(c) < cutoff]
    packed = P.pack_months(panel.select("block", "name", "sheet_date", *months), ["block", "name", "sheet_date"])
    lines = P.dated_lines(packed, name_map, master, "values").filter(F.col("name").isNotNull() & F.col("deal_id").isNotNull())
    return effects.acquisition_effect(lines, [P.column_month(c) for c in months])


def deal_payback(panel: DataFrame, name_map: DataFrame, master: DataFrame) -> DataFrame:
    """How much of each deal's price its EBITDA has earned back, and the first
    month since acquisition by which all of it was.

    One row per deal, date and price; prices must be positive.  Repeated panel
    lines and map rows count once, and a practice mapped to two deals counts for
    both.  Months before the acquisition do not count; losses after the payback
    month do not undo it.
    """
    version = ["deal_id", "deal_date", "total_consideration"]
    deals = master.select(*version).dropna().filter(F.col("total_consideration") > 0).distinct()
    owned = (_lines_once(panel.filter(F.col("block") == P.EBITDA))
             .join(name_map.select("name", "deal_id").distinct(), "name").join(deals, "deal_id"))
    offset = month_diff(F.col("deal_date"), F.col("month"))
    earned = (P.unpack_months(owned, version, P.month_columns(panel), keep_missing=False)
              .withColumn("month_offset", offset).filter(F.col("month_offset") >= 0)
              .groupBy(*version, "month_offset").agg(F.sum("value").alias("value")))
    # At most one row per month of a deal is left.
    so_far = F.sum("value").over(Window.partitionBy(*version).orderBy("month_offset"))
    totals = (earned.withColumn("so_far", so_far).groupBy(*version)
              .agg(F.sum("value").alias("ebitda"),
                   F.min(F.when(F.col("so_far") >= F.col("total_consideration"), F.col("month_offset")))
                   .alias("payback_offset")))
    to_date = F.coalesce("ebitda", F.lit(0.0))
    return deals.join(totals, version, "left").select(
        *version, to_date.alias("ebitda_to_date"), (to_date / F.col("total_consideration")).alias("recovered_share"),
        F.col("payback_offset").cast("int").alias("payback_offset"))


def like_for_like_growth(panel: DataFrame) -> DataFrame:
    """Year-on-year growth per metric and month over the practices that report
    both in that month and one year before.

    Repeated lines count once.  ``growth`` is null if the year before adds up to
    nothing or a loss.
    """
    lines = _lines_once(panel.filter(F.col("name") != "TOTAL"))
    figures = P.unpack_months(lines, ["block", "name"], P.month_columns(panel), keep_missing=False)
    # Each figure is one month's value and the prior value of the month a year on.
    roles = F.array(F.struct(F.col("month"), F.col("value"), F.lit(None).cast("double").alias("prior")),
                    F.struct(F.add_months("month", 12).alias("month"), F.lit(None).cast("double").alias("value"),
                             F.col("value").alias("prior")))
    both = (figures.select("block", "name", F.inline(roles))
            .groupBy("block", "name", "month").agg(F.sum("value").alias("value"), F.sum("prior").alias("prior"))
            .dropna(subset=["value", "prior"]))
    growth = F.when(F.col("prior_value") > 0, F.col("value") / F.col("prior_value") - 1)
    return (both.groupBy(F.col("block").alias("metric"), "month")
            .agg(F.count(F.lit(1)).alias("practices"), F.sum("value").alias("value"), F.sum("prior").alias("prior_value"))
            .withColumn("growth", growth))


def growth_forecast(model: DataFrame, master: DataFrame, features_all: DataFrame,
                    since: dt.date = COHORT_CUTOFF) -> DataFrame:
    """Year-3 EBITDA of deals from ``since`` on as the growth model predicts it,
    beside the reported figure.

    ``model`` has ``(term, coefficient)`` of the fit of EBITDA change on the
    drivers.  A deal gets one row for each distinct scorecard reading, and none
    without a scorecard; without a year-1 EBITDA or a driver the forecast is null.
    """
    weights = {r["term"]: r["coefficient"] for r in model.collect()}
    own = [p for p in PREDICTORS if p in master.columns]
    recent = master.filter(F.col("deal_date") >= F.lit(since)).select("deal_id", *own)
    read = features_all.select("deal_id", "name", "ebitda_y1", "ebitda_y3", *[p for p in PREDICTORS if p not in own])
    change = sum((F.col(p) * F.lit(weights[p]) for p in PREDICTORS), F.lit(weights["const"]))
    return recent.join(read, "deal_id").distinct().select(
        "deal_id", "name", "ebitda_y1", "ebitda_y3", (F.col("ebitda_y1") + change).alias("predicted_ebitda_y3"))


def driver_model_backtest(dated_drivers: DataFrame) -> DataFrame:
    """How well the regression of EBITDA change on the drivers predicts each
    acquisition year from all other years, beside the error of their mean.

    ``dated_drivers`` is the driver table with ``deal_date``.  Rows without a
    date, the change or a driver do not count.
    """
    target = "ebitda_diff"
    cases = dated_drivers.dropna(subset=["deal_date", target, *PREDICTORS]).withColumn("vintage", F.year("deal_date"))
    return group_holdout_errors(cases, "vintage", target, PREDICTORS)


def practice_survival(monthly: DataFrame, cutoff: dt.date = CUTOFF) -> DataFrame:
    """The share of acquired practices that still reports revenue so many
    months after acquisition, as a product-limit estimate.

    Practices that report on or after ``cutoff`` have not stopped: they leave
    the count at their last month before it without lowering the share.
    """
    before = F.col("month") < F.lit(cutoff)
    practices = (monthly.filter((F.col("metric") == P.REVENUE) & F.col("name").isNotNull() & F.col("deal_id").isNotNull()
                                & (F.col("month_offset") >= 0))
                 .groupBy("name", "deal_id", "acquisition_date")
                 .agg(F.max(F.when(before, F.col("month_offset"))).alias("month_offset"), F.max(~before).alias("reports"))
                 .filter(F.col("month_offset").isNotNull()))
    ends = practices.groupBy("month_offset").agg(F.count(F.lit(1)).alias("ended"), F.count_if(~F.col("reports")).alias("stopped"))
    # One row; its list has at most one entry per month of the panel.
    listed = ends.agg(F.sort_array(F.collect_list(F.struct("month_offset", "ended", "stopped"))).alias("ends"))

    def total(figure: str, where) -> Column:
        return F.aggregate(F.filter("ends", where), F.lit(0).cast("long"), lambda done, end: done + end[figure])

    last = F.array_max(F.transform("ends", lambda end: end["month_offset"]))
    months = listed.select("ends", F.explode(F.sequence(F.lit(0), last)).alias("month_offset"))
    counts = months.select("month_offset", total("ended", lambda end: end["month_offset"] >= F.col("month_offset")).alias("at_risk"),
                           total("stopped", lambda end: end["month_offset"] == F.col("month_offset")).alias("stopped"))
    steps = counts.agg(F.sort_array(F.collect_list(F.struct("month_offset", "at_risk", "stopped"))).alias("steps"))
    share = F.aggregate(F.slice("steps", 1, F.col("place") + 1), F.lit(1.0),
                        lambda left, step: left * (1 - step["stopped"] / step["at_risk"]))
    return steps.select("steps", F.posexplode("steps").alias("place", "step")).select(
        F.col("step.month_offset").cast("int").alias("month_offset"), "step.at_risk", "step.stopped", share.alias("share_reporting"))
