"""The acquisition analysis: deal master to driver importance.

Each function maps DataFrames to a DataFrame and adds no action, so a whole
chain is one logical plan that Catalyst optimises end to end.  ``Analysis``
wires the chain over the six input tables with the analysis parameters.

Join semantics throughout are bag semantics: repeated lines, map rows and
deal rows multiply rows and are never silently de-duplicated, and a NULL key
never matches anything.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postacq.functions.metrics import cagr, margin, nan_to_null, plan_variance, zero_to_null
from postacq.functions.periods import anniversary
from postacq.operators import panel as P
from postacq.operators import scorecard as S
from postacq.operators.stats import ols_fit, standardized_ols_fit, zscores
from postacq.sources.tables import DEAL_MEASURES, Tables

# Analysis defaults: years count only if they closed before the pandemic
# cutoff; the mature cohort had three full years before it.
CUTOFF = dt.date(2020, 3, 1)
COHORT_CUTOFF = dt.date(2017, 3, 1)
HORIZON_YEARS = 5
FIRST_YEAR, LAST_YEAR = 1, 3

FEATURES = [
    "ebitda_y1", "revenue_y1", "ebitda_y3", "revenue_y3", "margin_y1", "margin_y3",
    "revenue_growth", "margin_expansion", "ebitda_cagr", "ebitda_diff",
]
DRIVER_COLUMNS = DEAL_MEASURES + FEATURES
PREDICTORS = ["chairs", "margin_y1", "revenue_y1", "revenue_split",
              "deferred_payment", "earn_out_period"]
TARGETS = ["ebitda_diff", "ebitda_cagr"]
CORRELATION_COLUMNS = ["multiple_paid", "ebitda_cagr", "ebitda_y3", "ebitda_diff"]


def deal_master(deal_terms: DataFrame, units_row: int = 1) -> DataFrame:
    """Clean deal terms: drop each register's units row and unpriced deals.

    The row just under each register's header holds units, not a deal.
    Deals with no consideration (NULL or NaN) are dropped; NaN measures
    become NULL.  Repeated rows and repeated deal IDs are kept.
    """
    return (deal_terms
            .filter(F.col("src_row") != units_row)
            .filter(F.col("total_consideration").isNotNull()
                    & ~F.isnan("total_consideration"))
            .select("deal_id", "deal_date", F.col("practices").alias("name"),
                    *[nan_to_null(F.col(c)).alias(c) for c in DEAL_MEASURES]))


def acquisition_date_audit(panel: DataFrame, name_map: DataFrame, master: DataFrame,
                           null_keys_match: bool = False) -> DataFrame:
    """Each REVENUE line's own acquisition date beside its deal's date."""
    return (P.revenue_deal_lines(panel, name_map, master, null_keys_match)
            .select("deal_id", "name", "sheet_date", "deal_date"))


def annual_summary(rollup: DataFrame) -> DataFrame:
    """Revenue, gross profit and EBITDA per practice-year, side by side.

    The three metrics meet on name and year only; a year missing from any
    metric is lost.  The deal ID is the revenue row's.
    """
    def metric(m, alias, keep_deal=False):
        cols = ["name", "year_index", F.col("value").alias(alias)]
        if keep_deal:
            cols.insert(1, "deal_id")
        return rollup.filter(F.col("metric") == m).select(*cols)

    return (metric(P.REVENUE, "revenue", keep_deal=True)
            .join(metric(P.GROSS_PROFIT, "gross_profit"), ["name", "year_index"])
            .join(metric(P.EBITDA, "ebitda"), ["name", "year_index"])
            .select("name", "deal_id", "year_index", "revenue", "gross_profit", "ebitda"))


def mature_cohort(audit: DataFrame, cohort_cutoff: dt.date = COHORT_CUTOFF) -> DataFrame:
    """Distinct deals acquired strictly before the cohort cutoff."""
    return (audit.filter(F.col("deal_date") < F.lit(cohort_cutoff))
            .select("deal_id").distinct())


def modeled_ebitda(master: DataFrame, cards: DataFrame) -> DataFrame:
    """Each valid deal's yearly actual EBITDA from its scorecard sheets."""
    return (master.select("deal_id")
            .join(cards.select("deal_id", "year_index", "actual_ebitda"), "deal_id")
            .select("deal_id", "year_index", F.col("actual_ebitda").alias("modeled_ebitda")))


def weighted_variance(rollup: DataFrame, cards: DataFrame, audit: DataFrame,
                      cutoff: dt.date = CUTOFF, horizon: int = HORIZON_YEARS,
                      by_name: bool = False) -> DataFrame:
    """Actual against expected EBITDA for completed years 1 to ``horizon``,
    with ``weight``: how many rows of the variance report are like this one.

    The report repeats a deal's year for every practice name, every dated
    revenue line and every pair of scorecard sheets.  Here these are counted
    before the joins, so rows grow with deal-years.  ``by_name`` keeps the
    practice names apart.

    The EBITDA roll-up decides which practice-years exist; its sums are not
    reported.  Values come from the scorecards (NULL when there is none).  A
    year counts only if the deal date plus ``year_no`` years is strictly
    before the cutoff.
    """
    year = ["deal_id", "year_index"]
    key = ["name", *year] if by_name else year
    spine = rollup.filter((F.col("metric") == P.EBITDA) & F.col("year_index").between(0, horizon - 1))
    # The roll-up has one row for each name of a deal-year.
    spine = (spine.select(*key, F.lit(1).cast("long").alias("names")) if by_name
             else spine.groupBy(*key).agg(F.count(F.lit(1)).alias("names")))
    lines = audit.groupBy("deal_id", "deal_date").agg(F.count(F.lit(1)).alias("lines"))
    joined = (spine.join(lines, "deal_id")
              .filter(anniversary(F.col("deal_date"), F.col("year_index") + 1) < F.lit(cutoff)))
    weight = F.col("names") * F.col("lines")
    for figure in ("expected_ebitda", "actual_ebitda"):
        sheets = cards.groupBy(*year, figure).agg(F.count(F.lit(1)).alias(f"{figure}_sheets"))
        joined = joined.join(sheets, year, "left")
        weight = weight * F.coalesce(f"{figure}_sheets", F.lit(1))
    delta, delta_pct = plan_variance(F.col("expected_ebitda"), F.col("actual_ebitda"))
    return joined.select(
        *key[:-1], (F.col("year_index") + 1).cast("int").alias("year_no"),
        "actual_ebitda", "expected_ebitda", delta.alias("delta"), delta_pct.alias("delta_pct"),
        weight.alias("weight"))


def ebitda_variance(rollup: DataFrame, cards: DataFrame, audit: DataFrame,
                    cutoff: dt.date = CUTOFF, horizon: int = HORIZON_YEARS) -> DataFrame:
    """The variance report: each row of ``weighted_variance`` by name, as
    often as it counts.  Not sorted; see ``sorted_variance``.

    Rows are dealt out by name before they are repeated, so a deal with many
    names does not stay in one task.
    """
    rows = weighted_variance(rollup, cards, audit, cutoff, horizon, by_name=True)
    dealt = rows.repartition("deal_id", "year_no", "name")
    return dealt.select("*", F.explode(F.sequence(F.lit(1).cast("long"), "weight"))).drop("weight", "col")


def sorted_variance(variance: DataFrame) -> DataFrame:
    """The variance report in deal and year order (the exported order)."""
    return variance.orderBy(F.asc_nulls_last("deal_id"), F.asc_nulls_last("year_no"))


def pair_years(df: DataFrame, key: list[str], year_col: str, first: int, last: int,
               values: list[str]) -> DataFrame:
    """Self-join two years of each key side by side; both must exist.

    Output columns are ``<value>_y<first>`` and ``<value>_y<last>``.
    """
    def side(year):
        return (df.filter(F.col(year_col) == year)
                .select(*key, *[F.col(v).alias(f"{v}_y{year}") for v in values]))
    return side(last).join(side(first), key)


def growth_features_all(cards: DataFrame, master: DataFrame,
                        first_index: int = FIRST_YEAR - 1,
                        last_index: int = LAST_YEAR - 1) -> DataFrame:
    """Year-1 to year-3 margins, growth and EBITDA change per mapped scorecard.

    Revenue and actual EBITDA of scorecard rows with the same name, deal and
    year are combined in every pairing; year 1 pairings meet year 3 pairings.
    Zeros count as not reported.  The growth rate of EBITDA that changes sign
    is -1.  Each row then takes ``multiple_paid`` from every deal-master row
    of its deal.
    """
    key = ["name", "deal_id", "year_index"]
    years = cards.filter(F.col("year_index").isin(first_index, last_index))
    pairs = (years.select(*key, "revenue")
             .join(years.select(*key, F.col("actual_ebitda").alias("ebitda")), key))
    paired = pair_years(pairs, ["name", "deal_id"], "year_index", first_index, last_index,
                        ["revenue", "ebitda"])
    span = last_index - first_index
    e1 = zero_to_null(F.col(f"ebitda_y{first_index}"))
    r1 = zero_to_null(F.col(f"revenue_y{first_index}"))
    e3 = zero_to_null(F.col(f"ebitda_y{last_index}"))
    r3 = zero_to_null(F.col(f"revenue_y{last_index}"))
    base = paired.select("name", "deal_id", e1.alias("ebitda_y1"), r1.alias("revenue_y1"),
                         e3.alias("ebitda_y3"), r3.alias("revenue_y3"))
    m1 = margin(F.col("ebitda_y1"), F.col("revenue_y1"))
    m3 = margin(F.col("ebitda_y3"), F.col("revenue_y3"))
    features = base.select(
        "name", "deal_id", "ebitda_y1", "revenue_y1", "ebitda_y3", "revenue_y3",
        m1.alias("margin_y1"), m3.alias("margin_y3"),
        (F.col("revenue_y3") - F.col("revenue_y1")).alias("revenue_growth"),
        (m3 - m1).alias("margin_expansion"),
        cagr(F.col("ebitda_y1"), F.col("ebitda_y3"), span, on_sign_flip=-1.0).alias("ebitda_cagr"),
        (F.col("ebitda_y3") - F.col("ebitda_y1")).alias("ebitda_diff"))
    return features.join(master.select("deal_id", "multiple_paid"), "deal_id").select(
        "name", "deal_id", *FEATURES, "multiple_paid")


def growth_features(features_all: DataFrame, cohort: DataFrame) -> DataFrame:
    """Growth features limited to the mature cohort."""
    return features_all.join(cohort, "deal_id", "left_semi").select(features_all.columns)


def driver_table(master: DataFrame, cohort: DataFrame, features_all: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Deal terms with growth features for the cohort; deals without
    features keep one row of NULL features.  ``keep`` names more columns of
    the deal master to carry along."""
    terms = master.join(cohort, "deal_id", "left_semi").select("deal_id", *keep, *DEAL_MEASURES)
    feats = features_all.select("deal_id", *FEATURES)
    return terms.join(feats, "deal_id", "left").select("deal_id", *keep, *DRIVER_COLUMNS)


def correlation_inputs(driver: DataFrame) -> DataFrame:
    return driver.select("deal_id", *CORRELATION_COLUMNS)


def driver_zscores(driver: DataFrame) -> DataFrame:
    return zscores(driver, DRIVER_COLUMNS)


def complete_driver_rows(z: DataFrame) -> DataFrame:
    """Standardised rows with no NULL in any of the driver columns."""
    return z.dropna(how="any", subset=DRIVER_COLUMNS)


def driver_importance(driver: DataFrame) -> DataFrame:
    """Standardised least-squares coefficients for both growth targets.

    The order matters: standardise over all cohort rows, then drop rows
    with a NULL in any driver column, then fit.  All of it is derived from
    one aggregate over the driver table (see ``standardized_ols_fit``).
    """
    return standardized_ols_fit(driver, DRIVER_COLUMNS, TARGETS, PREDICTORS)


def incomplete_driver_rows(driver: DataFrame) -> DataFrame:
    """Driver rows the regressions drop, naming the missing columns."""
    z = driver_zscores(driver)
    missing = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in DRIVER_COLUMNS]),
                       lambda x: x.isNotNull())
    return (z.select("deal_id", missing.alias("missing"))
            .withColumn("n_missing", F.size("missing").cast("int"))
            .filter(F.col("n_missing") > 0))


def raw_driver_regression(driver: DataFrame, target: str = "ebitda_diff") -> DataFrame:
    """Least squares in the drivers' own units, complete rows only."""
    rows = driver.dropna(how="any", subset=[target] + PREDICTORS)
    return ols_fit(rows, [target], PREDICTORS).select("term", "coefficient")


class Analysis:
    """The analysis chain over one folder of input tables.

    Intermediate results are plain lazy DataFrames; nothing runs until a
    caller triggers an action.
    """

    def __init__(self, spark: SparkSession, folder: str, cutoff: dt.date = CUTOFF,
                 cohort_cutoff: dt.date = COHORT_CUTOFF, horizon: int = HORIZON_YEARS,
                 null_keys_match: bool = False):
        self.spark = spark
        self.tables = Tables(spark, folder)
        self.cutoff = cutoff
        self.cohort_cutoff = cohort_cutoff
        self.horizon = horizon
        self.null_keys_match = null_keys_match

    @cached_property
    def master(self) -> DataFrame:
        return deal_master(self.tables.deal_terms)

    @cached_property
    def audit(self) -> DataFrame:
        t = self.tables
        return acquisition_date_audit(t.panel_lines, t.practice_map, self.master,
                                      self.null_keys_match)

    @cached_property
    def monthly(self) -> DataFrame:
        t = self.tables
        return P.align_to_acquisition(t.panel_lines, t.practice_map, self.master,
                                      self.null_keys_match)

    @cached_property
    def rollup(self) -> DataFrame:
        return P.annual_rollup(self.monthly)

    @cached_property
    def summary(self) -> DataFrame:
        return annual_summary(self.rollup)

    @cached_property
    def practice_sheets(self) -> DataFrame:
        return S.entity_sheets(self.tables.workbook_sheets)

    @cached_property
    def cards(self) -> DataFrame:
        t = self.tables
        return S.scorecards(t.sheet_cells, t.workbook_sheets, t.scorecard_map)

    @cached_property
    def cohort(self) -> DataFrame:
        return mature_cohort(self.audit, self.cohort_cutoff)

    @cached_property
    def variance(self) -> DataFrame:
        return ebitda_variance(self.rollup, self.cards, self.audit, self.cutoff, self.horizon)

    @cached_property
    def deal_years(self) -> DataFrame:
        return weighted_variance(self.rollup, self.cards, self.audit, self.cutoff, self.horizon)

    @cached_property
    def practice_years(self) -> DataFrame:
        return weighted_variance(self.rollup, self.cards, self.audit, self.cutoff, self.horizon,
                                 by_name=True)

    @cached_property
    def features_all(self) -> DataFrame:
        return growth_features_all(self.cards, self.master)

    @cached_property
    def features(self) -> DataFrame:
        return growth_features(self.features_all, self.cohort)

    @cached_property
    def driver(self) -> DataFrame:
        return driver_table(self.master, self.cohort, self.features_all)
