"""Reports derived from the analysis chain.

Each report is one or two aggregates over an intermediate result.  Where a
report must multiply rows by a join (for example every variance row with
every dated panel line of its deal), both sides are aggregated to the join
key first and the counts multiplied, so the join never materialises the
product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postacq.functions.metrics import cagr, nan_to_null, safe_ratio, zero_to_null
from postacq.functions.periods import month_diff, month_label, relative_year
from postacq.operators import panel as P
from postacq.operators import scorecard as S
from postacq.plans.core import CORRELATION_COLUMNS, FEATURES, FIRST_YEAR, LAST_YEAR, pair_years
from postacq.sources.tables import DEAL_MEASURES


def stacked_stats(df: DataFrame, columns: list[str], label: str, stats: dict) -> DataFrame:
    """One aggregate over all columns, returned as one row per column.

    ``stats`` maps an output name to a function of the column name giving
    an aggregate expression.
    """
    wide = df.agg(*[fn(c).alias(f"{s}__{c}") for c in columns for s, fn in stats.items()])
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias(label), *[F.col(f"{s}__{c}").alias(s) for s in stats])
        for c in columns])))


# ---- dates --------------------------------------------------------------

def date_mismatch_report(audit: DataFrame) -> DataFrame:
    """Audit rows whose panel date and deal date are not both present and equal."""
    same = (F.col("sheet_date").isNotNull() & F.col("deal_date").isNotNull()
            & (F.col("sheet_date") == F.col("deal_date")))
    return audit.filter(~same).select(
        "deal_id", "name", "sheet_date", "deal_date",
        F.datediff("deal_date", "sheet_date").cast("int").alias("days_diff"))


# ---- plan attainment ------------------------------------------------------

def _rows(condition) -> Column:
    """Rows of the variance report that meet a condition, from weighted ones."""
    return F.sum(F.when(condition, F.col("weight")).otherwise(0))


def _mean_delta_pct(condition) -> Column:
    """Mean of the known ``delta_pct`` of those rows."""
    known = condition & F.col("delta_pct").isNotNull()
    return (F.sum(F.when(known, F.col("delta_pct") * F.col("weight")))
            / F.sum(F.when(known, F.col("weight"))))


def plan_attainment_by_year(variance: DataFrame) -> DataFrame:
    """How many rows of the variance report missed or beat their plan, per
    year.  ``variance`` has weighted rows."""
    d = F.col("delta")
    return variance.groupBy("year_no").agg(
        F.sum("weight").alias("rows"),
        F.countDistinct("deal_id").alias("deals"),
        _rows(d > 0).alias("shortfalls"),
        _rows(d < 0).alias("beats"),
        _rows(d == 0).alias("on_plan"),
        _rows(d.isNull()).alias("unknown"),
        _mean_delta_pct(F.lit(True)).alias("mean_delta_pct"))


def attainment_by_vintage(variance: DataFrame, audit: DataFrame) -> DataFrame:
    """Plan attainment by acquisition year and year since acquisition.

    Every row of the variance report pairs with every audit row of its deal.
    ``variance`` has weighted rows, and both sides are reduced to per-deal
    counts and sums first; the join then multiplies aggregates.
    """
    both = F.col("expected_ebitda").isNotNull() & F.col("actual_ebitda").isNotNull()
    per_deal_year = variance.groupBy("deal_id", "year_no").agg(
        F.sum("weight").alias("n"),
        _rows(F.col("delta") > 0).alias("short"),
        _rows(F.col("delta") < 0).alias("beat"),
        _rows(both).alias("n_both"),
        F.sum(F.when(both, F.col("expected_ebitda") * F.col("weight"))).alias("exp"),
        F.sum(F.when(both, F.col("actual_ebitda") * F.col("weight"))).alias("act"))
    per_deal_vintage = (audit.groupBy("deal_id", F.year("deal_date").alias("vintage"))
                        .agg(F.count(F.lit(1)).alias("k")))
    k = F.col("k")
    return (per_deal_year.join(per_deal_vintage, "deal_id")
            .groupBy("vintage", "year_no").agg(
                F.sum(F.col("n") * k).alias("rows"),
                F.sum(F.col("short") * k).alias("shortfalls"),
                F.sum(F.col("beat") * k).alias("beats"),
                F.sum(F.col("n_both") * k).alias("n_both"),
                F.sum(F.col("exp") * k).alias("sum_expected"),
                F.sum(F.col("act") * k).alias("sum_actual"))
            .select(F.col("vintage").cast("int"), "year_no", "rows", "shortfalls", "beats",
                    F.when(F.col("n_both") > 0, F.col("sum_expected")).alias("sum_expected"),
                    F.when(F.col("n_both") > 0, F.col("sum_actual")).alias("sum_actual")))


def deal_plan_totals(variance: DataFrame) -> DataFrame:
    """Per deal, distinct completed-year plan and actual EBITDA, summed."""
    distinct_years = (variance
                      .filter(F.col("expected_ebitda").isNotNull() & F.col("actual_ebitda").isNotNull())
                      .select("deal_id", "year_no", "expected_ebitda", "actual_ebitda").distinct())
    totals = distinct_years.groupBy("deal_id").agg(
        F.countDistinct("year_no").cast("int").alias("years"),
        F.sum("expected_ebitda").alias("expected_total"),
        F.sum("actual_ebitda").alias("actual_total"))
    shortfall = F.col("expected_total") - F.col("actual_total")
    return totals.select("deal_id", "years", "expected_total", "actual_total",
                         shortfall.alias("shortfall"),
                         safe_ratio(shortfall, F.col("expected_total")).alias("shortfall_pct"))


def top_shortfalls(variance: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` deals with the largest total shortfall against plan, from
    weighted variance rows.

    ``orderBy`` followed by ``limit`` plans as a per-partition top-k, so no
    full sort happens; the rank is numbered on the ``top`` surviving rows.
    """
    totals = (variance.filter(F.col("delta").isNotNull())
              .groupBy("deal_id").agg(F.sum(F.col("delta") * F.col("weight")).alias("total_shortfall"),
                                      F.countDistinct("year_no").cast("int").alias("years")))
    order = [F.desc("total_shortfall"), F.asc("deal_id")]
    best = totals.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "deal_id", "total_shortfall", "years")


def deal_ebitda_change(plan: DataFrame, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """Actual EBITDA of year ``last`` less that of year ``first``, one row for
    each deal that has both years in ``deal_year_plan``."""
    def year(number):
        return F.max(F.when(F.col("year_no") == number, F.col("actual_ebitda")))

    return (plan.filter(F.col("year_no").isin(first, last)).groupBy("deal_id")
            .agg(year(last).alias(f"ebitda_y{last}"), year(first).alias(f"ebitda_y{first}"),
                 F.count(F.lit(1)).alias("years"))
            .filter("years = 2").drop("years")
            .withColumn("ebitda_diff", F.col(f"ebitda_y{last}") - F.col(f"ebitda_y{first}")))


def deal_ebitda_yearly_change(plan: DataFrame) -> DataFrame:
    """Actual EBITDA of each deal's year less that of the year before, where
    ``deal_year_plan`` has both."""
    years = Window.partitionBy("deal_id").orderBy("year_no")
    prior = F.lag(F.struct("year_no", "actual_ebitda")).over(years)
    return (plan.select("deal_id", "year_no", "actual_ebitda",
                        prior["actual_ebitda"].alias("prior_ebitda"), prior["year_no"].alias("prior_year"))
            .filter("prior_year = year_no - 1").drop("prior_year")
            .withColumn("change", F.col("actual_ebitda") - F.col("prior_ebitda")))


def ebitda_variance_wide(variance: DataFrame, horizon: int = 5) -> DataFrame:
    """Mean shortfall share of each practice, a column per year, from
    weighted variance rows by name."""
    return variance.groupBy("name", "deal_id").agg(*[
        _mean_delta_pct(F.col("year_no") == y).alias(f"delta_pct_y{y}")
        for y in range(1, horizon + 1)])


def variance_quantiles(variance: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of the shortfall share per year.

    ``percentile_approx`` keeps a bounded sketch per group, so a hot year
    costs no more memory than any other; ``accuracy`` bounds the rank error
    to about n / accuracy.
    """
    q = F.percentile_approx("delta_pct", [0.25, 0.5, 0.75], accuracy)
    return (variance.filter(F.col("delta_pct").isNotNull())
            .groupBy("year_no").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("year_no", "n", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p75")))


# ---- scorecards -----------------------------------------------------------

def scorecard_vs_panel_check(rollup: DataFrame, cards: DataFrame, years: int = 5) -> DataFrame:
    key = ["deal_id", "year_index"]
    panel = (rollup.filter((F.col("metric") == P.EBITDA)
                           & F.col("year_index").between(0, years - 1))
             .groupBy(*key).agg(F.sum("value").alias("panel_ebitda")))
    card = cards.groupBy(*key).agg(F.sum("actual_ebitda").alias("scorecard_ebitda"))
    return panel.join(card, key, "full").select(
        *key, "panel_ebitda", "scorecard_ebitda",
        (F.col("scorecard_ebitda") - F.col("panel_ebitda")).alias("diff"))


def _mapped_sheet_cell(cells: DataFrame, cards: DataFrame, position, field, alias) -> DataFrame:
    sheets = cards.select("workbook", "name", "deal_id").distinct()
    value = S.cell_value(cells, sheets.select("workbook", F.col("name").alias("sheet")),
                         position, field, alias)
    return sheets.join(value, (sheets["workbook"] == value["workbook"])
                       & (sheets["name"] == value["sheet"]), "left").select(
        sheets["workbook"], "name", "deal_id", alias)


def price_paid_check(cells: DataFrame, cards: DataFrame, master: DataFrame) -> DataFrame:
    sheets = _mapped_sheet_cell(cells, cards, S.PRICE_CELL, "number", "sheet_price")
    paired = sheets.join(master.select("deal_id", "total_consideration"), "deal_id", "left")
    both = F.col("sheet_price").isNotNull() & F.col("total_consideration").isNotNull()
    return paired.select("workbook", "name", "deal_id", "sheet_price", "total_consideration",
                         F.when(both, F.col("sheet_price") == F.col("total_consideration"))
                         .alias("matches"))


def scorecard_date_check(cells: DataFrame, cards: DataFrame, master: DataFrame) -> DataFrame:
    sheets = _mapped_sheet_cell(cells, cards, S.DEAL_DATE_CELL, "date", "sheet_date")
    paired = sheets.join(master.select("deal_id", "deal_date"), "deal_id", "left")
    return paired.select("workbook", "name", "deal_id", "sheet_date", "deal_date",
                         F.datediff("deal_date", "sheet_date").cast("int").alias("days_diff"))


def scorecard_completeness(cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """Usable, zero, blank and text figures of each sheet's five-year grid."""
    grid = S.grid_cells(cells, sheets)
    counts = grid.groupBy("workbook", "sheet", "col").agg(
        F.count_if(F.col("number").isNotNull() & (F.col("number") != 0)).alias("numeric"),
        F.count_if(F.col("number") == 0).alias("zero"),
        F.count_if(F.col("text").isNotNull()).alias("text"))
    measures = F.inline(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.lit(c).alias("col"))
        for m, c in S.MEASURE_COLUMNS.items()]))
    spine = sheets.select("workbook", "sheet", measures)
    joined = spine.join(counts, ["workbook", "sheet", "col"], "left")
    numeric = F.coalesce("numeric", F.lit(0)).cast("int")
    zero = F.coalesce("zero", F.lit(0)).cast("int")
    text = F.coalesce("text", F.lit(0)).cast("int")
    return joined.select("workbook", "sheet", "measure", numeric.alias("numeric"),
                         zero.alias("zero"),
                         (F.lit(S.YEARS) - numeric - zero - text).cast("int").alias("blank"),
                         text.alias("text"))


def implied_multiples(cells: DataFrame, sheets: DataFrame) -> DataFrame:
    """Price paid (F5) over each year's expected EBITDA, zero counting as missing."""
    series = S.sheet_series_wide(cells, sheets)
    price = S.cell_value(cells, sheets, S.PRICE_CELL, "number", "price")
    return series.join(price, ["workbook", "sheet"], "left").select(
        "workbook", "sheet", "year_index",
        safe_ratio(F.col("price"), zero_to_null(F.col("expected_ebitda"))).alias("implied_multiple"))


def scorecard_wide(cells: DataFrame, sheets: DataFrame, sheet_map: DataFrame) -> DataFrame:
    """Each mapped sheet's five yearly values as one row per measure.

    Years are gathered per sheet before the map join, so repeated map rows
    repeat whole rows instead of being collapsed by a group-by.
    """
    long = S.sheet_series_long(cells, sheets)
    wide = long.groupBy("workbook", "sheet", "measure").agg(*[
        F.max(F.when(F.col("year_index") == y, F.col("value"))).alias(f"y{y}")
        for y in range(S.YEARS)])
    mapped = wide.join(S.valid_sheet_map(sheet_map), wide["sheet"] == F.col("name"))
    return mapped.select("measure", "workbook", "name", "deal_id",
                         *[f"y{y}" for y in range(S.YEARS)])


def unmapped_sheets(sheets: DataFrame, sheet_map: DataFrame) -> DataFrame:
    mapped = S.valid_sheet_map(sheet_map)
    return sheets.join(mapped, sheets["sheet"] == mapped["name"], "left_anti").select(
        "workbook", "sheet", "sheet_index")


# ---- growth ---------------------------------------------------------------

def cagr_sign_flips(features_all: DataFrame) -> DataFrame:
    flips = F.signum("ebitda_y1") * F.signum("ebitda_y3") < 0
    return features_all.filter(flips).select("name", "deal_id", "ebitda_y1", "ebitda_y3",
                                             "ebitda_cagr")


def cohort_growth_summary(features: DataFrame) -> DataFrame:
    return stacked_stats(features, FEATURES, "feature", {
        "n": F.count, "mean": F.avg, "minimum": F.min, "maximum": F.max})


def group_cagr(rollup: DataFrame, start: int = 0, end: int = 2) -> DataFrame:
    """EBITDA compound growth per deal between two years of the roll-up.

    When several names report a year for one deal, the smallest name wins.
    """
    e = rollup.filter(F.col("metric") == P.EBITDA)

    def endpoint(year):
        return F.min_by(F.when(F.col("year_index") == year, F.struct("name", "value")),
                        F.when(F.col("year_index") == year, F.col("name")))["value"]

    per_deal = e.groupBy("deal_id").agg(endpoint(start).alias("ebitda_start"),
                                        endpoint(end).alias("ebitda_end"))
    return per_deal.select("deal_id", "ebitda_start", "ebitda_end",
                           cagr(F.col("ebitda_start"), F.col("ebitda_end"), end - start,
                                on_sign_flip=None).alias("ebitda_cagr"))


def multiple_vs_growth_bands(driver: DataFrame) -> DataFrame:
    return (driver.filter(F.col("multiple_paid").isNotNull())
            .groupBy("multiple_paid").agg(
                F.count(F.lit(1)).alias("rows"),
                F.avg("ebitda_cagr").alias("mean_ebitda_cagr"),
                F.avg("ebitda_diff").alias("mean_ebitda_diff"),
                F.count("ebitda_diff").alias("with_features")))


def driver_correlations(inputs: DataFrame, columns: list[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Pearson correlation of every ordered column pair over jointly non-null rows."""
    pairs = [(a, b) for a in columns for b in columns]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        x, y = F.when(both, F.col(a)), F.when(both, F.col(b))
        # corr() fails on a constant column, or gives it a rounding error's.
        varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        aggs += [F.count_if(both).alias(f"n{i}"),
                 F.when(varies, F.covar_pop(x, y) / (F.stddev_pop(x) * F.stddev_pop(y))).alias(f"r{i}")]
    wide = inputs.agg(*aggs)
    rows = F.inline(F.array(*[
        F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                 F.col(f"n{i}").alias("n"),
                 F.when(F.col(f"n{i}") >= 2, nan_to_null(F.col(f"r{i}"))).alias("correlation"))
        for i, (a, b) in enumerate(pairs)]))
    return wide.select(rows)


def deal_term_moments(master: DataFrame) -> DataFrame:
    return stacked_stats(master, DEAL_MEASURES, "term", {
        "n": F.count, "mean": F.avg, "std_pop": F.stddev_pop,
        "minimum": F.min, "maximum": F.max})


def driver_moments(driver: DataFrame, columns: list[str]) -> DataFrame:
    return stacked_stats(driver, columns, "column", {
        "n": F.count, "mean": F.avg, "std_pop": F.stddev_pop})


# ---- monthly panel --------------------------------------------------------

def pre_post_acquisition_growth(summary: DataFrame) -> DataFrame:
    paired = pair_years(summary, ["name", "deal_id"], "year_index", -1, 0,
                        ["revenue", "ebitda"])
    pre_r, post_r = F.col("revenue_y-1"), F.col("revenue_y0")
    pre_e, post_e = F.col("ebitda_y-1"), F.col("ebitda_y0")
    return paired.select("name", "deal_id", pre_r.alias("revenue_pre"), post_r.alias("revenue_post"),
                         pre_e.alias("ebitda_pre"), post_e.alias("ebitda_post"),
                         (safe_ratio(post_r, pre_r) - 1).alias("revenue_growth"),
                         (post_e - pre_e).alias("ebitda_change"))


def practice_year_margins(summary: DataFrame) -> DataFrame:
    return summary.select("name", "deal_id", "year_index",
                          safe_ratio(F.col("gross_profit"), F.col("revenue")).alias("gross_margin"),
                          safe_ratio(F.col("ebitda"), F.col("revenue")).alias("ebitda_margin"))


def vintage_performance(monthly: DataFrame) -> DataFrame:
    return (monthly.filter(F.col("name").isNotNull() & F.col("deal_id").isNotNull())
            .groupBy("metric", F.year("acquisition_date").cast("int").alias("vintage"),
                     relative_year(F.col("month_offset")).alias("year_index"))
            .agg(F.countDistinct("name").alias("practices"), F.sum("value").alias("total")))


def event_time_curve(monthly: DataFrame, before: int = 24, after: int = 59) -> DataFrame:
    rows = monthly.filter(F.col("month_offset").between(-before, after)
                          & F.col("metric").isin(P.REVENUE, P.EBITDA))
    is_rev = F.col("metric") == P.REVENUE
    curve = rows.groupBy("month_offset").agg(
        F.sum(F.when(is_rev, F.col("value"))).alias("revenue"),
        F.sum(F.when(~is_rev, F.col("value"))).alias("ebitda"),
        F.countDistinct(F.when(is_rev, F.col("name"))).alias("practices"))
    return curve.select("month_offset", "revenue", "ebitda",
                        safe_ratio(F.col("ebitda"), F.col("revenue")).alias("margin"),
                        "practices")


def monthly_totals_by_month(monthly: DataFrame) -> DataFrame:
    return (monthly.groupBy("metric", month_label(F.col("month")).alias("month_label"))
            .agg(F.sum("value").alias("total"), F.countDistinct("name").alias("practices")))


def approx_practice_counts(monthly: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting practices per metric and month.

    HyperLogLog++ sketches merge across partitions in constant memory per
    group; ``rsd`` is the target relative standard deviation.
    """
    return (monthly.groupBy("metric", "month")
            .agg(F.approx_count_distinct("name", rsd).alias("practices")))


def panel_coverage(panel: DataFrame) -> DataFrame:
    """Reporting span and gaps of each panel name per block.

    Month rows are reduced to distinct (block, name, month) before the
    per-name aggregate, so a long-reporting name costs one row per month.
    """
    named = panel.filter(F.col("name").isNotNull())
    lines = named.groupBy("block", "name").agg(F.count(F.lit(1)).alias("lines"))
    long = P.unpivot_months(named.select("block", "name", *P.month_columns(panel)),
                            ["block", "name"], keep_missing=False)
    months = (long.select("block", "name", "month").distinct()
              .groupBy("block", "name").agg(F.min("month").alias("first_month"),
                                            F.max("month").alias("last_month"),
                                            F.count(F.lit(1)).alias("months")))
    joined = lines.join(months, ["block", "name"], "left")
    n = F.coalesce(F.col("months"), F.lit(0)).cast("int")
    span = month_diff(F.col("first_month"), F.col("last_month")) + 1
    return joined.select("block", "name", "lines", "first_month", "last_month",
                         n.alias("months"),
                         F.coalesce(span - n, F.lit(0)).cast("int").alias("gaps"))


def deal_year_plan(variance: DataFrame, cards: DataFrame) -> DataFrame:
    """Plan against actual EBITDA per deal and completed year, counted once.

    The variance report repeats a deal-year once per practice name, dated
    revenue line and pair of scorecard sheets.  Here each of the deal's
    distinct scorecard sheets (workbook and title) contributes its figures
    once, summed over the sheets, for the deal-years the report keeps.
    Sheets of a deal-year are aggregated before the join, so the output
    grows with deal-years, not with their products.
    """
    years = variance.select("deal_id", "year_no").distinct()
    sheets = (cards.select("workbook", "name", "deal_id", "year_index",
                           "expected_ebitda", "actual_ebitda").distinct()
              .groupBy("deal_id", (F.col("year_index") + 1).cast("int").alias("year_no"))
              .agg(F.count(F.lit(1)).cast("int").alias("sheets"),
                   F.sum("expected_ebitda").alias("expected_ebitda"),
                   F.sum("actual_ebitda").alias("actual_ebitda")))
    joined = years.join(sheets, ["deal_id", "year_no"], "left")
    shortfall = F.col("expected_ebitda") - F.col("actual_ebitda")
    return joined.select("deal_id", "year_no", F.coalesce("sheets", F.lit(0)).alias("sheets"),
                         "expected_ebitda", "actual_ebitda", shortfall.alias("shortfall"),
                         safe_ratio(shortfall, F.col("expected_ebitda")).alias("shortfall_pct"))
