"""Named jobs: each takes a session and a folder of input tables and
returns the result DataFrame, with the analysis defaults (cutoff
2020-03-01, cohort cutoff 2017-03-01, five years, years 1 and 3)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postacq.operators import panel as P
from postacq.operators import scorecard as S
from postacq.plans import core as C
from postacq.plans import performance
from postacq.plans import quality as Q
from postacq.plans import repairs
from postacq.plans import reports as R
from postacq.session import shared_dir


def _a(spark: SparkSession, folder: str) -> C.Analysis:
    return C.Analysis(spark, folder)


# ---- the analysis chain ----------------------------------------------------

def deal_master(spark: SparkSession, folder: str) -> DataFrame:
    """Clean deal register: no units rows, no unpriced deals, NaN terms as NULL."""
    return _a(spark, folder).master


def acquisition_date_audit(spark: SparkSession, folder: str) -> DataFrame:
    """REVENUE panel lines resolved to valid deals, with the panel's own date beside the deal date."""
    return _a(spark, folder).audit


def monthly_panels(spark: SparkSession, folder: str) -> DataFrame:
    """All three metrics as dated month rows aligned to each practice's acquisition month."""
    return _a(spark, folder).monthly


def annual_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly figures summed per metric, practice, deal and year since acquisition."""
    return _a(spark, folder).rollup


def annual_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, gross profit and EBITDA side by side per practice and year since acquisition."""
    return _a(spark, folder).summary


def scorecards(spark: SparkSession, folder: str) -> DataFrame:
    """Five yearly revenue, actual and expected EBITDA figures of every mapped practice sheet."""
    return _a(spark, folder).cards


def mature_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Deals acquired before the cohort cutoff, so three full years precede the pandemic cutoff."""
    return _a(spark, folder).cohort


def modeled_ebitda(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid deal's yearly actual EBITDA as found on its scorecard sheets."""
    a = _a(spark, folder)
    return C.modeled_ebitda(a.master, a.cards)


def ebitda_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Actual against planned EBITDA for completed years 1 to 5, in deal and year order."""
    return C.sorted_variance(_a(spark, folder).variance)


def deal_ebitda_change(spark: SparkSession, folder: str) -> DataFrame:
    """Year-3 minus year-1 actual EBITDA, one row per deal."""
    return R.deal_ebitda_change(deal_year_plan(spark, folder))


def deal_ebitda_yearly_change(spark: SparkSession, folder: str) -> DataFrame:
    """Change in actual EBITDA from each completed year to the next, per deal."""
    return R.deal_ebitda_yearly_change(deal_year_plan(spark, folder))


def growth_features_all(spark: SparkSession, folder: str) -> DataFrame:
    """Year-1 to year-3 margins, growth and EBITDA change per mapped scorecard, all deals."""
    return _a(spark, folder).features_all


def growth_features(spark: SparkSession, folder: str) -> DataFrame:
    """Growth features of the mature cohort only."""
    return _a(spark, folder).features


def driver_table(spark: SparkSession, folder: str) -> DataFrame:
    """Deal terms with growth features for the cohort: the regression input."""
    return _a(spark, folder).driver


def correlation_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Four raw driver-table columns exported for correlation work."""
    return C.correlation_inputs(_a(spark, folder).driver)


def driver_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Standardised least-squares coefficients for EBITDA change and EBITDA growth."""
    return C.driver_importance(_a(spark, folder).driver)


def driver_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean and population deviation of every driver-table column."""
    return R.driver_moments(_a(spark, folder).driver, C.DRIVER_COLUMNS)


def driver_zscores(spark: SparkSession, folder: str) -> DataFrame:
    """Every driver-table column standardised to mean 0 and deviation 1."""
    return C.driver_zscores(_a(spark, folder).driver)


def incomplete_driver_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Driver rows the regressions drop, naming the missing columns."""
    return C.incomplete_driver_rows(_a(spark, folder).driver)


def raw_driver_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Least squares of EBITDA change on the six drivers in their own units."""
    return C.raw_driver_regression(_a(spark, folder).driver)


# ---- scorecard sheets -------------------------------------------------------

def entity_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Practice sheets of each workbook: visible sheets after the first twelve visible ones."""
    return _a(spark, folder).practice_sheets


def sheet_series(spark: SparkSession, folder: str) -> DataFrame:
    """The five-year revenue, actual and expected EBITDA cells of every practice sheet."""
    a = _a(spark, folder)
    return S.sheet_series_long(a.tables.sheet_cells, a.practice_sheets)


def scorecard_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Each mapped sheet's five yearly values as one row per measure."""
    a = _a(spark, folder)
    return R.scorecard_wide(a.tables.sheet_cells, a.practice_sheets, a.tables.scorecard_map)


def implied_multiples(spark: SparkSession, folder: str) -> DataFrame:
    """Price paid over each year's planned EBITDA, per practice sheet."""
    a = _a(spark, folder)
    return R.implied_multiples(a.tables.sheet_cells, a.practice_sheets)


def scorecard_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Usable, zero, blank and text figures in each practice sheet's grid."""
    a = _a(spark, folder)
    return R.scorecard_completeness(a.tables.sheet_cells, a.practice_sheets)


def unmapped_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Practice sheets without a usable sheet-map row, to complete the map."""
    a = _a(spark, folder)
    return R.unmapped_sheets(a.practice_sheets, a.tables.scorecard_map)


def price_paid_check(spark: SparkSession, folder: str) -> DataFrame:
    """Consideration on each mapped sheet against the deal register."""
    a = _a(spark, folder)
    return R.price_paid_check(a.tables.sheet_cells, a.cards, a.master)


def scorecard_date_check(spark: SparkSession, folder: str) -> DataFrame:
    """Deal date typed on each mapped sheet against the deal register."""
    a = _a(spark, folder)
    return R.scorecard_date_check(a.tables.sheet_cells, a.cards, a.master)


def scorecard_vs_panel_check(spark: SparkSession, folder: str) -> DataFrame:
    """Scorecard actual EBITDA reconciled with the monthly panel per deal-year."""
    a = _a(spark, folder)
    return R.scorecard_vs_panel_check(a.rollup, a.cards)


# ---- variance reports -------------------------------------------------------

def plan_attainment_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Deal-years that missed, beat or met plan, per year since acquisition."""
    return R.plan_attainment_by_year(_a(spark, folder).deal_years)


def attainment_by_vintage(spark: SparkSession, folder: str) -> DataFrame:
    """Plan attainment by acquisition year and year since acquisition."""
    a = _a(spark, folder)
    return R.attainment_by_vintage(a.deal_years, a.audit)


def deal_plan_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per deal, total plan and actual EBITDA over its completed years."""
    return R.deal_plan_totals(_a(spark, folder).deal_years)


def top_shortfalls(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty deals with the largest total shortfall against plan."""
    return R.top_shortfalls(_a(spark, folder).deal_years)


def ebitda_variance_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Shortfall share of each completed year side by side per practice and deal."""
    return R.ebitda_variance_wide(_a(spark, folder).practice_years)


def variance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quartiles of the shortfall share per year since acquisition."""
    return R.variance_quantiles(_a(spark, folder).variance)


# ---- growth reports ---------------------------------------------------------

def cagr_sign_flips(spark: SparkSession, folder: str) -> DataFrame:
    """Deals whose year-1 and year-3 EBITDA differ in sign (growth rate forced to -1)."""
    return R.cagr_sign_flips(_a(spark, folder).features_all)


def cohort_growth_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, minimum and maximum of each growth feature over the cohort."""
    return R.cohort_growth_summary(_a(spark, folder).features)


def group_cagr(spark: SparkSession, folder: str) -> DataFrame:
    """Compound EBITDA growth per deal between years 0 and 2 of the monthly roll-up."""
    return R.group_cagr(_a(spark, folder).rollup)


def multiple_vs_growth_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort growth outcomes grouped by the price multiple paid."""
    return R.multiple_vs_growth_bands(_a(spark, folder).driver)


def driver_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of every pair of exported correlation columns."""
    return R.driver_correlations(C.correlation_inputs(_a(spark, folder).driver))


def deal_term_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, deviation and range of each deal term over the deal master."""
    return R.deal_term_moments(_a(spark, folder).master)


# ---- monthly panel reports --------------------------------------------------

def panel_long(spark: SparkSession, folder: str) -> DataFrame:
    """Every panel line as one row per month column, missing months kept."""
    return P.panel_long(_a(spark, folder).tables.panel_lines)


def pre_post_acquisition_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Year before against first year after acquisition, per practice."""
    return R.pre_post_acquisition_growth(_a(spark, folder).summary)


def practice_year_margins(spark: SparkSession, folder: str) -> DataFrame:
    """Gross and EBITDA margin per practice and year since acquisition."""
    return R.practice_year_margins(_a(spark, folder).summary)


def vintage_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Portfolio totals by acquisition year and year since acquisition, per metric."""
    return R.vintage_performance(_a(spark, folder).monthly)


def event_time_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Portfolio EBITDA margin by month relative to acquisition (-24 to +59)."""
    return R.event_time_curve(_a(spark, folder).monthly)


def monthly_totals_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Portfolio totals and reporting practices per metric and calendar month."""
    return R.monthly_totals_by_month(_a(spark, folder).monthly)


def approx_practice_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct reporting practices per metric and calendar month."""
    return R.approx_practice_counts(_a(spark, folder).monthly)


def panel_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Reporting span, months and gaps of each panel name per block."""
    return R.panel_coverage(_a(spark, folder).tables.panel_lines)


# ---- data quality -----------------------------------------------------------

def date_mismatch_report(spark: SparkSession, folder: str) -> DataFrame:
    """Panel lines whose own acquisition date disagrees with the deal register."""
    return R.date_mismatch_report(_a(spark, folder).audit)


def deal_quality_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Deal-register rows that are repeated, conflicting or incomplete, with the issue."""
    return Q.deal_quality_issues(_a(spark, folder).tables.deal_terms)


def name_map_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Practice names the name map ties to more than one deal."""
    return Q.name_map_conflicts(_a(spark, folder).tables.practice_map)


def orphan_panel_names(spark: SparkSession, folder: str) -> DataFrame:
    """Orphan names; their lines are quarantined under the shared folder."""
    a = _a(spark, folder)
    return Q.quarantine_orphan_lines(a.tables.panel_lines, a.tables.practice_map, a.master,
                                     shared_dir(spark, "quarantined-panel-lines"))


def duplicate_panel_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Panel lines occurring more than once with identical content."""
    return Q.duplicate_panel_lines(_a(spark, folder).tables.panel_lines)


def deal_year_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Plan against actual EBITDA per deal and completed year, each sheet counted once."""
    a = _a(spark, folder)
    return R.deal_year_plan(a.deal_years, a.cards)


def quarantine_panel_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The full panel lines of names that resolve to no valid deal, with the reason."""
    a = _a(spark, folder)
    t = a.tables
    return Q.orphan_panel_lines(t.panel_lines,
                                Q.orphan_panel_names(t.panel_lines, t.practice_map, a.master))


# ---- effect, payback and growth -----------------------------------------------

def acquisition_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Change of monthly figures with acquisition, net of practice and month."""
    a = _a(spark, folder)
    return performance.acquisition_effect(a.tables.panel_lines, a.tables.practice_map, a.master)


def deal_payback(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each price that EBITDA has earned back, and the month it was recovered."""
    a = _a(spark, folder)
    return performance.deal_payback(a.tables.panel_lines, a.tables.practice_map, a.master)


def like_for_like_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Year-on-year growth over practices that report in both months."""
    return performance.like_for_like_growth(_a(spark, folder).tables.panel_lines)


def growth_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast year-3 EBITDA of deals too recent for the mature cohort."""
    a = _a(spark, folder)
    return performance.growth_forecast(C.raw_driver_regression(a.driver), a.master, a.features_all)


def driver_model_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Prediction error of the driver regression for acquisition years it has not seen."""
    a = _a(spark, folder)
    return performance.driver_model_backtest(C.driver_table(a.master, a.cohort, a.features_all, keep=("deal_date",)))


def practice_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Share of acquired practices that still reports so many months after acquisition."""
    return performance.practice_survival(_a(spark, folder).monthly)


# ---- repairs ------------------------------------------------------------------

def panel_name_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Mapped spellings of panel names that miss the map by case, spacing or Unicode form."""
    t = _a(spark, folder).tables
    return repairs.panel_name_repairs(t.panel_lines, t.practice_map)


def sheet_map_proposals(spark: SparkSession, folder: str) -> DataFrame:
    """Deals that unmapped practice sheets seem to belong to, by date and price."""
    a = _a(spark, folder)
    return repairs.sheet_map_proposals(unmapped_sheets(spark, folder), a.tables.sheet_cells, a.master)


def current_deal_terms(spark: SparkSession, folder: str) -> DataFrame:
    """All deal registers merged into one row per deal; the entries of deals on which
    registers disagree are set aside under the shared folder."""
    return repairs.set_aside_unsettled(_a(spark, folder).tables.deal_terms, shared_dir(spark, "unsettled-deals"))


def panel_total_check(spark: SparkSession, folder: str) -> DataFrame:
    """The panel's total lines against its practice lines, month by month."""
    return Q.panel_total_check(_a(spark, folder).tables.panel_lines)
