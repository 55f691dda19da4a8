"""The hand-worked portfolio: boundary rules of the analysis."""

import math

import pytest

from golden import write_golden
from postacq.plans import jobs


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_golden(spark, str(tmp_path_factory.mktemp("golden")))


def _rows(df):
    return [r.asDict() for r in df.collect()]


def test_annual_rollup_years(spark, folder):
    got = {(r["name"], r["year_index"]): r["value"]
           for r in _rows(jobs.annual_rollup(spark, folder)) if r["metric"] == "EBITDA"}
    assert got == {
        ("Alder", -1): 5, ("Alder", 0): 30, ("Alder", 1): 30, ("Alder", 2): 0,
        ("Birch", 0): 7, ("Birch", 3): 8, ("Birch", 4): 9,
        ("Cedar", 0): 1, ("Cedar", 2): 2,
        ("Elm", 0): 4, ("Elm", 2): 4, ("Elm", 5): 6,
    }


def test_mature_cohort_excludes_cutoff_day(spark, folder):
    got = sorted(r["deal_id"] for r in _rows(jobs.mature_cohort(spark, folder)))
    assert got == [1, 2, 5]


def test_ebitda_variance(spark, folder):
    rows = _rows(jobs.ebitda_variance(spark, folder))
    got = [(r["name"], r["year_no"], r["actual_ebitda"], r["expected_ebitda"], r["delta"],
            r["delta_pct"]) for r in rows]
    assert got == [
        ("Alder", 1, 100, 125, 25, 0.2),
        ("Alder", 2, 110, 100, -10, -0.1),
        ("Alder", 3, 144, 0, -144, None),     # a zero month still creates the year
        ("Birch", 1, 40, 50, 10, 0.2),        # anniversary clamps to 28 February
        ("Birch", 4, 45, 60, 15, 0.25),       # 2020-02-29 is just inside the cutoff
        ("Cedar", 1, 30, 30, 0, 0.0),         # its year 3 ends on the cutoff
        ("Elm", 1, None, None, None, None),   # no scorecard
        ("Elm", 3, None, None, None, None),   # its year 6 is beyond the horizon
    ]


def test_growth_features_before_cohort(spark, folder):
    got = {r["name"]: r for r in _rows(jobs.growth_features_all(spark, folder))}
    a, b, c = got["Alder"], got["Birch"], got["Cedar"]
    assert (a["margin_y1"], a["margin_y3"], a["revenue_growth"]) == pytest.approx((0.2, 0.2, 220))
    assert a["margin_expansion"] == pytest.approx(0)
    assert a["ebitda_cagr"] == pytest.approx(0.2) and a["ebitda_diff"] == 44
    assert b["margin_y3"] == pytest.approx(-0.18) and b["margin_expansion"] == pytest.approx(-0.28)
    assert b["ebitda_cagr"] == -1.0 and b["ebitda_diff"] == -130
    assert c["margin_y3"] is None and c["ebitda_cagr"] is None and c["ebitda_diff"] is None
    assert c["revenue_growth"] == 20
    cohort = {r["name"] for r in _rows(jobs.growth_features(spark, folder))}
    assert cohort == {"Alder", "Birch"}


def test_sign_flip_report(spark, folder):
    got = _rows(jobs.cagr_sign_flips(spark, folder))
    assert [(r["name"], r["ebitda_cagr"]) for r in got] == [("Birch", -1.0)]


def test_deal_master_drops_units_row_and_unpriced(spark, folder):
    got = sorted(r["deal_id"] for r in _rows(jobs.deal_master(spark, folder)))
    assert got == [1, 2, 3, 5]


def test_driver_table_keeps_deals_without_features(spark, folder):
    got = {r["deal_id"]: r for r in _rows(jobs.driver_table(spark, folder))}
    assert sorted(got) == [1, 2, 5]
    assert got[5]["ebitda_diff"] is None and got[5]["chairs"] == 5.0


def test_implied_multiples_need_price(spark, folder):
    got = _rows(jobs.implied_multiples(spark, folder))
    assert len(got) == 15 and all(r["implied_multiple"] is None for r in got)


def test_scorecard_completeness_adds_to_five(spark, folder):
    got = _rows(jobs.scorecard_completeness(spark, folder))
    assert len(got) == 9
    assert all(r["numeric"] + r["zero"] + r["blank"] + r["text"] == 5 for r in got)
    alder_exp = next(r for r in got if r["sheet"] == "Alder" and r["measure"] == "expected_ebitda")
    assert (alder_exp["numeric"], alder_exp["zero"]) == (2, 3)


def test_entity_sheets_skip_helpers_and_hidden(spark, folder):
    got = _rows(jobs.entity_sheets(spark, folder))
    assert [(r["sheet"], r["position"]) for r in sorted(got, key=lambda r: r["sheet_index"])] == [
        ("Alder", 13), ("Birch", 14), ("Cedar", 15)]


def test_group_cagr(spark, folder):
    got = {r["deal_id"]: r for r in _rows(jobs.group_cagr(spark, folder))}
    assert got[1]["ebitda_start"] == 30 and got[1]["ebitda_end"] == 0
    assert got[1]["ebitda_cagr"] is None
    assert got[3]["ebitda_cagr"] == pytest.approx(math.sqrt(2) - 1)
    assert got[2]["ebitda_end"] is None and got[2]["ebitda_cagr"] is None


def test_quarantine_writes_orphan_lines(spark, folder, tmp_path):
    from postacq.plans import core as C
    from postacq.plans.quality import quarantine_orphan_lines
    from postacq.sources.tables import Tables

    t = Tables(spark, folder)
    out = str(tmp_path / "quarantine")
    orphans = quarantine_orphan_lines(t.panel_lines, t.practice_map, C.deal_master(t.deal_terms), out)
    # Dogwood maps to a deal without a price, so both of its lines are quarantined.
    assert sorted((r["block"], r["name"], r["reason"]) for r in orphans.collect()) == [
        ("EBITDA", "Dogwood", "no_deal"), ("REVENUE", "Dogwood", "no_deal")]
    assert spark.read.parquet(out).count() == 2
