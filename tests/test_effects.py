"""The effect of an acquisition against a dense least-squares fit with one
column per practice and month.  All figures are made up for the test."""

import datetime as dt

import numpy as np
import pytest

from postacq.operators import effects


def panel(rng, names, months, start=0, at_most=3):
    """Observations with gaps, repeats and an acquisition month per practice."""
    rows = []
    for n in range(names):
        since = rng.integers(2, months)
        for m in range(months):
            for _ in range(rng.integers(0, at_most)):
                value = 50.0 * n - 7 * m + (30 if m >= since else 0) + rng.normal(0, 20)
                rows.append((f"P{start + n}", start + m, int(m >= since), float(value)))
    return rows


def dense(rows):
    names, months = (sorted({r[i] for r in rows}) for i in (0, 1))
    x = np.zeros((len(rows), len(names) + len(months) + 1))
    for i, (name, month, after, _) in enumerate(rows):
        x[i, names.index(name)] = x[i, len(names) + months.index(month)] = 1
        x[i, -1] = after
    return np.linalg.lstsq(x, np.array([r[3] for r in rows]), rcond=None)[0][-1]


def fitted(spark, by_metric):
    data = [(metric, name, dt.date(2010 + m // 12, m % 12 + 1, 1), after, value)
            for metric, rows in by_metric.items() for name, m, after, value in rows]
    table = spark.createDataFrame(data, "metric string, name string, month date, after int, value double")
    return {r["metric"]: r for r in effects.two_way_effect(table.repartition(3)).collect()}


def test_effects_equal_a_dense_fit(spark, monkeypatch):
    monkeypatch.setattr(effects, "ROWS", 4)
    rng = np.random.default_rng(5)
    base = panel(rng, 12, 15)
    apart = base + panel(rng, 6, 9, start=40)  # no month links the two groups
    raised = [(n, m, a, v + 1e6 * (n == "P3") - 1e5 * (m == 4)) for n, m, a, v in base]
    scaled = [(n, m, a, 3 * v) for n, m, a, v in base]
    found = fitted(spark, {"base": base, "apart": apart, "raised": raised, "scaled": scaled})
    for metric, rows in (("base", base), ("apart", apart)):
        assert found[metric]["effect"] == pytest.approx(dense(rows), rel=1e-9)
        assert (found[metric]["observations"], found[metric]["practices"]) == (len(rows), len({r[0] for r in rows}))
    assert found["raised"]["effect"] == pytest.approx(found["base"]["effect"], rel=1e-6)
    assert found["scaled"]["effect"] == pytest.approx(3 * found["base"]["effect"], rel=1e-9)


def test_two_practices_by_hand(spark):
    """Alder gains 10 - 2 over Birch, which shows what the month does."""
    rows = [("Alder", 0, 0, 100.0), ("Alder", 1, 1, 110.0), ("Birch", 0, 0, 50.0), ("Birch", 1, 0, 52.0)]
    assert fitted(spark, {"x": rows})["x"]["effect"] == pytest.approx(8)


def test_no_single_effect(spark):
    same_month = [(n, m, int(m > 2), float(m)) for n in "abc" for m in range(6)]
    found = fitted(spark, {
        "always after": [("a", 0, 1, 5.0), ("a", 1, 1, 6.0), ("b", 1, 1, 7.0)],
        "all in one month": same_month,
        "each month once": [(str(m), m, m % 2, 1.0) for m in range(6)],
        "apart": [("a", 0, 0, 1.0), ("a", 1, 1, 2.0), ("b", 5, 0, 3.0), ("b", 6, 1, 9.0)],
        # One practice with two acquisition dates has both kinds in one month.
        "both at once": [("a", 0, 0, 1.0), ("a", 0, 1, 4.0)],
        "one differs": same_month + [("d", 2, 0, 0.0), ("d", 3, 0, 0.0)]})
    assert {m for m, r in found.items() if r["effect"] is None} == {"always after", "all in one month", "each month once", "apart"}
    assert found["both at once"]["effect"] == pytest.approx(3)
    assert fitted(spark, {}) == {}


def test_whole_lines_count_equal_figures_once(spark):
    """The same figures as observations and as lines with all their months."""
    months = [dt.date(2011 + m // 12, m % 12 + 1, 1) for m in range(14)]
    rng, lines, once = np.random.default_rng(8), [], set()
    for n in range(9):
        for deal, since in ((n, months[4 + n % 5]), (50 + n, months[9])):
            for _ in range(2):
                values = [None if rng.random() < .2 else float("nan") if rng.random() < .1 else float(rng.integers(3)) for _ in months]
                lines += [("EBITDA", f"P{n}", deal, since, values)] * 2
                once |= {(f"P{n}", deal, m, int(month >= since), v) for m, (month, v) in enumerate(zip(months, values)) if v is not None and v == v}
    table = spark.createDataFrame(lines, "metric string, name string, deal_id long, acquisition_date date, values array<double>")
    got = effects.acquisition_effect(table.repartition(3), months).first()
    want = fitted(spark, {"EBITDA": [(name, m, after, v) for name, _, m, after, v in once]})["EBITDA"]
    assert (got["observations"], got["practices"]) == (want["observations"], want["practices"]) == (len(once), 9)
    assert got["effect"] == pytest.approx(want["effect"], rel=1e-9)
