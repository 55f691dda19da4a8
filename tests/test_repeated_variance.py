"""The variance report and its weighted rows for a deal with repeated names,
dated lines and scorecard sheets, worked out by hand."""

import datetime as dt

from postacq.plans import core as C
from postacq.plans import reports as R


def test_repeats_are_counted_before_the_joins(spark):
    rollup = spark.createDataFrame(
        [("EBITDA", n, 1, y, 0.0) for n in ("Ash", "Oak") for y in (0, 2)] + [("REVENUE", "Ash", 1, 0, 0.0)],
        "metric string, name string, deal_id long, year_index int, value double")
    # Three lines; year 3 of the later date is not over by the cutoff.
    audit = spark.createDataFrame(
        [(1, "Ash", dt.date(2016, 1, 1)), (1, "Ash", dt.date(2016, 1, 1)), (1, "Oak", dt.date(2018, 1, 1)), (1, "Elm", None)],
        "deal_id long, name string, deal_date date")
    # Two equal sheets and one other: nine pairs of figures in year 1.
    cards = spark.createDataFrame(
        [(1, 0, 100.0, 80.0), (1, 0, 100.0, 80.0), (1, 0, 50.0, 60.0)],
        "deal_id long, year_index int, expected_ebitda double, actual_ebitda double")

    by_figures = {}
    for r in C.weighted_variance(rollup, cards, audit).collect():
        key = (r.year_no, r.expected_ebitda, r.actual_ebitda)
        by_figures[key] = by_figures.get(key, 0) + r.weight
    assert by_figures == {(1, 100, 80): 24, (1, 100, 60): 12, (1, 50, 80): 12, (1, 50, 60): 6, (3, None, None): 4}

    report = C.ebitda_variance(rollup, cards, audit)
    assert report.count() == 58 and report.filter("name = 'Oak' and year_no = 1").count() == 27
    year = {r.year_no: r for r in R.plan_attainment_by_year(C.weighted_variance(rollup, cards, audit)).collect()}
    assert (year[1].rows, year[1].shortfalls, year[1].beats, year[1].unknown) == (54, 36, 18, 0)
    assert (year[3].rows, year[3].unknown, year[3].mean_delta_pct) == (4, 4, None)
