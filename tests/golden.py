"""A five-deal portfolio worked by hand, written as Parquet tables.

The practices, figures and workbook names below are made up for the tests.
Deal dates hit the boundary rules: a month-end acquisition, 29 February,
a deal exactly on the cohort cutoff, a deal without a price and a sixth
year beyond the horizon.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import types as T

from postacq.sources.tables import SCHEMAS, month_column, month_range

D = dt.date
DEALS = [  # deal_id, name, deal_date, consideration, multiple_paid
    (1, "Alder", D(2015, 1, 31), 1000.0, 5.0),
    (2, "Birch", D(2016, 2, 29), 800.0, 6.0),
    (3, "Cedar", D(2017, 3, 1), 600.0, 7.0),
    (4, "Dogwood", D(2014, 6, 15), None, 8.0),
    (5, "Elm", D(2013, 5, 10), 500.0, 9.0),
]
EBITDA = {  # monthly EBITDA by name; None is an explicitly empty month
    "Alder": {D(2014, 12, 1): 5.0, D(2015, 1, 1): 10.0, D(2015, 12, 1): 20.0,
              D(2016, 1, 1): 30.0, D(2017, 1, 1): 0.0, D(2018, 1, 1): None},
    "Birch": {D(2016, 2, 1): 7.0, D(2019, 2, 1): 8.0, D(2020, 2, 1): 9.0},
    "Cedar": {D(2017, 3, 1): 1.0, D(2019, 3, 1): 2.0},
    "Dogwood": {D(2014, 6, 1): 3.0},
    "Elm": {D(2013, 5, 1): 4.0, D(2015, 5, 1): 4.0, D(2018, 5, 1): 6.0},
}
SCORECARDS = {  # years 0..4: revenue, actual EBITDA, expected EBITDA
    "Alder": ([500, 550, 720, 0, 0], [100, 110, 144, 0, 0], [125, 100, 0, 0, 0]),
    "Birch": ([400, 0, 500, 450, 0], [40, 0, -90, 45, 0], [50, 0, 60, 60, 0]),
    "Cedar": ([300, 0, 320, 0, 0], [30, 0, 0, 0, 0], [30, 0, 40, 0, 0]),
}
WORKBOOK = "summaries.xlsx"
MONTHS = month_range(dt.date(2008, 9, 1), dt.date(2021, 3, 1))


def _panel_row(block, name, sheet_date, values):
    row = {"block": block, "name": name, "sheet_date": sheet_date, "status": None}
    for m in MONTHS:
        row[month_column(m)] = values.get(m)
    return row


def write_golden(spark, folder: str) -> str:
    deal_rows = [dict(deal_id=None, deal_date=None, practices=None, total_consideration=0.0,
                      multiple_paid=0.0, chairs=0.0, revenue_split=0.0, multiple_5y=0.0,
                      sites=0.0, earn_out_period=0.0, deferred_payment=0.0,
                      source_file="register.xlsx", src_row=1)]
    for i, (deal_id, name, date, price, multiple) in enumerate(DEALS):
        deal_rows.append(dict(deal_id=deal_id, deal_date=date, practices=name,
                              total_consideration=price, multiple_paid=multiple,
                              chairs=float(deal_id), revenue_split=0.5, multiple_5y=4.0,
                              sites=1.0, earn_out_period=2.0, deferred_payment=100.0,
                              source_file="register.xlsx", src_row=i + 2))
    name_map = [dict(name=n, deal_id=d) for d, n, *_ in DEALS]
    panel = []
    for deal_id, name, date, *_ in DEALS:
        panel.append(_panel_row("REVENUE", name, date, {}))
        panel.append(_panel_row("EBITDA", name, None, EBITDA[name]))
    sheets, cells = [], []
    helpers = [f"Helper {i}" for i in range(12)]
    order = helpers[:6] + ["Hidden one"] + helpers[6:] + ["Very hidden"] + list(SCORECARDS)
    for idx, title in enumerate(order):
        state = "hidden" if title == "Hidden one" else "veryHidden" if title == "Very hidden" else "visible"
        sheets.append(dict(workbook=WORKBOOK, sheet=title, sheet_index=idx, state=state))
    for title, (rev, act, exp) in SCORECARDS.items():
        cells.append(dict(workbook=WORKBOOK, sheet=title, row=1, col=1, text=title, number=None, date=None))
        for y in range(5):
            for col, series in ((3, rev), (4, act), (5, exp)):
                cells.append(dict(workbook=WORKBOOK, sheet=title, row=9 + y, col=col, text=None,
                                  number=float(series[y]), date=None))
    sheet_map = [dict(name=n, deal_id=d) for d, n, *_ in DEALS if n in SCORECARDS]
    tables = {"deal_terms": deal_rows, "practice_map": name_map, "panel_lines": panel,
              "workbook_sheets": sheets, "sheet_cells": cells, "scorecard_map": sheet_map}
    for name, rows in tables.items():
        schema = SCHEMAS[name]
        if name == "panel_lines":
            schema = T.StructType(schema.fields + [T.StructField(month_column(m), T.DoubleType()) for m in MONTHS])
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder
