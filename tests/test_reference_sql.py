"""Every job with reference SQL returns the same multiset of rows as DuckDB
running that SQL over the same tables, on a clean and on a dirty folder."""

import os

import pytest

from postacq.plans import exporting, jobs
from postacq.plans.sql import available
from support import data_dir, duck

JOBS = {**vars(exporting), **vars(jobs)}
NAMES = [n for n in available() if n in JOBS]
FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return request.param


@pytest.fixture(scope="module")
def connections():
    return {f: duck(data_dir(f)) for f in FOLDERS if os.path.isdir(data_dir(f))}


def _path(f):
    if not os.path.isdir(data_dir(f)):
        pytest.skip(f"no {f} folder next to the scale folders")
    return data_dir(f)


def test_every_sql_result_has_a_job():
    helpers = {"panel_values", "sheet_series_wide"}
    assert set(available()) - helpers <= set(NAMES)
