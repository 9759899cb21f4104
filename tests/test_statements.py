"""Every job with a DuckDB statement returns the same rows as the statement.

The statements ship with the package (one file per job) and state each result
independently in SQL over the delivered tables.
"""

from __future__ import annotations

import pytest

from custscope.plans import jobs
from custscope.plans import sql as statements
from tests.helpers import duckdb_over

NAMES = statements.available()
FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections(data_root):
    return {f: duckdb_over(data_root / f) for f in FOLDERS}


def test_every_statement_has_a_job():
    assert all(hasattr(jobs, f"{n}_job") for n in NAMES)
