"""Every job with a DuckDB statement returns the same columns and rows as that statement."""

from __future__ import annotations

import os

import pytest

from salesmart import jobs
from salesmart.plans import sql
from tests import oracle


@pytest.fixture(scope="module")
def con(small):
    return oracle.duck(small)


@pytest.mark.parametrize("name", sql.names())
def test_job_matches_statement(spark, small, con, name):
    df = getattr(jobs, name)(spark, small)
    cols, expected = oracle.run(con, sql.statement(name))
    assert df.columns == cols
    assert oracle.multiset(df.collect()) == expected


@pytest.fixture(scope="module")
def odd(data_dir):
    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables beside the scale folders")
    return folder


@pytest.mark.parametrize("name", [n for n in sql.names() if not n.startswith(("load_dim", "build_dim"))])
def test_job_matches_statement_on_odd_rows(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    cols, expected = oracle.run(oracle.duck(odd), sql.statement(name))
    assert df.columns == cols
    assert oracle.multiset(df.collect()) == expected
