"""Strict validation, the command-line job list and the database row comparison."""

from __future__ import annotations

import pytest

from salesmart.__main__ import job_names
from salesmart.operators.quality import ValidationError
from salesmart.plans.etl import validate_star
from salesmart.sources.jdbc import same_rows
from tests import handmade


def test_validate_star_summarises_and_strict_raises(spark):
    inputs = handmade.inputs(spark)
    summary = {r.check_name: (r.violations, r.passed) for r in validate_star(spark, inputs).collect()}
    assert set(summary) == {"required", "unique", "foreign_key", "domain", "bounds"}
    assert summary["domain"] == (0, True) and summary["bounds"] == (0, True)
    assert summary["foreign_key"][0] > 0
    with pytest.raises(ValidationError):
        validate_star(spark, inputs, strict=True)


def test_same_rows_compares_multisets_with_nulls(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k int, v string")
    b = spark.createDataFrame([(2, "x"), (1, None), (1, None)], "k int, v string")
    c = spark.createDataFrame([(2, "x"), (1, None)], "k int, v string")
    assert same_rows(a, b)
    assert not same_rows(a, c)


def test_command_line_lists_every_job():
    names = job_names()
    assert "monthly_trend" in names and "stream_quota_alerts" in names and "load_star" not in names
