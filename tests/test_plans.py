"""Shape of the physical plans: what runs where, and what reaches the scans."""

import os

import pytest

from millrace.plans import ledger, text, weblog


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_pages_limits_before_the_window(spark, data_root):
    plan = _plan(weblog.top_pages_per_day(spark, os.path.join(data_root, "sf0.001")))
    assert "WindowGroupLimit" in plan
