"""Series jobs read the panel as it is partitioned and sorted: one shuffle and one sort of the sales, whatever they compute."""

import re

import pytest
from runout.operators import splits
from runout.plans import prepare_jobs
from runout.plans.common import sales_panel

from .conftest import data_root


SUMMARIES = [
    "change_stats",
    "tail_stats",
    "weekday_profile",
    "month_week_profile",
    "profile_extremes",
]


def test_holdout_split_keeps_the_order_of_the_panel(spark):
    split = splits.holdout_split(sales_panel(spark, f"{data_root()}/sf0.001"))
    plan = split._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"[ )]Sort \[", plan)) == 1, plan


def test_folds_read_the_panel_once_besides_the_demand(spark):
    """The marks come from the rows themselves, not from a join of the panel with its own split."""
    marked = splits.build_folds(sales_panel(spark, f"{data_root()}/sf0.001"))["panel"]
    plan = marked._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"FileScan parquet", plan)) == 2, plan


def test_cover_features_reads_the_sales_once(spark):
    """Its statistics are fitted on stored rows, so the result does not depend on the sales any more."""
    files = prepare_jobs.cover_features(spark, f"{data_root()}/sf0.001").inputFiles()
    assert files and not [f for f in files if "daily_sales" in f]
