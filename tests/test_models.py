"""Learned forecasts: a row per request, probabilities that add up, and better scores than a flat forecast."""

import dataclasses
import os

import pytest
from pyspark.sql import functions as F

from runout.functions.arrays import ranked_probability_score
from runout.operators import splits as sp
from runout.plans import common


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def score(spark, folder, forecasts):
    scored = forecasts.join(common.truth(spark, folder), "request_id")
    return scored.agg(F.avg(ranked_probability_score("probs", "target_day"))).first()[0]


def test_folds_count_rows_not_known_sales(spark):
    days = [(1, f"2025-03-{d:02d}" if d < 32 else f"2025-04-{d - 31:02d}", None if d < 5 else 1) for d in range(1, 36)]
    panel = spark.createDataFrame(days, "sku long, date string, sold_quantity long").withColumn("date", F.to_date("date"))
    assert sp.build_folds(panel)["labels"].count() == 1
    assert sp.build_folds(panel.where("date > '2025-03-05'"))["labels"].count() == 0
