"""The wide feature tables hold what the single families compute, column by column."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from runout.operators import group as gr
from runout.operators import series as sr
from runout.operators import wide
from runout.plans.common import sales_panel


@pytest.fixture(scope="module")
def panel(spark):
    return sales_panel(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).where("sku % 20 = 0").cache()


def same(got, want):
    return got == want or (got is not None and want is not None and got == pytest.approx(want, rel=1e-9))


def test_series_columns_equal_their_families(spark, panel):
    table = {r["sku"]: r for r in wide.series_features(panel).collect()}
    long = sr.measure_long(panel)
    cases = [(sr.stat_blocks(long), "all__{f}"), (sr.symmetry_flags(long), "all__{f}"),
             (sr.linear_trend(long), "trend__{f}"),
             (sr.tail_stats(long).where("size = 3").drop("size"), "last_3__{f}"),
             (sr.weekday_profile(long).where("weekday = 2").drop("weekday"), "weekday__{f}_2"),
             (sr.profile_extremes(long).where("profile = 'weekday'").drop("profile"), "weekday__{f}")]
    assert table
    for family, name in cases:
        for r in family.collect():
            for f in set(family.columns) - {"sku", "measure"}:
                assert same(table[r["sku"]][f"{r['measure']}__{name.format(f=f)}"], r[f]), (r["sku"], f)


def test_group_columns_equal_their_families(spark, panel):
    grouped = panel.withColumn("item_domain_id", (F.col("sku") % 3).cast("string"))
    table = {r["item_domain_id"]: r for r in wide.group_features(grouped).collect()}
    long = gr.group_long(grouped)
    daily = gr.group_daily(long)
    assert len(table) == 3
    for family, name in ((gr.group_stats(long), "all"), (gr.group_trend(daily), "daily"),
                         (gr.group_zero_days(daily), "daily"), (gr.group_dispersion_extremes(daily), "daily")):
        for r in family.collect():
            for f in set(family.columns) - {"item_domain_id", "measure"}:
                assert same(table[r["item_domain_id"]][f"group__{r['measure']}__{name}__{f}"], r[f]), f
