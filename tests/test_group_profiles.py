"""Category profiles from counts of distinct values equal Spark's own aggregates, however the values are dealt out."""

import datetime as dt

from runout.functions.stats import STAT_FIELDS
from runout.operators import group as gr
from runout.operators import series as sr
from runout.spec import GROUP

from .compare import assert_same_rows

KEYS = [GROUP, "measure"]


def test_profiles_equal_aggregates(spark):
    groups = {"A": [0.1, 0.1, 0.1], "B": [None, None], "C": [i * 37 % 101 / 10 for i in range(400)] + [None, 0.0],
              "D": [1e4 + i % 5 for i in range(60)]}
    rows = [(g, i, dt.date(2025, 2, 1) + dt.timedelta(days=i % 45), "sold_quantity", v)
            for g, values in groups.items() for i, v in enumerate(values)]
    long = spark.createDataFrame(rows, f"{GROUP} string, sku long, date date, measure string, value double")
    # Without merging, the values of a category lie in several ranges.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranges = gr.value_counts(long).where(f"{GROUP} = 'C'").select("_range").distinct().count()
        found = gr.group_profiles(long).persist()
        found.count()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert ranges > 1
    expected = long.groupBy(*KEYS).agg(*sr.stat_block_aggs(), *sr.weekday_aggs(), *sr.month_week_aggs())
    assert_same_rows([r.asDict() for r in found.select(*KEYS, "all.*").collect()],
                     [r.asDict() for r in expected.select(*KEYS, *STAT_FIELDS).collect()], KEYS, STAT_FIELDS)
    for profile, bucket in (("weekday_profile", "weekday"), ("month_week_profile", "bucket")):
        got, want = (df.selectExpr(*KEYS, f"inline({profile})") for df in (found, expected))
        want = want.withColumnRenamed(bucket, "bucket")
        assert_same_rows([r.asDict() for r in got.collect()], [r.asDict() for r in want.collect()],
                         [*KEYS, "bucket"], STAT_FIELDS)


def test_no_values_are_buffered_per_category(spark):
    """An exact median in an aggregate holds all distinct values of a category in the memory of one task."""
    row = [("A", 1, dt.date(2025, 2, 1), "sold_quantity", 1.0)]
    long = spark.createDataFrame(row, f"{GROUP} string, sku long, date date, measure string, value double")
    profile = gr.group_calendar_profile(long)
    plan = profile._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" not in plan, plan
    # The first of February 2025 is a Saturday.
    assert {(r.profile, r.bucket) for r in profile.collect() if r.non_zeros} == {("weekday", 5), ("month_week", 0)}
