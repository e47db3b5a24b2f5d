"""Summaries of series on arrays equal Spark's own aggregates, with gaps and with series without values."""

import datetime as dt
from runout.operators import series as sr
from runout.operators import wide
from runout.spec import ATTRIBUTES, MEASURES

SERIES = {1: [0, 2, None, 3, 5, 0, 0, 7, 1, None, 4], 2: [7], 3: [None, None], 4: [4, 4, 4], 5: [None, 1, 3]}


def test_facts_come_from_one_pass_and_equal_aggregates(spark):
    texts = ["b", "a", None, "é", "a", "b"]
    rows = [(sku, dt.date(2025, 2, 24) + dt.timedelta(days=i), v, None if v is None else -0.0 if i % 2 else v / 10, float(i),
             *[texts[(i + sku) % 6] if sku != 3 else None] * 4)
            for sku, values in SERIES.items() for i, v in enumerate(values)]
    panel = spark.createDataFrame(rows, "sku long, date date, sold_quantity long, current_price double, minutes_active double, "
                                        + ", ".join(f"{a} string" for a in ATTRIBUTES))
    features = wide.sku_features(panel)
    plan = features._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1, plan
    found = {r["sku"]: r for r in features.collect()}
    cells = [*sr.series_endpoints(panel).collect(), *sr.series_mode(panel).collect()]
    assert len(found) == len(SERIES) and len(cells) == 2 * 7 * len(SERIES)
    for r in cells:
        number = (lambda v: v if v is None else float(v)) if r["column"] in MEASURES else (lambda v: v)
        for fact in set(r.asDict()) - {"sku", "column"}:
            assert found[r["sku"]][f"{r['column']}__{fact}"] == (r[fact] if "_" in fact else number(r[fact])), (r, fact)
    assert found[5]["sold_quantity__series"] == "[null,1,3]"
