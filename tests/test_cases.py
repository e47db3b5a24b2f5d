"""Hand-worked cases built from small rows, including odd ones."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from runout.operators import series as sr
from runout.operators import splits as sp

D0 = dt.date(2025, 3, 3)


def panel(spark, series: dict, price=None):
    rows = []
    for sku, values in series.items():
        for i, v in enumerate(values):
            rows.append((sku, D0 + dt.timedelta(days=i), v, price if price is not None else 10.0, 1440.0))
    return spark.createDataFrame(rows, "sku long, date date, sold_quantity long, current_price double, "
                                       "minutes_active double")


def one(df, **where):
    for k, v in where.items():
        df = df.where(F.col(k) == v)
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_stat_block_worked_example(spark):
    long = sr.measure_long(panel(spark, {1: [0, 2, 0, 3, 5]}))
    r = one(sr.stat_blocks(long), measure="sold_quantity")
    assert (r["sum"], r["mean"], r["median"], r["zeros"], r["non_zeros"]) == (10, 2, 2, 2, 3)
    assert r["var"] == pytest.approx(3.6) and r["abs_energy"] == 38
    b = one(sr.basic_stats(long), measure="sold_quantity")
    assert b["std"] == pytest.approx(math.sqrt(4.5))


def test_locations_trend_energy_change_tail(spark):
    long = sr.measure_long(panel(spark, {1: [0, 2, 0, 3, 5]}))
    loc = one(sr.last_locations(long), measure="sold_quantity")
    assert (loc["last_max"], loc["last_min"], loc["last_zero"], loc["last_non_zero"]) == (4, 2, 2, 4)
    tr = one(sr.linear_trend(long), measure="sold_quantity")
    assert tr["slope"] == pytest.approx(1.1) and tr["intercept"] == pytest.approx(-0.2)
    assert tr["r"] == pytest.approx(11 / math.sqrt(180))
    energy = one(sr.tail_energy_ratio(long), measure="sold_quantity")
    assert energy["energy_ratio_3"] == pytest.approx(25 / 38) and energy["energy_ratio_10"] == pytest.approx(25 / 38)
    ch = sr.change_stats(long).where("measure = 'sold_quantity'")
    assert one(ch, kind="change")["sum"] == 5 and one(ch, kind="abs_change")["sum"] == 9
    assert one(sr.tail_stats(long).where("measure = 'sold_quantity'"), size=3)["sum"] == 8


def student_t_two_sided(t, df, steps=20000):
    """Independent two-sided p-value by Simpson integration of the t density."""
    c = math.gamma((df + 1) / 2) / (math.sqrt(df * math.pi) * math.gamma(df / 2))
    a, b = 0.0, abs(t)
    h = (b - a) / steps
    f = [c * (1 + (a + i * h) ** 2 / df) ** (-(df + 1) / 2) for i in range(steps + 1)]
    inner = h / 3 * (f[0] + f[-1] + 4 * sum(f[1:-1:2]) + 2 * sum(f[2:-1:2]))
    return 1 - 2 * inner


def test_trend_p_value_and_edge_series(spark):
    long = sr.measure_long(panel(spark, {1: [0, 2, 0, 3, 5], 2: [7], 3: [4, 4, 4], 4: [1, 3]}))
    tr = {r["sku"]: r for r in sr.linear_trend(long).where("measure = 'sold_quantity'").collect()}
    r = 11 / math.sqrt(180)
    t = r * math.sqrt(3 / (1 - r * r))
    assert tr[1]["p"] == pytest.approx(student_t_two_sided(t, 3), abs=1e-6)
    assert (tr[2]["intercept"], tr[2]["slope"], tr[2]["r"], tr[2]["p"], tr[2]["stderr"]) == (7, 0, 0, 0, 0)
    assert (tr[3]["slope"], tr[3]["r"], tr[3]["p"]) == (0, 0, 1)
    assert (tr[4]["stderr"], tr[4]["p"]) == (0, 0)
    sym = one(sr.symmetry_flags(long).where("measure = 'sold_quantity'"), sku=3)
    assert not sym["symmetric_03"] and not sym["symmetric_07"]


def test_series_mode_ties_go_to_smallest(spark):
    m = one(sr.series_mode(panel(spark, {1: [3, 3, 1, 1, 2]}), ["sold_quantity"]))
    assert (m["mode"], m["mode_count"], m["mode_share"]) == ("1", 2, 0.4)


def test_holdout_needs_more_than_30_rows(spark):
    split = sp.holdout_split(panel(spark, {30: [1] * 30, 31: [1] * 31}))
    parts = {(r["sku"], r["part"]): r["n"] for r in split.groupBy("sku", "part").agg(F.count("*").alias("n")).collect()}
    assert parts == {(31, "history"): 1, (31, "horizon"): 30}


def test_sampling_is_reproducible_and_bounded(spark):
    horizon = spark.createDataFrame([(s, k, (k + s) % 3) for s in range(20) for k in range(30)],
                                    "sku long, k int, sold long")
    cands = sp.stockout_candidates(sp.cumulative_demand(horizon))
    a = sorted(map(tuple, sp.sample_targets(cands, 3, 42).collect()))
    b = sorted(map(tuple, sp.sample_targets(cands.repartition(5), 3, 42).collect()))
    assert a == b and max(sum(1 for r in a if r[0] == s) for s in range(20)) == 3


def test_lag_vector_and_calendar(spark):
    df = spark.createDataFrame([([4, 5],)], "x array<bigint>")
    assert df.select(sr.lag_vector(F.col("x"), 4, -1)).first()[0] == [-1, -1, 4, 5]
    from runout.functions.calendar import week_of_month
    feb = spark.createDataFrame([(dt.date(2026, 2, d),) for d in range(1, 29)], "d date")
    ends = feb.groupBy(week_of_month("d").alias("b")).agg(F.max(F.dayofmonth("d")).alias("e")).orderBy("b")
    assert [r["e"] for r in ends.collect()] == [7, 14, 21, 28]
    jan = spark.createDataFrame([(dt.date(2026, 1, d),) for d in range(1, 32)], "d date")
    ends = jan.groupBy(week_of_month("d").alias("b")).agg(F.max(F.dayofmonth("d")).alias("e")).orderBy("b")
    assert [r["e"] for r in ends.collect()] == [7, 15, 23, 31]


def brute_force_blend(f, t, top, steps):
    import itertools
    best = None
    grid = [i / steps for i in range(steps + 1)]
    for w in itertools.product(range(top + 1), repeat=f.shape[1]):
        if not any(w):
            continue
        for a in grid:
            for th in grid:
                s = f + a * np.clip(f - th, 0, 1)
                b = np.tensordot(np.array(w, float), s, axes=([0], [1]))
                b = b / b.sum(axis=1, keepdims=True)
                h = (np.arange(30)[None, :] >= t[:, None]).astype(float)
                score = ((np.cumsum(b, axis=1) - h) ** 2).sum(axis=1).mean()
                key = (round(score, 10), list(w), a, th)
                if best is None or key < best:
                    best = key
    return best


def _votes_by_loop(x, stock, width=30):
    votes = [0.0] * width
    for o in range(len(x)):
        y = (list(x[o:]) + [0.0] * width)[:width]
        c, ratios = 0.0, []
        for v in y:
            c += v
            ratios.append(min(c / stock, 1.0))
        votes[ratios.index(max(ratios))] += min(c / stock, 1.0)
    return votes


@pytest.mark.parametrize("ranges", [None, 1, 2000])
def test_ordinals_have_no_gaps_in_any_number_of_ranges(spark, ranges):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5003).alias("k"))
    got = sp.global_ordinal(rows, "k", ranges=ranges).orderBy("k").collect()
    assert [r["ordinal"] for r in got] == list(range(5000))
