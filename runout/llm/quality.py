"""Text quality: fixed rules, and documents unlike the bulk of their language and source.

Four statistics of a text form a vector.  Each language and source gets the centre
and spread of its most concentrated three quarters (after the minimum covariance
determinant), which junk cannot shift.  Short texts vary by chance alone, so the
sampling error of a text's own statistics is added to that spread, and a document too far
off by Mahalanobis distance is rejected.  Everything runs as Spark column expressions.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import store

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]+"
MIN_WORDS = 50
MAX_REPEATED = 50
"""Percent of words in repeated three-word windows that a text may have."""

STATISTICS = ("x_length", "x_symbols", "x_lines", "x_repeats")
"""Log of the mean word length, and square roots of the shares of symbols, repeated lines and repeated words."""
REPEAT_WORDS = 6
"""Words that one repetition adds: two windows of three."""
RIDGE = 0.05
"""Spread that texts have in any case: where most have no symbol at all, the core shows none."""

CORE = 0.75
CORE_FACTOR = 1.49
"""Share of a group that is its core, and how much smaller the core's covariance is than that of normal data."""
STEPS = 5
"""Concentration steps; each takes the documents nearest to the last estimate."""
MIN_GROUP = 100
"""Documents a language and source needs for an estimate of its own; smaller ones share their language's."""
MAX_DISTANCE = 36.0
"""Squared distance from which a document is rejected; normal data reach it once in three million."""


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with ``n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words``.

    A null text has no words.  Columns already so named are replaced.
    """
    new = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
    kept = [c for c in docs.columns if c != text_col and c not in new]
    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    parts = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_own"),
        F.filter(F.split(text, SPACE + "+"), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\n\x0b\f\r"))) > 0).alias("lines"),
        (F.length(text) - F.length(F.regexp_replace(text, SYMBOLS, ""))).cast("long").alias("n_symbols"))
    words, n = F.col("words"), F.size("words")
    windows = F.when(n >= 3, F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.xxhash64(words[i], words[i + 1], words[i + 2])))
    parts = parts.select("_own", "n_symbols", n.cast("long").alias("n_words"),
                         F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
                         F.size("lines").cast("long").alias("n_lines"),
                         (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                         F.coalesce(windows, F.array().cast("array<bigint>")).alias("windows"))
    own = [c for c in parts.columns if c != "windows"]
    placed = F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    parts = parts.select(*own, F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(placed))
                         .otherwise(F.slice(placed, 1, 0)).alias("placed"))
    same = lambda s, k: F.coalesce(F.get("placed", k)["h"] == s["h"], F.lit(False))
    again = F.filter("placed", lambda s, k: same(s, k - 1) | same(s, k + 1))
    parts = parts.select(*own, F.sort_array(F.transform(again, lambda s: s["i"])).alias("again"))
    covered = F.aggregate("again", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda s, i: F.struct(
        (s["n"] + i + 3 - F.greatest(s["end"], i)).alias("n"), (i + 3).alias("end")), lambda s: s["n"])
    return parts.select(*[F.col("_own")[c].alias(c) for c in kept], *own[1:], covered.cast("long").alias("n_repeat_words"))


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))


def _vectors(stats: DataFrame) -> DataFrame:
    """Transformed statistics of texts that pass the fixed rules, their variances by chance, and the group they belong to.

    The variances ``e0`` to ``e3`` are those of counts of independent events.
    """
    words = F.col("n_words")
    chance = (1 / F.col("word_chars"), 1 / (4 * words), 1 / (4 * F.col("n_lines")), REPEAT_WORDS / (4 * words))
    passed = stats.where(~base_failed()).select(
        F.coalesce("lang", F.lit("")).alias("g_lang"), F.coalesce("source", F.lit("")).alias("g_source"),
        F.log(F.col("word_chars") / words).alias("x_length"), F.sqrt(F.col("n_symbols") / words).alias("x_symbols"),
        F.sqrt(F.col("n_dup_lines") / F.col("n_lines")).alias("x_lines"),
        F.sqrt(F.col("n_repeat_words") / words).alias("x_repeats"),
        *[(v + RIDGE**2).alias(f"e{i}") for i, v in enumerate(chance)], "row_id")
    sizes = passed.groupBy("g_lang", "g_source").agg(F.count("*").alias("n"))
    own = F.when(F.col("n") >= MIN_GROUP, F.struct("g_lang", "g_source")).otherwise(
        F.struct("g_lang", F.lit(None).cast("string").alias("g_source")))
    named = passed.join(sizes, ["g_lang", "g_source"]).withColumn("g", F.to_json(own))
    return named.select("g", *STATISTICS, *[f"e{i}" for i in range(len(STATISTICS))], "row_id")


def _estimates(core: DataFrame) -> DataFrame:
    """Per group: its centre ``m`` and covariance ``c``."""
    names = STATISTICS
    return core.groupBy("g").agg(
        *[F.avg(x).alias(f"m{i}") for i, x in enumerate(names)],
        *[(F.covar_pop(names[i], names[j]) * CORE_FACTOR).alias(f"c{j}{i}")
          for i, j in combinations_with_replacement(range(len(names)), 2)])


def _distances(vectors: DataFrame, estimates: DataFrame) -> DataFrame:
    """``vectors`` with ``distance``, the squared Mahalanobis distance from their group's estimate.

    The covariance of a row is its group's with the row's own variances by chance added.  It is
    eliminated statistic by statistic; one array holds what is left, so that plans stay small.
    """
    n = len(STATISTICS)
    left = {(i, j): F.col(f"c{i}{j}") + (F.col(f"e{i}") if i == j else 0.0) for i in range(n) for j in range(i + 1)}
    left |= {(n, i): F.col(x) - F.col(f"m{i}") for i, x in enumerate(STATISTICS)} | {(n, n): F.lit(0.0)}
    joined = vectors.join(estimates, "g")
    for k in range(n):
        joined = joined.withColumn("left", F.array(*left.values()))
        now = {place: F.col("left")[at] for at, place in enumerate(left)}
        left = {(i, j): v - now[i, k] * now[j, k] / now[k, k] for (i, j), v in now.items() if j > k}
    return joined.select(*vectors.columns, (-left[n, n]).alias("distance"))


def outlier_distances(vectors: DataFrame) -> DataFrame:
    """Squared distances of ``vectors`` (g, the STATISTICS, their variances by chance, row_id) from the core of their group.

    Starts from the medians and concentrates on the nearest three quarters of
    each group, step by step.  Groups are only ever aggregated, never gathered.
    """
    medians = vectors.groupBy("g").agg(*[F.percentile_approx(x, 0.5, 10000).alias(f"m{i}") for i, x in enumerate(STATISTICS)])
    none = {f"c{i}{j}": F.lit(0.0) for i in range(len(STATISTICS)) for j in range(i + 1)}
    estimates = store(medians.withColumns(none), "quality-estimates")
    for _ in range(STEPS):
        # Stored, as a filter on the distance would be pushed below it and repeat its whole formula.
        measured = store(_distances(vectors, estimates).select("g", *STATISTICS, "distance"), "quality-distances")
        edge = store(measured.groupBy("g").agg(F.percentile_approx("distance", CORE, 10000).alias("edge")), "quality-edges")
        estimates = store(_estimates(measured.join(edge, "g").where("distance <= edge")), "quality-estimates")
    return _distances(vectors, estimates)


def judge(docs: DataFrame) -> DataFrame:
    """Statistics and verdict per row of ``docs`` (doc_id, text, lang, source).

    Returns ``doc_id``, the statistics, ``base_failed``, ``kept`` and ``distance`` (null where the
    fixed rules failed).  Null languages and sources form a group of their own; repeated rows
    are judged each; further columns are ignored.
    """
    own = docs.select("doc_id", "text", "lang", "source").withColumn("row_id", F.monotonically_increasing_id())
    stats = store(text_statistics(own), "text-statistics")
    far = outlier_distances(store(_vectors(stats), "quality-vectors")).select("row_id", "distance")
    return stats.join(far, "row_id", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"),
        (~base_failed() & (F.coalesce("distance", F.lit(0.0)) <= MAX_DISTANCE)).alias("kept"), "distance")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all ``documents``."""
    return judge(spark.read.parquet(f"{data_dir}/documents.parquet"))
