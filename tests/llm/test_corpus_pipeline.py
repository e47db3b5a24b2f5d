"""The corpus pipeline on a small corpus of its own: null, empty, repeated and very long texts."""

import numpy as np
import pandas as pd

import corpus_pipeline

WORDS = ["river", "stone", "market", "window", "garden", "letter", "bridge", "winter", "paper", "silver"]


def invented(rng, n):
    return " ".join(f"{rng.choice(WORDS)}{rng.integers(400)}" for _ in range(n))


def test_stages_keep_what_they_should(spark, tmp_path):
    # Invented texts; the insults stand for toxic text and the address for personal data.
    rng = np.random.default_rng(9)
    toxic = [f"you stupid worthless idiot shut up {invented(rng, 5)}" for _ in range(60)]
    clean = [invented(rng, 60) for _ in range(60)]
    item = invented(rng, 20)
    special = {1000: None, 1001: "", 1002: invented(rng, 60_000), 1003: f"{invented(rng, 50)} {item} {invented(rng, 50)}",
               1004: f"{invented(rng, 40)} write to jo.doe@example.org {invented(rng, 40)}"}
    texts = dict(enumerate(toxic + clean)) | special
    rows = [(i, t, "en", "web", len(t or "")) for i, t in texts.items()]
    rows += [(2000, texts[70], "en", "web", 0), (70, texts[70], None, None, None), (71, "another text with the same id", "en", "web", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    pd.DataFrame({"doc_id": range(120), "quality": 1, "toxic": [1] * 60 + [0] * 60}).to_parquet(f"{tmp_path}/labels.parquet")
    pd.DataFrame({"item_id": [1], "text": [item]}).to_parquet(f"{tmp_path}/benchmark.parquet")

    got = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    kept = got.groupby("doc_id").size()
    assert not set(range(60)) & set(kept.index)
    assert set(range(60, 120)) <= set(kept.index)
    assert 2000 not in kept.index and 1003 not in kept.index
    assert len(got[(got["doc_id"] == 71) & (got["piece"] == 0)]) == 2
    assert {1002, 1004} <= set(kept.index) and len({1000, 1001} & set(kept.index)) == 1
    assert kept[1002] > 20
    for _, pieces in got.groupby("sequence_id"):
        pieces = pieces.sort_values("offset")
        assert list(pieces["offset"]) == list(np.cumsum([0, *pieces["length"][:-1]]))
        assert pieces["length"].sum() <= 2048
