"""The corpus pipeline from start to end, and its steps on tables with clashing column names."""

from __future__ import annotations

import time

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from seismolake.llm import mixing, packing, secrets, shingle_join, toxicity

# Made up for the tests, credentials included.
KEY = "AKIA" + "Q7" * 8


def documents(spark, extra: bool):
    rng = np.random.default_rng(5)
    words = np.array([f"word{i}" for i in range(2000)])
    texts = [" ".join(rng.choice(words, rng.integers(30, 90))) for _ in range(120)]
    texts += [texts[0], texts[0] + " more", f"{texts[1]} key {KEY} end", "", None]
    texts += [f"{' '.join(rng.choice(words, 30))} vile{i % 3} hateful insult" for i in range(60)]
    clash = {"spans": "s", "_of": "o", "_copy": 1, "_size": 2, "_dropped": 3, "_toxic": 4, "repeated": 5, "document": "d"} if extra else {}
    rows = [{"doc_id": i, "text": t, "lang": "en", "source": f"s{i % 3}", "n_chars": len(t or "")} | clash for i, t in enumerate(texts)]
    kinds = "doc_id long, text string, lang string, source string, n_chars long"
    return spark.createDataFrame(rows, ", ".join([kinds, *[f"{c} {'string' if isinstance(v, str) else 'int'}" for c, v in clash.items()]]))


def test_pipeline_packs_what_each_stage_keeps(spark, tmp_path):
    docs = documents(spark, extra=False)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = docs.select("doc_id", F.lit(1).alias("quality"), F.coalesce(F.col("text").contains("hateful"), F.lit(False)).cast("int").alias("toxic"))
    labels.where("doc_id % 2 = 0").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    pieces = packed.select("length", "n_words", F.explode("pieces").alias("p")).select("length", "n_words", "p.*").collect()
    assert all(r.length in packing.LENGTHS for r in pieces)
    found = {r.doc_id: r.text for r in pieces}
    assert not any("hateful" in text for text in found.values())
    assert len({0, 120, 121} & set(found)) <= 1  # one of the near copies at most
    assert not any(KEY in text for text in found.values())
    assert len(found) > 80


def test_steps_keep_columns_with_any_name(spark):
    docs = documents(spark, extra=True)
    model = toxicity.train(docs, docs.select("doc_id", F.lit(0).alias("toxic")), F.lit(True))
    for step in (secrets.redact, mixing.mix, shingle_join.keep_one_of_each, lambda d: toxicity.without_toxic(d, model)):
        out = step(docs)
        assert out.columns == docs.columns
        rows = out.select(docs.columns[5:]).distinct().collect()
        assert [tuple(r) for r in rows] == [("s", "o", 1, 2, 3, 4, 5, "d")]
        assert step(docs.limit(0)).count() == 0


def test_lengths_are_chosen_for_the_whole_group():
    rng = np.random.default_rng(2)
    opened = set()
    for high in (60, 400, 700, 3000, 8192):
        for draw in (rng.integers(1, high + 1, 400), np.minimum(rng.lognormal(np.log(high / 3), 1, 400).astype(int), 8192)):
            sizes = draw.tolist()
            bins = packing.cheapest_fit(sizes, packing.LENGTHS)
            assert sorted(i for _, members in bins for i in members) == list(range(len(sizes)))
            assert all(sum(sizes[i] for i in members) <= length for length, members in bins)
            total = sum(packing.cost(length) for length, _ in bins)
            for one in packing.LENGTHS:
                if max(sizes) <= one:
                    assert total <= len(packing.best_fit(sizes, (one,), one)) * packing.cost(one)
            opened |= {length for length, _ in bins}
    assert len(opened) >= 4


def test_secrets_of_repetitive_texts_take_linear_time():
    begin = time.perf_counter()
    assert secrets.find(b"eyJ" * 350_000) == []
    assert len(secrets.find(f"{KEY} ".encode() * 20_000)) == 20_000
    assert time.perf_counter() - begin < 60
