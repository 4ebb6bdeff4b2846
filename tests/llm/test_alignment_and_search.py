"""Token links, resampling and vector search against plain versions that look at everything."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from seismolake.llm import permutation_index, resampling, token_links

# Made up for the tests.
TEXTS = [
    "The river rose, and the river fell.", "the river, the river, the river", "Çà et là: l'été\n\nfinit  bientôt!", "x", " ", None, "", "a▁b",
    "<|endoftext|> and </s> are plain text", "naïve 東京 🙂 \t tabs\r\n", "word " * 3000, "The river rose, and the river fell.", "12345 1,000.5 don't we'll",
    "one\ntwo\n\nthree\nTHE RIVER rose\nthe river", "z" * 5000,
]


def plain_alignment(texts: list[str | None]) -> list[tuple]:
    a = Tokenizer.from_file(token_links.tokenizer_file(None, token_links.BYTE_FILE))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=token_links.tokenizer_file(None, token_links.PIECE_FILE))
    to_byte = token_links.byte_characters()
    counts, found = Counter(), []
    for text in texts:
        tokens_a = [(i, bytes(to_byte[c] for c in a.id_to_token(i))) for i in a.encode(f" {text}", add_special_tokens=False).ids] if text else []
        tokens_b = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text or "")]
        if not text or {b"".join(t for _, t in side) for side in (tokens_a, tokens_b)} != {f" {text}".encode()}:
            found.append((0, 0, [], ""))
            continue
        ends = {}
        for side in (tokens_a, tokens_b):
            at = 0
            for i, token in side:
                at += len(token)
                ends.setdefault(at, []).append((side is tokens_a, i))
        links, groups, parts = [], [], ([], [])
        for at in sorted(ends):
            for is_a, i in ends[at]:
                parts[not is_a].append(i)
            if len(ends[at]) == 2:
                links.append((parts[0][-1], parts[1][-1]))
                groups.append("|".join(",".join(map(str, part)) for part in parts))
                parts = ([], [])
        counts.update(links)
        found.append((len(tokens_a), len(tokens_b), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    best = Counter()
    for (_, i), n in counts.items():
        best[i] = max(best[i], n)
    return [(na, nb, len(l), len(l), sum(counts[p] == best[p[1]] for p in l), sum(counts[p] for p in l), digest) for na, nb, l, digest in found]


@pytest.mark.parametrize("block_links", [2_000_000, 50])
def test_token_links_match_a_plain_alignment(spark, monkeypatch, block_links):
    monkeypatch.setattr(token_links, "BLOCK_LINKS", block_links)
    monkeypatch.setattr(token_links, "TEXT_BYTES", 200)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").withColumn("block", F.lit("x"))
    rows = token_links.align(docs).collect()
    assert [tuple(r)[1:] for r in sorted(rows)] == plain_alignment(TEXTS)
    assert token_links.align(docs.limit(0)).count() == 0


def test_pairs_count_documents_and_links(spark):
    docs = spark.createDataFrame([(1, "x x x"), (2, "x"), (2, "x")], "doc_id long, text string")
    counted = sorted((r.documents, r.links) for r in token_links.pair_counts(token_links.index(docs)).collect())
    assert counted[-1] == (3, 5)


def plain_weights(texts: list[str | None], target: list[str | None]) -> tuple[list[int], list[int]]:
    """Number of features and weight of each text."""

    def features(text: str | None) -> list[int]:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        return [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]

    own, aim = [features(t) for t in texts], Counter(b for t in target for b in features(t))
    held = Counter(b for found in own for b in found)
    gain = lambda b: math.floor(1000 * math.log((aim[b] + 1) * (held.total() + 10_000) / ((held[b] + 1) * (aim.total() + 10_000))))
    return [len(found) for found in own], [sum(map(gain, found)) for found in own]


def test_resampling_matches_features_of_whole_texts(spark):
    rng = np.random.default_rng(3)
    words = np.array(["River", "hill", "é", "don't", "42", "a-b", "the", "\n", "\n\n", "...", "x"])
    texts = TEXTS + [" ".join(rng.choice(words, rng.integers(0, 60))) for _ in range(150)]
    target = ["the river hill\nthe river hill", None, "42 é"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, weight string")
    aims = spark.createDataFrame([(t,) for t in target], "text string")
    got = {r.doc_id: r for r in resampling.resample(docs, aims, percent=30).collect()}
    n_features, weights = plain_weights(texts, target)
    assert [(got[i].n_features, got[i].weight) for i in range(len(texts))] == list(zip(n_features, weights, strict=True))
    noise = lambda i: math.floor(-1000 * math.log(-math.log((int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32)))
    assert all(got[i].score == w + noise(i) for i, w in enumerate(weights))
    order = sorted((i for i, n in enumerate(n_features) if n >= 57), key=lambda i: (-got[i].score, i))  # 57 features: 20 words
    drawn = order[: len(order) * 30 // 100]
    assert len(drawn) > 20
    assert {i: r.rank for i, r in got.items() if r.rank} == {i: k + 1 for k, i in enumerate(drawn)}
    assert resampling.resample(docs.limit(0), aims).count() == 0


def test_few_candidates_find_nearly_all_near_vectors(spark, monkeypatch):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(3000, 24))
    vectors = np.concatenate([vectors, np.repeat(vectors[:1], 600, axis=0), vectors[:300] * 1.5])
    monkeypatch.setattr(permutation_index, "BLOCK", 2000)
    monkeypatch.setattr(permutation_index, "QUERY_GROUP", 100)
    odd = [None, [], [0.0] * 24, [None] + [1.0] * 23, [float("nan")] * 24, [float("inf")] + [0.0] * 23, [1.0, 2.0]]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(4000 + 20 * i, v, "y") for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, block string")
    found = {}
    for r in permutation_index.nearest(table.union(table.limit(5)), F.col("vec_id") % 20 == 0, k=10, reranked=300).collect():
        found.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    hits = 0
    for i in range(0, len(vectors), 20):
        score = vectors @ vectors[i]
        score[i] = -np.inf
        best = np.lexsort((np.arange(len(vectors)), -np.round(score, 9)))[:10]
        assert sorted(found[i]) == list(range(1, 11))
        assert all(abs(s - score[v]) < 1e-9 for v, s in found[i].values())
        hits += len({v for v, _ in found[i].values()} & set(best.tolist()))
    assert hits >= 0.9 * len(vectors) / 20 * 10
    assert set(found) == set(range(0, len(vectors), 20))  # the odd vectors take no part, a lone length has nothing near
    few = table.where("vec_id in (20, 21, 22)")
    assert permutation_index.nearest(few, F.col("vec_id") == 20).count() == 2
    assert permutation_index.nearest(table.limit(0), F.col("vec_id") == 20).count() == 0
