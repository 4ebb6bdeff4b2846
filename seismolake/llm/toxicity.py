"""Toxicity scores from confirmed toxic examples and unlabelled text.

Reviewers mark toxic texts; the absence of a mark says little. So the
classifiers learn from positives and unlabelled text with the non-negative
risk estimator (Kiryo et al., "Positive-Unlabeled Learning with
Non-Negative Risk Estimator", 2017): with ``prior`` the share of toxic texts,

    risk = prior * loss(positives as toxic)
         + max(0, loss(unlabelled as clean) - prior * loss(positives as clean))

Features are the words of a text, each counted once and scaled by how much
more often positives have it than unlabelled texts. A few numpy classifiers
are trained side by side, each in its own task and each leaving out another
part of the examples; a text's score is the mean of theirs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismolake.llm.tokens import slices, word_hashes

TEXT_BYTES = 2 << 20


@dataclass(frozen=True)
class Settings:
    """Bounds of the training sample and of the models, whatever the size of the tables."""

    positives: int = 4000
    unlabelled: int = 12000
    members: int = 4
    features: int = 4096
    steps: int = 300
    rate: float = 0.05
    decay: float = 1e-3


def _word_sets(column: pa.Array) -> Iterator[np.ndarray]:
    """Distinct word hashes of each row."""
    words, offsets = word_hashes(column)
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        yield np.unique(words[a:b])


def _example_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in slices(batches, "text", TEXT_BYTES):
        raw = [words.tobytes() for words in _word_sets(part.column("text"))]
        yield pa.RecordBatch.from_arrays(
            [part.column("member"), part.column("positive"), part.column("prior"), pa.array(raw, pa.binary())],
            names=["member", "positive", "prior", "words"],
        )


def select_features(word: np.ndarray, positive: np.ndarray, counts: tuple[int, int], most: int) -> tuple[np.ndarray, np.ndarray]:
    """Words that tell positives from unlabelled texts, ascending, with their log ratios.

    word and positive: one entry per text and distinct word; counts: positives and unlabelled texts.
    """
    vocabulary, number = np.unique(word, return_inverse=True)
    with_p = np.bincount(number[positive], minlength=len(vocabulary))
    with_u = np.bincount(number[~positive], minlength=len(vocabulary))
    ratio = np.log((with_p + 0.5) / (counts[0] + 1)) - np.log((with_u + 0.5) / (counts[1] + 1))
    expected = (with_p + with_u) * counts[0] / max(sum(counts), 1)
    evidence = (with_p - expected) / np.sqrt(expected + 1)  # standard deviations above an even spread
    evidence[with_p < 2] = 0
    best = np.sort(np.argsort(-np.abs(evidence), kind="stable")[:most])
    best = best[np.abs(evidence[best]) > 3]
    return vocabulary[best], ratio[best]


def fit(sets: list[np.ndarray], positive: np.ndarray, prior: float, settings: Settings) -> tuple[np.ndarray, np.ndarray, float]:
    """Feature words, their weights and the bias of one classifier."""
    text = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    word = np.concatenate([*sets, np.zeros(0, np.uint64)])
    n_p, n_u = int(positive.sum()), int((~positive).sum())
    words, scale = select_features(word, positive[text], (n_p, n_u), settings.features)
    start = float(np.log(prior / (1 - prior)))
    if not n_p or not n_u or not len(words):
        return words[:0], scale[:0], start
    column = np.minimum(np.searchsorted(words, word), len(words) - 1)
    hit = words[column] == word
    column, text = column[hit], text[hit]
    value = scale[column]

    weight, bias = np.zeros(len(words) + 1), start
    weight[-1] = bias
    first, second = np.zeros_like(weight), np.zeros_like(weight)
    for step in range(1, settings.steps + 1):
        logit = np.bincount(text, weight[column] * value, len(sets)) + weight[-1]
        p = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        clean_loss = np.logaddexp(0, logit)
        surplus = clean_loss[~positive].mean() - prior * clean_loss[positive].mean()
        toxic_part = np.where(positive, prior * (p - 1) / n_p, 0.0)
        clean_part = np.where(positive, -prior * p / n_p, p / n_u)
        slope = toxic_part + clean_part if surplus >= 0 else -clean_part
        gradient = np.r_[np.bincount(column, slope[text] * value, len(words)), slope.sum()]
        gradient[:-1] += settings.decay * weight[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        weight -= settings.rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return words, weight[:-1] * scale, float(weight[-1])


def _fit_member(settings: Settings) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in table.column("words")]
        positive = table.column("positive").to_numpy(zero_copy_only=False).astype(bool)
        order = np.argsort([hash(s.tobytes()) for s in sets], kind="stable")  # sums do not depend on arrival order
        sets, positive = [sets[i] for i in order], positive[order]
        words, weights, bias = fit(sets, positive, table.column("prior")[0].as_py(), settings)
        words, weights = np.r_[words, np.uint64(0)], np.r_[weights, bias]
        member = [table.column("member")[0].as_py()] * len(words)
        return pa.table({"member": pa.array(member, pa.int32()), "word": words.view(np.int64), "weight": weights})

    return run


def train(documents: DataFrame, labels: DataFrame, learn: Column, settings: Settings = Settings()) -> pa.Table:
    """Train the classifiers: rows of (member, word, weight), the bias under word 0.

    ``learn`` is a condition on doc_id: only rows that meet it are looked
    at, labels and texts alike. The samples are those rows with the smallest
    hashes, at most as many as the settings say. Rows of ``labels`` with
    ``toxic`` = 1 are the positives, the share of them among labelled rows
    is the prior. Without positives every text gets the same low score.
    """
    known = labels.select(F.col("doc_id").cast("long"), "toxic").where(learn & F.col("toxic").isNotNull())
    toxic, total = known.agg(F.count_if(F.col("toxic") == 1), F.count("*")).first()
    prior = min(max((toxic or 0) / max(total, 1), 1e-3), 0.5)
    pick = F.xxhash64("doc_id")
    positives = known.where("toxic = 1").select("doc_id").distinct().orderBy(pick, "doc_id").limit(settings.positives)
    docs = documents.select(F.col("doc_id").cast("long"), "text").where(learn)
    unlabelled = docs.select("doc_id").orderBy(F.xxhash64("doc_id", F.lit("unlabelled")), "doc_id").limit(settings.unlabelled)
    sample = positives.withColumn("positive", F.lit(1)).union(unlabelled.withColumn("positive", F.lit(0)))
    members = F.sequence(F.lit(0), F.lit(settings.members - 1))
    left_out = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(settings.members + 1))
    sample = sample.withColumn("left_out", left_out).withColumn("member", F.explode(members)).where("member != left_out")
    examples = docs.join(F.broadcast(sample), "doc_id").select("member", "positive", F.lit(prior).alias("prior"), "text")
    rows = examples.mapInArrow(_example_rows, "member int, positive int, prior double, words binary")
    fitted = rows.groupBy("member").applyInArrow(_fit_member(settings), "member int, word long, weight double")
    return fitted.toArrow()


def _score_rows(model) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weights, biases = model.value
        for part in slices(batches, "text", TEXT_BYTES):
            words, offsets = word_hashes(part.column("text"))
            logit = np.tile(biases, (part.num_rows, 1))
            if len(vocabulary) and len(words):
                column = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                hit = np.flatnonzero(vocabulary[column] == words)
                text = np.searchsorted(offsets, hit, "right") - 1
                once = np.unique(text * len(vocabulary) + column[hit])
                np.add.at(logit, once // len(vocabulary), weights[once % len(vocabulary)])
            score = (1 / (1 + np.exp(-np.clip(logit, -30, 30)))).mean(axis=1)
            others = [part.column(i) for i, name in enumerate(part.schema.names) if name != "text"]
            names = [name for name in part.schema.names if name != "text"]
            yield pa.RecordBatch.from_arrays([*others, pa.array(score)], names=[*names, "score"])

    return run


def score(documents: DataFrame, model: pa.Table) -> DataFrame:
    """doc_id and toxicity score of every text, 0 to 1; a null text counts as empty."""
    word = model.column("word").to_numpy().view(np.uint64)
    member, weight = model.column("member").to_numpy(), model.column("weight").to_numpy()
    members, member = np.unique(member, return_inverse=True)
    bias = word == 0
    biases = np.full(max(len(members), 1), -30.0)
    biases[member[bias]] = weight[bias]
    vocabulary, column = np.unique(word[~bias], return_inverse=True)
    weights = np.zeros((len(vocabulary), len(biases)))
    weights[column, member[~bias]] = weight[~bias]
    shared = documents.sparkSession.sparkContext.broadcast((vocabulary, weights, biases))
    docs = documents.select(F.col("doc_id").cast("long"), "text")
    return docs.mapInArrow(_score_rows(shared), "doc_id long, score double")


def without_toxic(documents: DataFrame, model: pa.Table, threshold: float = 0.5) -> DataFrame:
    """The documents that score below the threshold, with all their columns. Rows without doc_id stay."""
    toxic = score(documents, model).where(F.col("score") >= threshold).select(F.col("doc_id").alias("toxic_id")).distinct()
    return documents.join(toxic, documents["doc_id"] == toxic["toxic_id"], "left_anti")
