"""Scoring texts with a class-based bigram model (Brown et al., 1992).

    P(word | previous word) = P(class | previous class) * P(word | class)

Classes come from the exchange algorithm: units are moved between classes as
long as that raises the likelihood of their neighbours. Units are the
frequent words, and for all others groups by ending, so that every word has
a class, words never seen before included.

Words are held by hash. Three passes over the training texts count words,
the neighbours of units, and class bigrams; all counts cover all texts. What
reaches the driver and every task has a fixed bound: words that make up at
least a given share of all tokens cannot be more than one over that share.
Counts of rarer words stay in a table that is joined by word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismolake.llm.tables import stored
from seismolake.llm.tokens import slices, words_and_endings

CLASSES = 64
UNIT_SHARE = 2**-14  # words that are units of their own: at most 2^14
LOCAL_SHARE = 2**-20  # words whose counts every task holds: at most 2^20
ENDINGS = 2048
CONTEXTS = 128
SWEEPS = 8
TEXT_BYTES = 2 << 20
#: The token that ends every text; words have other hashes.
END = np.uint64(1)


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Batches with their words' hashes and ending groups, each text closed by END, and the texts' offsets."""
    for part in slices(batches, "text", TEXT_BYTES):
        words, endings, offsets = words_and_endings(part.column("text"))
        groups = (endings % np.uint64(ENDINGS)).astype(np.int64)
        yield part, np.insert(words, offsets[1:], END), np.insert(groups, offsets[1:], ENDINGS), offsets + np.arange(len(offsets))


def _count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, ending, n), combined over many texts before they leave the task."""

    def rows() -> pa.RecordBatch:
        word, first, n = np.unique(np.concatenate(held), return_index=True, return_counts=True)
        ending = np.concatenate(ends)[first].astype(np.int32)
        return pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(ending), pa.array(n)], names=["word", "ending", "n"])

    held: list[np.ndarray] = []
    ends: list[np.ndarray] = []
    for _, words, groups, _ in _tokens(batches):
        held.append(words)
        ends.append(groups.astype(np.int16))
        if sum(map(len, held)) > 5_000_000:
            yield rows()
            held, ends = [], []
    if held:
        yield rows()


@dataclass(frozen=True)
class Units:
    """The frequent words, ascending, and how units are numbered: words first, then endings, then the end of text."""

    words: np.ndarray

    @property
    def count(self) -> int:
        return len(self.words) + ENDINGS + 1

    def of(self, words: np.ndarray, groups: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return groups
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at, len(self.words) + groups)


def _pair_rows(units: Units, label, contexts: int) -> Callable:
    """(left, right, n): label of each token's predecessor or unit, counted densely within the task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_of, column_of = label.value
        before = np.zeros(((int(row_of.max()) + 1), contexts), np.int64)
        after = np.zeros_like(before)
        for _, words, groups, _ in _tokens(batches):
            unit = units.of(words, groups)
            row, column = row_of[unit], column_of[unit]
            previous = np.r_[column_of[-1:], column[:-1]]  # a text begins after an end
            before += np.bincount(row * contexts + previous, minlength=before.size).reshape(before.shape)
            following = np.r_[column[1:], column_of[-1:]]
            after += np.bincount(row * contexts + following, minlength=before.size).reshape(before.shape)
        both = np.concatenate([before, after], axis=1)  # left: labels before a token, right: after it
        row, column = np.nonzero(both)
        yield pa.RecordBatch.from_arrays(
            [pa.array(row.astype(np.int32)), pa.array(column.astype(np.int32)), pa.array(both[row, column])], names=["row", "context", "n"]
        )

    return run


def _pair_counts(texts: DataFrame, units: Units, row_of: np.ndarray, column_of: np.ndarray, contexts: int) -> np.ndarray:
    """How often each row label has each context label before (left half) and after it (right half)."""
    label = texts.sparkSession.sparkContext.broadcast((row_of, column_of))
    rows = texts.mapInArrow(_pair_rows(units, label, contexts), "row int, context int, n long")
    table = rows.groupBy("row", "context").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros((int(row_of.max()) + 1, 2 * contexts))
    out[table.column("row").to_numpy(), table.column("context").to_numpy()] = table.column("n").to_numpy()
    return out


def _entropy_part(counts: np.ndarray) -> np.ndarray:
    return np.where(counts > 0, counts * np.log(np.maximum(counts, 1)), 0.0)


def exchange(counts: np.ndarray, classes: int, sweeps: int) -> np.ndarray:
    """Class of each row of (unit, context) counts.

    Each unit in turn, the most frequent first, moves to the class in which
    the likelihood of all contexts given their classes is highest, until a
    sweep moves none.
    """
    size = counts.sum(axis=1)
    order = np.argsort(-size, kind="stable")
    label = np.empty(len(counts), np.int64)
    label[order] = np.arange(len(counts)) % classes
    total = np.zeros((classes, counts.shape[1]))
    np.add.at(total, label, counts)
    mass = total.sum(axis=1)
    for _ in range(sweeps):
        moved = 0
        for unit in order[size[order] > 0].tolist():
            seen = np.flatnonzero(counts[unit])
            add, old = counts[unit, seen], label[unit]
            total[old, seen] -= add
            mass[old] -= size[unit]
            part = total[:, seen]
            gain = (_entropy_part(part + add) - _entropy_part(part)).sum(axis=1)
            gain -= _entropy_part(mass + size[unit]) - _entropy_part(mass)
            new = int(np.argmax(gain))
            total[new, seen] += add
            mass[new] += size[unit]
            label[unit] = new
            moved += new != old
        if not moved:
            break
    return label


@dataclass(frozen=True)
class Model:
    """What tasks need to score texts. Logarithms are to base 10.

    ``label`` is the class of each unit and ``moves[a, k]`` the logarithm of
    the probability of class k after class a. A known word has the share
    (count - discount) / size of its class, and all unknown words of a class
    share what the discounts leave. ``local`` holds the words whose counts
    (``local_counts``) every task knows.
    """

    units: Units
    label: np.ndarray
    moves: np.ndarray
    size: np.ndarray
    unseen: np.ndarray
    discount: float
    local: np.ndarray
    local_counts: np.ndarray
    tokens: int
    distinct: int

    @property
    def base_scale(self) -> float:
        return float(np.log10(self.tokens + 0.5 * (self.distinct + 1)))


def fit(texts: DataFrame, classes: int = CLASSES) -> tuple[Model, DataFrame]:
    """The model of the texts (column ``text``), and the table (word, ending, c) of all their words' counts."""
    rows = texts.mapInArrow(_count_rows, "word long, ending int, n long")
    counts = stored(rows.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("c")), "word-counts")
    tokens, distinct, once, twice = counts.agg(
        F.coalesce(F.sum("c"), F.lit(0)), F.count("*"), F.count_if(F.col("c") == 1), F.count_if(F.col("c") == 2)
    ).first()
    discount = (once + 0.5) / (once + 2 * twice + 1)

    local = counts.where(F.col("c") >= tokens * LOCAL_SHARE).toArrow()
    word, c = local.column("word").to_numpy().view(np.uint64), local.column("c").to_numpy()
    order = np.argsort(word)
    word, c = word[order], c[order]
    frequent = (c >= tokens * UNIT_SHARE) & (word != END)
    units = Units(word[frequent])

    rest = counts.where((F.col("c") < tokens * UNIT_SHARE) | (F.col("word") == int(END)))
    rest = rest.groupBy("ending").agg(F.sum("c").alias("c"), F.count("*").alias("distinct")).toArrow()
    unit_size, unit_distinct = np.zeros(units.count), np.zeros(units.count)
    unit_size[: len(units.words)], unit_distinct[: len(units.words)] = c[frequent], 1
    at = len(units.words) + rest.column("ending").to_numpy()
    unit_size[at], unit_distinct[at] = rest.column("c").to_numpy(), rest.column("distinct").to_numpy()

    # The most frequent units are contexts of their own, the others share the rest.
    context = np.arange(units.count) % (CONTEXTS // 4)
    top = np.argsort(-unit_size, kind="stable")[: CONTEXTS - CONTEXTS // 4]
    context[top] = CONTEXTS // 4 + np.arange(len(top))
    label = exchange(_pair_counts(texts, units, np.arange(units.count), context, CONTEXTS), classes, SWEEPS)

    pairs = _pair_counts(texts, units, np.r_[label, classes - 1], np.r_[label, classes - 1][: units.count], classes)[:, :classes].T
    share = (pairs.sum(axis=0) + 1) / (pairs.sum() + classes)
    moves = np.log10((pairs + share) / (pairs.sum(axis=1, keepdims=True) + 1))
    size = np.bincount(label, unit_size, classes)
    left = discount * np.bincount(label, unit_distinct, classes)
    size, left = np.where(size > 0, size, 1.0), np.where(size > 0, left, 1.0)  # a class without words has unknown ones only
    model = Model(units, label, moves, np.log10(size), np.log10(left), discount, word, c, int(tokens), int(distinct))
    return model, counts


def _score_rows(shared) -> Callable:
    """Per text its sums over tokens with local counts; per token without one a row (row_id, word, class)."""
    names = ["row_id", "doc_id", "n_tokens", "n_known", "base", "score", "word", "class"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: Model = shared.value
        row_id = TaskContext.get().partitionId() << 33
        last = model.label[model.units.count - 1]
        for part, words, groups, offsets in _tokens(batches):
            kind = model.label[model.units.of(words, groups)]
            previous = np.r_[last, kind[:-1]]
            score = model.moves[previous, kind] - model.size[kind]
            at = np.minimum(np.searchsorted(model.local, words), max(len(model.local) - 1, 0))
            known = model.local[at] == words if len(model.local) else np.zeros(len(words), bool)
            c = np.where(known, model.local_counts[at] if len(model.local) else 0, 1)
            score += np.where(known, np.log10(c - model.discount), 0)
            base = np.where(known, np.log10(c + 0.5), 0)
            n, first = part.num_rows, offsets[:-1]
            ids = row_id + np.arange(n)
            none = pa.nulls(n, pa.int64())
            sums = [pa.array(np.add.reduceat(x, first)) for x in (known.astype(np.int64), base, score)] if n else []
            if n:
                columns = [pa.array(ids), part.column("doc_id"), pa.array(np.diff(offsets)), *sums, none, pa.nulls(n, pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, names=names)
            rare = np.flatnonzero(~known)
            owner = ids[np.searchsorted(offsets, rare, "right") - 1]
            none, zero = pa.nulls(len(rare), pa.int64()), pa.nulls(len(rare), pa.float64())
            columns = [pa.array(owner), none, none, none, zero, zero]
            columns += [pa.array(words[rare].view(np.int64)), pa.array(kind[rare].astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=names)
            row_id += n

    return run


def score(documents: DataFrame, model: Model, counts: DataFrame) -> DataFrame:
    """Log10 probability of every text under the model and under word frequencies alone.

    Returns ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those
    that the training texts hold), ``train_tokens``, ``base_score`` and
    ``score``. Null and empty texts consist of their end. Repeated rows each
    come back.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    docs = documents.select(F.col("doc_id").cast("long"), "text")
    kinds = "row_id long, doc_id long, n_tokens long, n_known long, base double, score double, word long, class int"
    rows = stored(docs.mapInArrow(_score_rows(shared), kinds), "token-scores")
    rare = rows.where("word is not null").select("row_id", "word", "class")
    found = rare.join(counts.where(F.col("c") < model.tokens * LOCAL_SHARE).select("word", "c"), "word", "left")
    unseen = F.get(F.array(*(F.lit(float(x)) for x in model.unseen)), F.col("class"))
    more = found.groupBy("row_id").agg(
        F.count("c").alias("known_rare"),
        F.sum(F.log10(F.coalesce("c", F.lit(0)) + 0.5)).alias("base_rare"),
        F.sum(F.coalesce(F.log10(F.col("c") - model.discount), unseen)).alias("score_rare"),
    )
    texts = rows.where("word is null").drop("word", "class").join(more, "row_id", "left").na.fill(0, ["known_rare", "base_rare", "score_rare"])
    return texts.select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.col("known_rare")).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.col("base_rare") - F.col("n_tokens") * F.lit(model.base_scale)).alias("base_score"),
        (F.col("score") + F.col("score_rare")).alias("score"),
    )


def score_held_out(documents: DataFrame, learn: Column, classes: int = CLASSES) -> DataFrame:
    """Scores of all documents by a model of those that meet ``learn``, a condition on doc_id."""
    model, counts = fit(documents.where(learn).select("text"), classes)
    return score(documents, model, counts)
