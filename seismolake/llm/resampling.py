"""Drawing the documents that look most like a target corpus.

Texts are described by hashed runs of one to three words. The logarithm of a
bucket's frequency in the target over that in the corpus is its gain; a
document's weight is the sum of its runs' gains, and documents are drawn
without replacement with probabilities that follow the weights (the highest
of weight plus Gumbel noise win).

Line breaks separate words, so a text is cut there. Every distinct line of
the corpus is hashed once, whatever the number of documents that hold it: its
runs count as often as the line occurs, and its weight goes to each of them.
Runs that begin in one line and end in another are added document by document.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from hashlib import md5
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismolake.llm.tables import stored
from seismolake.llm.tokens import slices
from seismolake.operators.ordering import numbered

#: A word of lower-cased UTF-8 text: ASCII letters and digits, and everything beyond ASCII.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
BUCKETS = 10_000
TEXT_BYTES = 1 << 20


def runs(words: list[bytes]) -> list[int]:
    """Checksums of all runs of one to three consecutive words, joined by a space."""
    spaced = [b" " + word for word in words]
    one = list(map(crc32, words))
    two = list(map(crc32, spaced[1:], one))
    return one + two + list(map(crc32, spaced[2:], two))


def runs_across(lines: list[list[bytes]]) -> list[int]:
    """Checksums of the runs that begin in one line and end in a later one."""
    found: list[int] = []
    before: list[bytes] = []
    for words in lines:
        if words and before:
            found.append(crc32(b" ".join([before[-1], words[0]])))
            found += [crc32(b" ".join([*before, words[0]]))] * (len(before) == 2)
            found += [crc32(b" ".join([before[-1], *words[:2]]))] * (len(words) > 1)
        before = (before + words[-2:])[-2:]
    return found


def _packed(checksums: list[int], buckets: int) -> bytes:
    return (np.array(checksums, np.int64) % buckets).astype(np.uint16).tobytes()


def _line_rows(buckets: int) -> Callable:
    """line, times -> key, times and the buckets of the runs within the line."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "line", TEXT_BYTES):
            lines = [line.encode() for line in part.column("line").to_pylist()]
            columns = {
                "key": [md5(line).digest() for line in lines],
                "times": part.column("times"),
                "runs": [_packed(runs(WORD.findall(line.lower())), buckets) for line in lines],
            }
            yield pa.RecordBatch.from_pydict(columns)

    return run


def _document_rows(buckets: int) -> Callable:
    """doc_id, text -> doc_id, n_words, the keys of its lines with words and the buckets of the runs across them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", TEXT_BYTES):
            counts, keys, across = [], [], []
            for text in part.column("text").to_pylist():
                lines = [(line, WORD.findall(line.lower())) for line in (text or "").encode().split(b"\n")]
                counts.append(sum(len(words) for _, words in lines))
                keys.append([md5(line).digest() for line, words in lines if words])
                across.append(_packed(runs_across([words for _, words in lines]), buckets))
            columns = {"doc_id": part.column("doc_id"), "n_words": pa.array(counts, pa.int64()), "lines": pa.array(keys, pa.list_(pa.binary())), "runs": across}
            yield pa.RecordBatch.from_pydict(columns)

    return run


def line_runs(texts: DataFrame, buckets: int) -> DataFrame:
    """The distinct lines of ``text``: key, how many times each occurs, and the buckets of its runs."""
    lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).where("line != ''")
    lines = lines.groupBy("line").agg(F.count("*").alias("times"))
    return stored(lines.mapInArrow(_line_rows(buckets), "key binary, times long, runs binary"), "line-runs")


def document_runs(documents: DataFrame, buckets: int) -> DataFrame:
    """One row per document, numbered by ``row``: doc_id, n_words, keys of its lines, buckets of the runs across them."""
    docs = documents.select(F.col("doc_id").cast("long"), "text")
    docs = docs.mapInArrow(_document_rows(buckets), "doc_id long, n_words long, lines array<binary>, runs binary")
    return stored(docs.withColumn("row", F.monotonically_increasing_id()), "document-runs")


def _flat_runs(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """All buckets of a batch and how many each row has."""
    rows = part.column("runs").to_pylist()
    return np.frombuffer(b"".join(rows), np.uint16), np.array([len(r) // 2 for r in rows], np.int64)


def _count_rows(buckets: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for part in slices(batches, "runs", TEXT_BYTES):
            found, sizes = _flat_runs(part)
            np.add.at(total, found, np.repeat(part.column("times").to_numpy(), sizes))
        yield pa.RecordBatch.from_pydict({"bucket": np.arange(buckets), "n": total})

    return run


def bucket_counts(lines: DataFrame, documents: DataFrame, buckets: int) -> DataFrame:
    """How often each bucket occurs, from the runs within lines and those across them."""
    rows = lines.select("runs", "times").unionByName(documents.select("runs", F.lit(1).cast("long").alias("times")))
    return rows.mapInArrow(_count_rows(buckets), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def gains(corpus: DataFrame, target: DataFrame, buckets: int) -> np.ndarray:
    """Gain of each bucket in thousandths of a natural logarithm, with one occurrence added to every bucket."""
    s, t = np.zeros(buckets), np.zeros(buckets)
    for counts, rows in ((s, corpus), (t, target)):  # one row per bucket, so the driver holds no more than that
        for row in rows.collect():
            counts[row.bucket] = row.n
    ratio = (t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def weighed(rows: DataFrame, gain: np.ndarray) -> DataFrame:
    """``rows`` with ``weight``, the sum of the gains of their runs, in place of ``runs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "runs", TEXT_BYTES):
            found, sizes = _flat_runs(part)
            sums = np.r_[0, np.cumsum(gain[found])]
            ends = np.cumsum(sizes)
            kept = {name: part.column(name) for name in part.schema.names if name != "runs"}
            yield pa.RecordBatch.from_pydict(kept | {"weight": sums[ends] - sums[ends - sizes]})

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema if f.name != "runs")
    return rows.mapInArrow(run, f"{kinds}, weight long")


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, from a digest of the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.ln(-F.ln(uniform)))


def resample(documents: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42, buckets: int = BUCKETS) -> DataFrame:
    """Weight and score of every document, and the rank of those drawn.

    Of the documents with at least ``min_words`` words, ``percent`` in a
    hundred are drawn, highest scores first, ties to the smaller doc_id; all
    others have a null ``rank``. ``target`` needs a column ``text`` only. Null
    texts count as empty, with weight 0. Repeated rows are documents of their
    own. A row without doc_id has a null score and is never drawn.
    """
    docs, lines = document_runs(documents, buckets), line_runs(documents, buckets)
    aims = target.select(F.lit(0).alias("doc_id"), "text")
    gain = gains(bucket_counts(lines, docs, buckets), bucket_counts(line_runs(aims, buckets), document_runs(aims, buckets), buckets), buckets)

    within = docs.select("row", F.explode("lines").alias("key")).join(weighed(lines.select("key", "runs"), gain), "key").select("row", "weight")
    across = weighed(docs.select("row", "doc_id", "n_words", "runs"), gain)
    rows = across.unionByName(within, allowMissingColumns=True).groupBy("row")
    rows = rows.agg(F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"), F.sum("weight").alias("weight"))
    n = F.col("n_words")
    rows = rows.select(
        "doc_id", "n_words", (n + F.greatest(n - 1, F.lit(0)) + F.greatest(n - 2, F.lit(0))).alias("n_features"),
        "weight", (F.col("weight") + noise(F.col("doc_id"), seed)).alias("score"), "row",
    )
    rows = stored(rows, "document-weights")
    can_be_drawn = F.col("doc_id").isNotNull() & (F.col("n_words") >= min_words)
    ranked = numbered(rows.where(can_be_drawn), F.col("score").desc(), F.col("doc_id").asc(), F.col("row").asc())
    drawn = rows.where(can_be_drawn).count() * percent // 100
    rank = F.when(F.col("position") < drawn, F.col("position") + 1).alias("rank")
    rest = rows.where(~can_be_drawn).withColumn("position", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select("doc_id", "n_features", "weight", "score", rank)
