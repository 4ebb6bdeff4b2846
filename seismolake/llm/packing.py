"""Packing documents into training sequences of several permitted lengths.

Lengths are words. Documents longer than the longest sequence are cut into
parts at word boundaries. A task packs its documents in groups of bounded
size: parts go, longest first, to the open sequence that they fill best; if
none has room, a new one is opened. A sequence costs a fixed overhead and,
since attention looks at pairs of words, more than in proportion to its
length. Long sequences waste fewer words, short ones cost less each, so the
lengths are chosen for the group as a whole: each permitted length in turn is
the shortest that may be opened, and the cheapest of these packings is kept.
In the end each sequence shrinks to the shortest permitted length that holds
its parts. No document leaves its task, so nothing is shuffled.
"""

from __future__ import annotations

import re
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismolake.llm.tables import WORD
from seismolake.llm.tokens import slices, word_hashes

LENGTHS = (512, 1024, 2048, 4096, 8192)
OVERHEAD = 64
#: Length at which attention costs as much as everything else.
ATTENTION = 24_576
GROUP_WORDS = 1_500_000
GROUP_DOCUMENTS = 20_000
TEXT_BYTES = 2 << 20

PIECES = "array<struct<doc_id: bigint, part: int, n_words: int, text: string>>"
_PIECE = pa.struct([("doc_id", pa.int64()), ("part", pa.int32()), ("n_words", pa.int32()), ("text", pa.string())])
_WORD = re.compile(WORD)


def cost(length: int, overhead: int = OVERHEAD) -> float:
    return length * (1 + length / ATTENTION) + overhead


def best_fit(sizes: list[int], lengths: tuple[int, ...], shortest: int) -> list[tuple[int, list[int]]]:
    """Sequences as (length, numbers of the parts in them), opened at ``shortest`` or as long as a part needs."""
    room: list[tuple[int, int]] = []  # (free words, sequence), ascending
    bins: list[list[int]] = []
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size = sizes[i]
        at = bisect_left(room, (size, -1))
        if at < len(room):
            free, number = room.pop(at)
        else:
            free, number = lengths[bisect_left(lengths, max(size, shortest))], len(bins)
            bins.append([])
        bins[number].append(i)
        insort(room, (free - size, number))
    used = [sum(sizes[i] for i in members) for members in bins]
    return [(lengths[bisect_left(lengths, n)], members) for n, members in zip(used, bins, strict=True)]


def cheapest_fit(sizes: list[int], lengths: tuple[int, ...], overhead: int = OVERHEAD) -> list[tuple[int, list[int]]]:
    """The packing that costs least over all choices of the shortest length to open. Every size must fit the longest length."""
    return min((best_fit(sizes, lengths, c) for c in lengths), key=lambda bins: sum(cost(length, overhead) for length, _ in bins))


def cut(text: str, longest: int) -> Iterator[tuple[int, str]]:
    """(words, text) of the parts of a long text; joined, they are the text again."""
    begin, count = 0, 0
    for word in _WORD.finditer(text):
        if count == longest:
            yield count, text[begin : word.start()]
            begin, count = word.start(), 0
        count += 1
    yield count, text[begin:]


def _pack_rows(lengths: tuple[int, ...], overhead: int) -> Callable:
    def packed(pieces: list[dict], first: int) -> pa.RecordBatch:
        bins = cheapest_fit([p["n_words"] for p in pieces], lengths, overhead)
        rows = [[pieces[i] for i in members] for _, members in bins]
        columns = {
            "sequence_id": pa.array(range(first, first + len(bins)), pa.int64()),
            "length": pa.array([length for length, _ in bins], pa.int32()),
            "n_words": pa.array([sum(p["n_words"] for p in row) for row in rows], pa.int32()),
            "pieces": pa.array(rows, pa.list_(_PIECE)),
        }
        return pa.RecordBatch.from_pydict(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        pieces: list[dict] = []
        words = 0
        for part in slices(batches, "text", TEXT_BYTES):
            counts = np.diff(word_hashes(part.column("text"))[1]).tolist()
            for doc_id, text, n in zip(part.column("doc_id"), part.column("text"), counts, strict=True):
                text = text.as_py() or ""
                for k, (size, piece) in enumerate(cut(text, lengths[-1]) if n > lengths[-1] else [(n, text)]):
                    pieces.append({"doc_id": doc_id.as_py(), "part": k, "n_words": size, "text": piece})
                    words += size
                    if words >= GROUP_WORDS or len(pieces) >= GROUP_DOCUMENTS:
                        out = packed(pieces, number)
                        number, pieces, words = number + out.num_rows, [], 0
                        yield out
        if pieces:
            yield packed(pieces, number)

    return run


def pack(documents: DataFrame, lengths: tuple[int, ...] = LENGTHS, overhead: int = OVERHEAD) -> DataFrame:
    """All documents as sequences: sequence_id, length, n_words and pieces (doc_id, part, n_words, text).

    The texts of a document's pieces, in order of ``part``, join to its
    whole text. Null and empty texts are pieces of no words. Repeated rows
    are packed as often as they occur.
    """
    docs = documents.select(F.col("doc_id").cast("long"), "text")
    run = _pack_rows(tuple(sorted(lengths)), overhead)
    return docs.mapInArrow(run, f"sequence_id long, length int, n_words int, pieces {PIECES}")
