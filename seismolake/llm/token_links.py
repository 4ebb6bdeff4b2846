"""How the tokens of two tokenizers line up, over a whole corpus.

Every text is split by a byte-level BPE (A) and by a piece tokenizer with
byte fallback (B). Places where tokens of both end together cut the text into
groups; the two tokens that end there are linked. How often a pair of token
ids is linked over all texts tells how well the two ids correspond.

Link counts come from inverted bitmaps. Documents are dealt into blocks of
bounded size. In a block, each linked pair has a bitmap of the documents that
hold it, plus one bitmap per binary digit of how often they hold it beyond
once. Only words of a bitmap that are not zero are kept. Set bits, weighed by
digit, add up to the corpus-wide counts; the counts then go back to the
documents through the same bitmaps, so that no text is split twice.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismolake.llm.tables import stored
from seismolake.llm.tokens import slices

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
#: A block of documents ends when it has so many documents or links.
BLOCK_DOCUMENTS, BLOCK_LINKS = 1 << 16, 2_000_000
#: Text that is split in one go.
TEXT_BYTES = 512 << 10

#: How the byte-level BPE cuts a text into words before it merges their bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_DOCUMENT = "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string"
_POSTING = "a int, b int, digit int, documents long, places binary, bits binary"


def tokenizer_file(path: str | None, name: str) -> str:
    """``path``, or else the file of that name in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary: visible Latin-1 ones for themselves, U+0100 onwards for the rest."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def byte_tokenizer(path: str) -> tuple[Callable[[str], list[int]], list[bytes]]:
    """The encoder of a byte-level BPE file, and the bytes of its tokens by id.

    Special tokens are left out, so their strings in texts are plain text.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"] for t in content["added_tokens"]}
    to_byte = byte_characters()
    ranks = {bytes(to_byte[c] for c in token): i for token, i in content["model"]["vocab"].items() if token not in special}
    table = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        table[i] = token
    return tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={}).encode_ordinary, table


@lru_cache(maxsize=2)
def piece_tokenizer(path: str) -> tuple[Callable[[str], list[int]], list[bytes]]:
    """The encoder of a piece model, which puts a space before the text, and the bytes of its pieces by id."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    table = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
    return model.encode, table


@lru_cache(maxsize=1)
def _decimals(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Digits of the numbers below ``count``, one row each with room for a separator, and their lengths."""
    text = np.char.add(np.arange(count).astype(str), " ").astype("S")
    return text.view(np.uint8).reshape(count, -1).copy(), np.char.str_len(text).astype(np.int64) - 1


class Aligned:
    """Texts whose tokens A and B cover the same bytes, laid end to end.

    ``last_a`` and ``last_b`` mark the tokens that end a group; the k-th of
    each are linked. ``groups`` counts the groups of each text.
    """

    def __init__(self, tokens: list[tuple[list[int], list[int]]], size_a: np.ndarray, size_b: np.ndarray) -> None:
        self.n_a, self.n_b = (np.array([len(pair[side]) for pair in tokens], np.int64) for side in (0, 1))
        self.a, self.b = (np.fromiter((i for pair in tokens for i in pair[side]), np.int64) for side in (0, 1))
        end_a, end_b = np.cumsum(size_a[self.a]), np.cumsum(size_b[self.b])
        marks = np.zeros((2, int(end_a[-1]) + 1 if len(end_a) else 1), bool)
        marks[0, end_a], marks[1, end_b] = True, True
        self.last_a, self.last_b = marks[1, end_a], marks[0, end_b]
        before = np.r_[0, np.cumsum(self.last_a)]
        self.groups = np.diff(before[np.r_[0, np.cumsum(self.n_a)]])

    def digests(self) -> list[str]:
        """Digest of each text's groups as text: ids of A and of B in order, as in ``1,2|3;4|5``."""
        ends_a, ends_b = np.flatnonzero(self.last_a) + 1, np.flatnonzero(self.last_b) + 1
        group_a, group_b = np.cumsum(self.last_a) - self.last_a, np.cumsum(self.last_b) - self.last_b
        at_a = np.arange(len(self.a)) + np.r_[0, ends_b][group_a]
        at_b = np.arange(len(self.b)) + ends_a[group_b]
        ids, mark = np.empty(len(self.a) + len(self.b), np.int64), np.full(len(self.a) + len(self.b), ord(","), np.uint8)
        ids[at_a], ids[at_b] = self.a, self.b
        mark[at_a[self.last_a]], mark[at_b[self.last_b]] = ord("|"), ord(";")
        digits, width = _decimals(1 << 17)
        rows, width = digits[ids], width[ids]
        rows[np.arange(len(ids)), width] = mark
        text = rows[np.arange(rows.shape[1]) <= width[:, None]]
        ends = np.r_[0, np.cumsum(width + 1)][np.r_[0, np.cumsum(self.n_a + self.n_b)]]
        return [sha256(text[start : end - 1]).hexdigest() for start, end in zip(ends[:-1], ends[1:], strict=True)]


def bitmap(pair: np.ndarray, document: np.ndarray) -> dict[str, np.ndarray | list]:
    """Bitmaps of the documents of each pair, from distinct (pair, document) in ascending order.

    ``places`` are the numbers of the bytes that are not zero, ``bits`` their values.
    """
    place = document >> 3
    new = np.r_[True, (pair[1:] != pair[:-1]) | (place[1:] != place[:-1])]
    starts = np.flatnonzero(new)
    bits = np.bitwise_or.reduceat(np.left_shift(1, document & 7).astype(np.uint8), starts)
    pairs, first = np.unique(pair[starts], return_index=True)
    ends = np.r_[first, len(starts)]

    def binary(values: np.ndarray) -> pa.Array:
        offsets = (ends * values.itemsize).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(pairs), [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())])

    count = np.add.reduceat(np.bitwise_count(bits).astype(np.int64), first)
    return {"pair": pairs, "documents": count, "places": binary(place[starts].astype(np.uint16)), "bits": binary(bits)}


def postings(pair: np.ndarray, document: np.ndarray) -> Iterator[tuple[int, dict]]:
    """(digit, bitmaps) of the links of a block, one row per link.

    Digit 0 marks the documents of each pair; digit k marks those in whose
    count less one the binary digit of value 2**(k-1) is set.
    """
    order = np.argsort((pair << 16) | document)
    pair, document = pair[order], document[order]
    first = np.flatnonzero(np.r_[True, (pair[1:] != pair[:-1]) | (document[1:] != document[:-1])])
    more = np.diff(np.r_[first, len(pair)]) - 1
    pair, document = pair[first], document[first]
    yield 0, bitmap(pair, document)
    for digit in range(1, int(more.max()).bit_length() + 1):
        held = (more >> (digit - 1) & 1).astype(bool)
        if held.any():
            yield digit, bitmap(pair[held], document[held])


def _split_rows(byte_path: str | None, piece_path: str | None) -> Callable:
    """Rows of documents and of postings, both numbered by block and the documents by their place in it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_a, bytes_a = byte_tokenizer(tokenizer_file(byte_path, BYTE_FILE))
        encode_b, bytes_b = piece_tokenizer(tokenizer_file(piece_path, PIECE_FILE))
        size_a, size_b = (np.array([len(t) for t in table], np.int64) for table in (bytes_a, bytes_b))
        block, at, links = TaskContext.get().partitionId() << 32, 0, []

        def closed() -> Iterator[pa.RecordBatch]:
            pair, document = (np.concatenate(parts) for parts in zip(*links, strict=True))
            if len(pair):
                for digit, found in postings(pair, document):
                    pair = found.pop("pair")
                    n = len(pair)
                    found |= {"block": np.full(n, block), "a": (pair >> 20).astype(np.int32), "b": (pair & 0xFFFFF).astype(np.int32)}
                    yield _rows(found | {"digit": np.full(n, digit, np.int32)})

        for part in slices(batches, "text", TEXT_BYTES):
            if links and (at + part.num_rows > BLOCK_DOCUMENTS or sum(len(p) for p, _ in links) >= BLOCK_LINKS):
                yield from closed()
                block, at, links = block + 1, 0, []
            tokens, whole = [], np.zeros(part.num_rows, bool)
            for i, text in enumerate(part.column("text").to_pylist()):
                if text:
                    raw, a, b = f" {text}".encode(), encode_a(f" {text}"), encode_b(text)
                    if b"".join(map(bytes_a.__getitem__, a)) == raw == b"".join(map(bytes_b.__getitem__, b)):
                        whole[i] = True
                        tokens.append((a, b))
            found = Aligned(tokens, size_a, size_b)
            counts = {}
            for name, values in (("n_a", found.n_a), ("n_b", found.n_b), ("n_groups", found.groups)):
                counts[name] = np.zeros(part.num_rows, np.int64)
                counts[name][whole] = values
            digests = np.full(part.num_rows, "", object)
            digests[whole] = found.digests()
            number = np.arange(at, at + part.num_rows)
            links.append((found.a[found.last_a] << 20 | found.b[found.last_b], np.repeat(number[whole], found.groups)))
            yield _rows({"block": np.full(part.num_rows, block), "at": number.astype(np.int32), "doc_id": part.column("doc_id"), "groups_sha256": digests} | counts)
            at += part.num_rows
        if links:
            yield from closed()

    return run


_INDEX = f"block long, at int, {_DOCUMENT}, {_POSTING}"
_TYPES = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}


def _rows(columns: dict) -> pa.RecordBatch:
    """A record batch of the index, with nulls in the columns that are not given."""
    n = len(columns["block"])
    fields = [field.split() for field in _INDEX.split(", ")]
    arrays = [columns[c] if isinstance(columns.get(c), pa.Array) else pa.array(columns.get(c, [None] * n), _TYPES[kind]) for c, kind in fields]
    return pa.RecordBatch.from_arrays(arrays, [c for c, _ in fields])


def index(documents: DataFrame, byte_path: str | None = None, piece_path: str | None = None) -> DataFrame:
    """Both tokenizers' view of all texts, on shared storage: rows of documents and rows of postings (``a`` is not null).

    Without paths the files of the folder named by TOKENIZER_DIR are used.
    """
    docs = documents.select(F.col("doc_id").cast("long"), "text")
    return stored(docs.mapInArrow(_split_rows(byte_path, piece_path), _INDEX), "token-links")


def pair_counts(indexed: DataFrame) -> DataFrame:
    """For each linked pair of ids ``a``, ``b``: the ``documents`` that hold it and its ``links`` in them."""
    weight = F.expr("shiftleft(1L, greatest(digit - 1, 0))")
    return indexed.where("a is not null").groupBy("a", "b").agg(
        F.sum(F.when(F.col("digit") == 0, F.col("documents"))).alias("documents"), F.sum(F.col("documents") * weight).alias("links")
    )


def _score_rows(table: pa.Table) -> pa.Table:
    """The documents of one block with the sums over their links."""
    docs, rows = table.filter(pc.field("a").is_null()).sort_by("at"), table.filter(pc.field("a").is_valid())
    sums = np.zeros((2, docs.num_rows), np.int64)
    links, best, digit = (rows.column(c).to_numpy().astype(np.int64) for c in ("links", "best", "digit"))
    weight = np.left_shift(1, np.maximum(digit - 1, 0))
    bits = rows.column("bits").to_pylist()
    row = np.repeat(np.arange(len(bits)), [len(b) for b in bits])
    places = np.frombuffer(b"".join(rows.column("places").to_pylist()), np.uint16).astype(np.int64)
    entry, bit = np.nonzero(np.unpackbits(np.frombuffer(b"".join(bits), np.uint8)[:, None], axis=1, bitorder="little"))
    document, row = places[entry] * 8 + bit, row[entry]
    np.add.at(sums[0], document, (weight * best)[row])
    np.add.at(sums[1], document, (weight * links)[row])
    out = {c: docs.column(c) for c in ("doc_id", "n_a", "n_b", "n_groups")}
    return pa.table(out | {"n_links": docs.column("n_groups"), "n_best": sums[0], "count_sum": sums[1], "groups_sha256": docs.column("groups_sha256")})


def align(documents: DataFrame, byte_path: str | None = None, piece_path: str | None = None) -> DataFrame:
    """Token counts and link scores of every document.

    Returns ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``,
    ``n_links``, ``n_best`` (links whose pair is linked as often as any pair
    with the same id of B), ``count_sum`` (how often the pair is linked in all
    texts, summed over the document's links) and ``groups_sha256``. Texts that
    are null or empty, or that a tokenizer does not give back byte for byte,
    have zeros and an empty digest. Repeated rows are documents of their own.
    """
    indexed = index(documents, byte_path, piece_path)
    pairs = stored(pair_counts(indexed), "token-pairs")
    top = pairs.groupBy("b").agg(F.max("links").alias("top"))
    pairs = pairs.join(top, "b").select("a", "b", "links", (F.col("links") == F.col("top")).alias("best"))
    scored = indexed.where("a is not null").join(pairs, ["a", "b"]).select("block", "a", "digit", "places", "bits", "links", "best")
    rows = indexed.where("a is null").select("block", "at", *[c.split()[0] for c in _DOCUMENT.split(", ")])
    rows = rows.unionByName(scored, allowMissingColumns=True)
    kinds = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return rows.groupBy("block").applyInArrow(_score_rows, kinds)
