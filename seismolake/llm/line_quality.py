"""Quality rules: lines that many documents of a host share, repetition, length.

Menus, notices and mass copies repeat the same lines across a host's
documents. Lines are normalised (lower case, single spaces) and hashed, the
documents that hold each are counted per host, and lines above the limit are
removed. A document that loses too much is rejected, as is one that is too
short or repeats itself.

Everything is built from column functions. Counting shuffles one row per
distinct line of a document and combines before the shuffle, so a line that
a third of the corpus shares costs no more than others.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seismolake.llm.tables import SPACES, WORD, stored

SYMBOLS = "[#*$%&|<>]"


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """then(value), with value computed once."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _sorted_positions(windows: Column) -> Column:
    """Positions of the array's values that occur more than once, found by sorting values with their positions."""

    def among_sorted(rows: Column) -> Column:
        def repeats(row: Column, k: Column) -> Column:
            before, after = F.get(rows, k - 1)["h"], F.get(rows, k + 1)["h"]
            return F.coalesce(before == row["h"], F.lit(False)) | F.coalesce(after == row["h"], F.lit(False))

        return F.transform(F.filter(rows, repeats), lambda row: row["i"])

    rows = F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    return F.sort_array(_let(F.sort_array(rows), among_sorted))


def _repeated_positions(windows: Column) -> Column:
    """Positions, ascending, of the array's values that occur more than once.

    A few repeated values are looked for directly; with many, sorting is faster.
    """

    def of_values(values: Column) -> Column:
        hits = F.filter(F.transform(windows, lambda h, i: F.when(F.array_contains(values, h), i)), lambda i: i.isNotNull())
        return F.when(F.size(values) <= 32, hits).otherwise(_sorted_positions(windows))

    def of_sorted(ordered: Column) -> Column:
        return _let(F.array_distinct(F.filter(ordered, lambda h, k: h == F.get(ordered, k + 1))), of_values)

    return _let(F.sort_array(windows), of_sorted)


def repeated_words(words: Column, width: int = 3) -> Column:
    """Words of an array that lie in a window of ``width`` words found twice or more in it."""
    none = F.lit(0).cast("long")

    def covered(positions: Column) -> Column:
        step = F.transform(positions, lambda p, k: F.least(F.coalesce(F.get(positions, k + 1) - p, F.lit(width)), F.lit(width)))
        return F.aggregate(step, none, lambda total, x: total + x)

    def of_windows(windows: Column) -> Column:
        unique = F.size(F.array_distinct(windows)) == F.size(windows)
        return F.when(unique, none).otherwise(_let(_repeated_positions(windows), covered))

    starts = F.sequence(F.lit(0), F.size(words) - width)
    windows = F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(width))))
    return F.when(F.size(words) < width, none).otherwise(_let(windows, of_windows))


def text_measures(text: Column) -> Column:
    """Word, symbol and repetition counts of a text as a struct of longs; all 0 if it is null."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(WORD)))
    bare = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))

    def measured(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
            "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))),
            "n_repeat_words": repeated_words(words),
        }
        return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))

    return _let(F.when(bare == "", F.expr("cast(array() as array<string>)")).otherwise(F.split(bare, SPACES)), measured)


def document_lines(documents: DataFrame) -> DataFrame:
    """One row per line with words: doc_key, host, line (a hash of its normal form), its position and its words."""
    key = F.xxhash64("doc_id", "source", "text").alias("doc_key")
    lines = documents.select(key, F.col("source").alias("host"), F.posexplode(F.split("text", "\n")).alias("at", "line"))
    normal = F.trim(F.regexp_replace(F.lower("line"), SPACES, " "))
    rows = lines.where(F.rlike("line", F.lit(WORD))).select("doc_key", "host", "at", normal.alias("line"))
    return rows.select("doc_key", "host", "at", F.xxhash64("line").alias("line"), F.size(F.split("line", " ")).alias("words"))


def shared_line_words(documents: DataFrame, max_documents: int) -> DataFrame:
    """doc_key and the words it has in lines that more than ``max_documents`` documents of its host hold."""
    lines = stored(document_lines(documents), "document-lines")
    held = lines.select("host", "line", "doc_key").distinct().groupBy("host", "line").count()
    common = held.where(F.col("count") > max_documents).select(F.col("host").alias("of"), F.col("line").alias("common"))
    found = lines.join(common, (F.col("line") == F.col("common")) & F.col("host").eqNullSafe(F.col("of")))
    once = found.select("doc_key", "at", "words").distinct()  # repeated rows of a document count once
    return once.groupBy("doc_key").agg(F.sum("words").alias("shared_words"))


def judge(
    documents: DataFrame,
    max_documents: int = 20,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_shared_percent: int = 50,
) -> DataFrame:
    """Measures and verdict of every document.

    Returns ``doc_id``, the counts of :func:`text_measures`, ``shared_words``
    (words in removed lines), ``base_failed`` (too short, or too many
    repeated words) and ``kept``: false if base_failed, if removing the lines
    takes more than ``max_shared_percent`` of the words, or if it leaves
    fewer than ``min_words``. A null text counts as empty, a null source is a
    host of its own. Rows equal in doc_id, source and text are one document.
    """
    key = F.xxhash64("doc_id", "source", "text").alias("doc_key")
    rows = documents.select("doc_id", key, text_measures(F.col("text")).alias("m")).select("doc_id", "doc_key", "m.*")
    shared = shared_line_words(documents, max_documents)
    rows = rows.join(shared, "doc_key", "left").withColumn("shared_words", F.coalesce("shared_words", F.lit(0)))
    n, lost = F.col("n_words"), F.col("shared_words")
    failed = (n < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * n)
    depleted = (n - lost < min_words) | (100 * lost > max_shared_percent * n)
    return rows.drop("doc_key").withColumns({"base_failed": failed, "kept": ~failed & ~depleted})
