"""Mixing sources of very different size to target weights.

Sizes are words per source. Each source's target is its weight's share of
the whole mix, but at most ``max_repeats`` times its size; what that cuts
off goes to the other sources by weight. A document of a source with
repetition rate ``r = target / size`` is taken floor(r) times, and once
more with probability r - floor(r), decided by a hash of its id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seismolake.llm.tables import WORD


def word_count(text: Column) -> Column:
    """Words of a text; none if it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, max_repeats: float) -> DataFrame:
    """source_size and target of each source in ``sizes`` (source, source_size).

    Sources take the weights in turn, by code point, null last. The level
    ``words per unit of weight`` at which all targets add up to the mix is
    found by sorting sources by the level at which they reach their limit:
    those below the final level are at their limit.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    rows = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
    limit = F.col("source_size") * F.lit(float(max_repeats))
    rows = rows.withColumn("limit", limit).withColumn("fills_at", limit / F.col("weight"))
    everything = Window.partitionBy()
    by_level = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.select(
        "*",
        (F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))).alias("left"),
        F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing)).alias("open_weight"),
    )
    reached = F.col("left") / F.col("open_weight")
    level = F.max(F.when(reached <= F.col("fills_at"), reached))  # it only falls from the first such source on
    rows = rows.withColumn("level", level.over(everything))
    target = F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
    return rows.select("source", "source_size", target.alias("target"))


def copies(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, max_repeats: float = 2) -> DataFrame:
    """The documents with ``_size``, ``_source_size``, ``_target`` and ``_copies``, how often the mix takes each.

    Texts that are null count no words. Rows that share a doc_id get the
    same decision. ``share`` is the mix's size as a share of all words and
    must not exceed ``max_repeats``. An empty table gives no rows.
    """
    docs = documents.withColumn("_size", word_count(F.col("text")))
    sizes = docs.groupBy("source").agg(F.sum("_size").alias("source_size"))
    targets = source_targets(sizes, weights, share, max_repeats)
    targets = targets.select(F.col("source").alias("_of"), F.col("source_size").alias("_source_size"), F.col("target").alias("_target"))
    rows = docs.join(targets, F.col("source").eqNullSafe(F.col("_of"))).drop("_of")
    rate = F.when(F.col("_source_size") > 0, F.least(F.col("_target") / F.col("_source_size"), F.lit(float(max_repeats)))).otherwise(0.0)
    draw = F.pmod(F.xxhash64(F.lit("mix"), "doc_id"), F.lit(1 << 52)) / F.lit(float(1 << 52))
    once_more = (draw < rate - F.floor(rate)).cast("int")
    return rows.withColumn("_copies", (F.floor(rate) + once_more).cast("int"))


def mix(documents: DataFrame, **settings) -> DataFrame:
    """The mixed documents themselves: each row as many times as the mix takes it, all columns kept."""
    packed = documents.select("doc_id", "source", "text", F.struct("*").alias("document"))
    rows = copies(packed, **settings).where("_copies > 0")
    return rows.select("document", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("document.*")
