"""Places of rows in one global order, found without a task that sees them all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def numbered(rows: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """``rows`` with their place, from 0, in the given order, as the column ``name``.

    Rows are dealt into ranges of the order, sorted within each, and the rows
    of all earlier ranges are added to a row's place in its own. The dealt
    rows are checkpointed, so places stay the same whenever the result is
    read. Rows that tie in ``order`` share a range: end it with a unique column.
    """
    dealt = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    dealt = dealt.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("at")).checkpoint(eager=True)
    dealt = dealt.select("row", F.shiftright("at", 33).alias("range"), F.expr("at & 8589934591").alias("at"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)  # one row per range
    starts = dealt.groupBy("range").count().select("range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    return dealt.join(F.broadcast(starts), "range").select("row.*", (F.col("start") + F.col("at")).alias(name))
