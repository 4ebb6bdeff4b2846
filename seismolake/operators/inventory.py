"""Union schema of a JSON archive: every field path and the JSON types it takes.

Documents are parsed once to VARIANT; the walk then proceeds one nesting
level per step, each step exploding the objects and arrays of the level
before it. Steps stop when a level has no nested values left, so the
number of Spark jobs follows the documents' depth, not their count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def json_type(v: Column) -> Column:
    """JSON type name of a VARIANT value: object, array, string, number, boolean or null."""
    t = F.schema_of_variant(v)
    return (
        F.when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .when(t == "STRING", F.lit("string"))
        .when(t == "BOOLEAN", F.lit("boolean"))
        .when(t == "VOID", F.lit("null"))
        .otherwise(F.lit("number"))
    )


def _children(level: DataFrame) -> DataFrame:
    """Values one level down: object fields as path.key, array elements as path[]."""
    def under(key: Column) -> Column:
        return F.when(F.col("path") == "", key).otherwise(F.concat("path", F.lit("."), key))

    fields = F.transform(
        F.map_entries(F.try_variant_get("v", "$", "map<string,variant>")),
        lambda e: F.struct(under(e["key"]).alias("path"), e["value"].alias("v")),
    )
    elements = F.transform(
        F.try_variant_get("v", "$", "array<variant>"),
        lambda v: F.struct(F.concat("path", F.lit("[]")).alias("path"), v.alias("v")),
    )
    return level.select("doc", F.explode(F.coalesce(fields, elements)).alias("child")).select("doc", "child.path", "child.v")


def field_inventory(objects: DataFrame) -> DataFrame:
    """(path, json_type, rows): documents in which the path holds that type at least once.

    Bodies that do not parse as a JSON object are counted in one row with
    path '' and type 'invalid'.
    """
    docs = objects.select(
        F.col("file_path").alias("doc"), F.from_json("body", "variant", {"allowNonNumericNumbers": "true"}).alias("v")
    )
    is_object = F.coalesce(F.schema_of_variant("v").startswith("OBJECT"), F.lit(False))
    docs = docs.withColumn("_obj", is_object)
    invalid = docs.where(~F.col("_obj")).agg(F.count("*").alias("rows")).where(F.col("rows") > 0).select(
        F.lit("").alias("path"), F.lit("invalid").alias("json_type"), "rows"
    )
    level = docs.where(F.col("_obj")).select("doc", F.lit("").alias("path"), "v")
    found = []
    while not (level := _children(level).checkpoint(eager=True)).isEmpty():
        found.append(level.select("doc", "path", json_type(F.col("v")).alias("json_type")).distinct())
    if not found:
        return invalid
    seen = found[0]
    for more in found[1:]:
        seen = seen.unionByName(more)
    typed = seen.groupBy("path", "json_type").agg(F.count_distinct("doc").alias("rows"))
    return typed.unionByName(invalid)

