"""Reading and writing the tables that the training-data operators share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seismolake.session import run_folder

#: A word: a maximal run of characters other than the space and tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = r"[\x20\x09-\x0D]+"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, or a longer one if the table has a column called so."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write a DataFrame to a new folder on the shared storage and read it back.

    Later steps then start from files that every executor can read again,
    instead of repeating the work when an executor is lost.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
