"""Reading the corpus tables and keeping intermediate tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.workspace import job_folder, write_parquet


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of a data folder, by any path or URI that Spark can read."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def kept(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    Later steps then start from files that every executor can read, so losing an
    executor never repeats the work before this point.
    """
    path = job_folder(df.sparkSession, job)
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
