"""Streaming jobs that serve requests and ingest archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marquee.plans.model import ItemModel
from marquee.plans.recommend import recommend_for_requests
from marquee.sources import ARCHIVES_SCHEMA, USER_REQUESTS_SCHEMA
from marquee.sources import archives as archive_source
from marquee.streaming.common import FileSource, WriteBatch


def start_request_recommendations(
    spark: SparkSession,
    source: FileSource,
    model: ItemModel,
    movies: DataFrame,
    answers_path: str,
    checkpoint: str,
    n: int = 10,
) -> list[StreamingQuery]:
    """Answer arriving user requests against a fitted model; each batch's answers are written once.

    A replayed batch overwrites its own output, so every request is answered exactly once.
    """
    requests = source.read(spark, USER_REQUESTS_SCHEMA)
    sink = WriteBatch(answers_path)

    def answer(batch: DataFrame, batch_id: int) -> None:
        sink(recommend_for_requests(model, movies, batch, n), batch_id)

    q = (
        requests.writeStream.foreachBatch(answer)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return [q]


def start_archive_ingest(
    spark: SparkSession,
    archives: DataFrame,
    ratings_path: str,
    quarantine_path: str,
    checkpoint: str,
) -> list[StreamingQuery]:
    """Parse arriving archives; append valid rating records and quarantine the rest, once per batch.

    ``archives`` is a streaming DataFrame with ``path, modified_at, content``:
    a Parquet file stream of archive rows, or ``spark.readStream.format("binaryFile")``
    over a landing folder (renaming ``modificationTime`` to ``modified_at``).
    """
    ratings_sink = WriteBatch(ratings_path)
    quarantine_sink = WriteBatch(quarantine_path)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        records = archive_source.archive_records(batch).persist()
        try:
            ratings_sink(archive_source.archive_ratings(records), batch_id)
            quarantine_sink(archive_source.archive_quarantine(records), batch_id)
        finally:
            records.unpersist()

    q = (
        archives.writeStream.foreachBatch(ingest)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return [q]


def archive_stream(spark: SparkSession, source: FileSource) -> DataFrame:
    """Archive rows (``path, modified_at, length, content``) arriving as Parquet files."""
    return source.read(spark, ARCHIVES_SCHEMA)
