"""Writes that were cut short are made again, and readers never see them."""

from __future__ import annotations

import os

from marquee.jobs import stream_movie_stats_job
from marquee.plans.model import fit_or_load, model_stats
from marquee.sources import Tables
from marquee.sources.versioned import VersionedTable
from marquee.streaming.common import WriteBatch, read_batches


def cut_short(folder: str) -> None:
    """Leave ``folder`` as a stopped write would: without the marker that Spark adds last."""
    os.remove(os.path.join(folder, "_SUCCESS"))


def test_replayed_batch_replaces_a_half_written_one(spark, scratch):
    batch = spark.range(100).repartition(2)
    sink = WriteBatch(f"{scratch}/out")
    sink(batch.limit(50), 0)
    cut_short(f"{scratch}/out/batch-0/{os.listdir(f'{scratch}/out/batch-0')[0]}")
    sink(batch, 0)
    sink(batch, 0)
    assert read_batches(spark, f"{scratch}/out", batch.schema).count() == 100


def test_half_written_version_is_ignored(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t")
    table.commit(spark.range(5))
    table.commit(spark.range(2))
    cut_short(max(f.path for f in os.scandir(f"{scratch}/t")))
    assert table.current().count() == 5
    assert table.commit(spark.range(7)).count() == 7
    assert table.current().count() == 7


def test_stream_reads_a_folder_table_by_uri(spark, small_dir, scratch):
    table = Tables(spark, small_dir).raw_ratings()
    table.repartition(3).write.parquet(f"{scratch}/ratings.parquet")
    expected = stream_movie_stats_job(spark, small_dir).count()
    assert expected > 0
    assert stream_movie_stats_job(spark, f"file://{scratch}").count() == expected


def test_model_is_fitted_again_after_a_stopped_fit(spark, small_dir, scratch):
    tables = Tables(spark, small_dir)
    first = fit_or_load(tables.ratings(), f"{scratch}/model")
    cut_short(f"{first.path}/sims")
    again = fit_or_load(tables.ratings(), f"{scratch}/model")
    assert again.path != first.path
    assert again.sims.count() == first.sims.count()


def test_model_without_cells_has_no_ratios(spark, small_dir, scratch):
    tables = Tables(spark, small_dir)
    row = model_stats(fit_or_load(tables.ratings().limit(0), f"{scratch}/none"), tables.movies()).first()
    assert (row.n_users, row.n_movies, row.sparsity, row.coverage) == (0, 0, None, None)
