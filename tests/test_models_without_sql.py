"""Jobs whose result has no SQL form: checked by brute force or held-out accuracy."""

from __future__ import annotations

import os
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from marquee.plans import  model, recommend
from marquee.sources import Tables
from marquee.workspace import written_table


def test_pivot_matches_cells(spark, small_dir):
    ratings = Tables(spark, small_dir).ratings()
    wide = model.user_movie_pivot(ratings, n_movies=5)
    ids = [int(c[1:]) for c in wide.columns if c != "user_id"]
    assert len(ids) == 5 and ids == sorted(ids)
    means = {
        (r.user_id, r.movie_id): r.m
        for r in ratings.where(F.col("movie_id").isin(ids)).groupBy("user_id", "movie_id").agg(F.avg("rating").alias("m")).collect()
    }
    users = {u for u, _ in means}
    rows = wide.collect()
    assert {r.user_id for r in rows} == users
    for r in rows:
        for i in ids:
            assert abs(r[f"m{i}"] - means.get((r.user_id, i), 0.0)) < 1e-12


def test_a_written_table_leaves_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffle_files = lambda: {name for name in disk.getAllBlocks().mkString(" ").split() if name.startswith("shuffle_")}
    before = shuffle_files()
    written_table(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "counts")
    ends = time.time() + 10  # executors remove them shortly after the write
    while shuffle_files() - before and time.time() < ends:
        time.sleep(0.1)
    assert shuffle_files() <= before
