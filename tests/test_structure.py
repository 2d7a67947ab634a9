"""Components, sketches, CSV round trips and plan shapes."""

from __future__ import annotations

import contextlib
import io
import os
import random

import pytest
from pyspark.sql import functions as F

from marquee.operators.components import component_sizes, connected_components
from marquee.plans import analytics, catalog, model, recommend
from marquee.sources import Tables
from marquee.sources.csv_files import read_movies_csv, read_ratings_csv, write_movies_csv, write_ratings_csv


def union_find(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in vertices}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    vertices = list(range(200))
    # A long chain plus random links: many rounds without pointer jumping.
    edges = [(i, i + 1) for i in range(0, 60)] + [(rng.randrange(200), rng.randrange(200)) for _ in range(80)]
    v = spark.createDataFrame([(x,) for x in vertices], "id long")
    e = spark.createDataFrame(edges, "src long, dst long")
    got = {r.id: (r.component, r.component_size) for r in component_sizes(connected_components(v, e)).collect()}
    want = union_find(vertices, edges)
    sizes = {}
    for c in want.values():
        sizes[c] = sizes.get(c, 0) + 1
    assert got == {x: (want[x], sizes[want[x]]) for x in vertices}


def test_csv_round_trip_is_lossless(spark, data_dir, scratch):
    t = Tables(spark, os.path.join(data_dir, "odd"))
    write_movies_csv(t.movies(), os.path.join(scratch, "movies"))
    write_ratings_csv(t.raw_ratings(), os.path.join(scratch, "ratings"))
    movies = read_movies_csv(spark, os.path.join(scratch, "movies"))
    ratings = read_ratings_csv(spark, os.path.join(scratch, "ratings"))
    assert movies.exceptAll(t.movies()).count() == 0 and t.movies().exceptAll(movies).count() == 0
    assert ratings.exceptAll(t.raw_ratings()).count() == 0 and t.raw_ratings().exceptAll(ratings).count() == 0


def test_genre_flags(spark, small_dir):
    movies = Tables(spark, small_dir).movies()
    flagged = catalog.catalog_with_genre_flags(movies)
    vocab = [r.genre for r in catalog.genre_vocabulary(movies).collect()]
    assert {catalog.genre_flag_column(g) for g in vocab} <= set(flagged.columns)
    row = flagged.where(F.col("genres").isNull()).select(*[f"`{catalog.genre_flag_column(g)}`" for g in vocab]).first()
    if row is not None:
        assert not any(row)


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_plans_have_no_cartesian_products_or_row_udfs(spark, small_dir):
    t = Tables(spark, small_dir)
    fitted = model.fit_in_memory(t.ratings())
    frames = {
        "movie_stats": analytics.movie_stats(t.ratings()),
        "genre_stats": analytics.genre_stats(t.movies(), t.ratings()),
        "sims": fitted.sims,
        "similar": recommend.similar_movies(fitted),
        "user_genre_affinity": analytics.user_genre_affinity(t.movies(), t.ratings()),
    }
    for name, df in frames.items():
        text = plan_text(df)
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, name
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name


def test_scans_are_pruned_and_filtered(spark, small_dir):
    ratings = Tables(spark, small_dir).ratings()
    text = plan_text(analytics.rating_distribution(ratings))
    assert "ReadSchema: struct<rating:double>" in text
    assert "PushedFilters: [IsNotNull(rating), In(rating" in text


def test_ratings_are_read_once_and_a_hot_movie_is_split(spark):
    # Half of all made-up ratings are of movie 1.
    spark.range(200_000).selectExpr("id AS user_id", "IF(id % 2 = 0, 1, id % 500) AS movie_id", "4.0D AS rating", "TIMESTAMP_SECONDS(id) AS rated_at").createOrReplaceTempView("hot_ratings")
    ratings = spark.table("hot_ratings").repartition(8)
    movies = spark.range(500).selectExpr("id AS movie_id", "CONCAT('m', id) AS title", "'Drama' AS genres")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128k",
    }
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        joined = analytics.ratings_with_movies(movies, ratings)
        assert len(joined.collect()) == 200_000
        text = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert "SortMergeJoin(skew=true)" in text
    final = text.split("== Initial Plan ==")[0]
    assert final.count("Range (0, 200000") == 1


def test_ratings_of_a_very_large_movie_are_dealt_into_slices(spark, monkeypatch):
    # Half of all made-up ratings are of movie 1, movie 0 is missing from the catalog, and 1 is in it twice.
    ratings = spark.range(40_000).selectExpr("id AS user_id", "IF(id % 2 = 0, 1, id % 500 - 1) AS movie_id", "4.0D AS rating", "TIMESTAMP_SECONDS(id) AS rated_at")
    movies = spark.range(1, 500).selectExpr("id AS movie_id", "CONCAT('m', id) AS title", "'Drama' AS genres")
    movies = movies.union(movies.where("movie_id = 1").withColumn("title", F.lit("again")))
    expected = ratings.join(movies, "movie_id").select("user_id", "movie_id", "rating", "rated_at", "title", "genres")
    monkeypatch.setattr(analytics, "MOVIE_SLICE", 500, raising=False)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        joined = analytics.ratings_with_movies(movies, ratings)
        assert sorted(joined.collect()) == sorted(expected.collect())
        largest = joined.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        assert largest < joined.count() / 3
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_scoring_shuffles_cells_once_by_user(spark, small_dir):
    from marquee.operators.block_scoring import block_top

    fitted = model.fit_in_memory(Tables(spark, small_dir).ratings())
    text = plan_text(block_top(fitted.cells.select("user_id", "movie_id", "rating"), fitted.sims, fitted.max_items, 10))
    scoring = text.split("MapInPandas")[1]
    assert "hashpartitioning(user_id" in scoring


def test_pair_join_is_keyed_by_user_and_blocks(spark, small_dir):
    from marquee.operators.pairs import pair_products

    fitted = model.fit_in_memory(Tables(spark, small_dir).ratings())
    text = plan_text(pair_products(fitted.cells))
    assert "hashpartitioning(user_id#" in text and "block_l" in text and "block_r" in text
    assert "CartesianProduct" not in text


def test_movie_stats_is_one_shuffle(spark, small_dir):
    text = plan_text(analytics.movie_stats(Tables(spark, small_dir).ratings()))
    head = text.split("\n\n(1)")[0]
    assert head.count("Exchange") == 1


def test_capped_model_deals_cells_once(spark, small_dir):
    from marquee.operators.pairs import pair_products, small_pair_products

    cells = model.fit_in_memory(Tables(spark, small_dir).ratings()).cells.localCheckpoint()
    rounded = lambda products: {(r.item_a, r.item_b): round(r.dot, 6) for r in products.collect()}
    assert rounded(small_pair_products(cells)) == rounded(pair_products(cells))


def test_genre_affinity_is_dealt_by_user_before_genres_are_listed(spark, small_dir):
    t = Tables(spark, small_dir)
    tree = plan_text(analytics.user_genre_affinity(t.movies(), t.ratings())).split("\n\n(1)")[0]
    assert "Exchange" not in tree.split("Generate")[0]


def test_pivot_does_not_aggregate_wide_rows(spark, small_dir):
    text = plan_text(model.user_movie_pivot(Tables(spark, small_dir).ratings(), n_movies=50))
    assert "pivotfirst" not in text.lower()
    assert text.split("\n\n(1)")[0].count("- Exchange") == 1


def test_users_are_counted_for_orphan_ratings_only(spark, small_dir):
    t = Tables(spark, small_dir)
    tree = plan_text(catalog.orphan_ratings(t.movies(), t.ratings())).split("\n\n(1)")[0]
    assert "LeftSemi" in tree and "Exchange" in tree.split("LeftSemi")[0]


def test_model_sizes_come_from_one_pass_over_the_cells(spark, small_dir):
    t = Tables(spark, small_dir)
    tree = plan_text(model.model_size_by_threshold(t.movies(), t.ratings())).split("\n\n(1)")[0]
    assert tree.count("Scan parquet") - tree.count("Subquery") <= 4
