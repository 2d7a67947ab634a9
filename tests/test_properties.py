"""Laws of the model that hold on any data."""

from __future__ import annotations

from pyspark.sql import functions as F

from marquee.plans import model, recommend
from marquee.sources import Tables


def test_scores_lie_between_the_users_cells(spark, small_dir):
    fitted = model.fit_in_memory(Tables(spark, small_dir).ratings())
    bounds = fitted.cells.groupBy("user_id").agg(F.min("rating").alias("lo"), F.max("rating").alias("hi"))
    scores = recommend.predict_scores(fitted).join(bounds, "user_id")
    outside = scores.where((F.col("predicted_score") < F.col("lo") - 1e-9) | (F.col("predicted_score") > F.col("hi") + 1e-9))
    assert outside.count() == 0


def test_no_seed_or_seen_item_is_recommended(spark, small_dir):
    fitted = model.fit_in_memory(Tables(spark, small_dir).ratings())
    neighbours = recommend.similar_movies(fitted)
    assert neighbours.where(F.col("movie_id") == F.col("other_id")).count() == 0
    recs = recommend.top_unseen(fitted)
    assert recs.join(fitted.cells, ["user_id", "movie_id"]).count() == 0


def test_partitioning_does_not_change_results(spark, small_dir):
    t = Tables(spark, small_dir)
    results = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for parts in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            fitted = model.fit_in_memory(t.ratings().repartition(int(parts)))
            recs = recommend.top_unseen(fitted).collect()
            sims = recommend.similar_movies(fitted).collect()
            results.append(
                (
                    sorted((r.user_id, r.rank, r.movie_id, round(r.predicted_score, 9)) for r in recs),
                    sorted((r.movie_id, r.rank, r.other_id, round(r.similarity, 9)) for r in sims),
                )
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_dense_and_sparse_neighbours_agree(spark, small_dir):
    fitted = model.fit_in_memory(Tables(spark, small_dir).ratings())
    for n in (3, 10, 500):
        dense = recommend.similar_movies(fitted, n)
        sparse = recommend.join_similar_movies(fitted, n)

        def rows(df):
            return sorted((r.movie_id, r.rank, r.other_id, round(r.similarity, 12)) for r in df.collect())

        assert rows(dense) == rows(sparse)


def test_ties_at_the_item_cap_and_for_the_mode(spark):
    from marquee.plans import analytics
    from marquee.sources import RAW_RATINGS_SCHEMA, clean_ratings

    # Made-up ratings: movies 30, 10 and 20 have three ratings each, movie 40 has two.
    rows = [(u, m, 4.0 if m != 40 else 2.0, 1) for m in (30, 10, 20) for u in range(3)] + [(u, 40, 2.0, 1) for u in range(2)]
    ratings = clean_ratings(spark.createDataFrame(rows, RAW_RATINGS_SCHEMA))
    items = model.select_model_items(ratings, min_ratings=2, max_items=2).orderBy("item_rank").collect()
    assert [(r.movie_id, r.item_rank) for r in items] == [(10, 1), (20, 2)]
    # Equal counts of two values: the lower value is the mode.
    tied = clean_ratings(spark.createDataFrame([(1, 1, 4.0, 1), (2, 1, 4.0, 1), (3, 1, 2.0, 1), (4, 1, 2.0, 1)], RAW_RATINGS_SCHEMA))
    assert analytics.rating_summary(tied).first().mode_rating == 2.0
