"""The item-item cosine model: item selection, rating cells, similarities.

Data model (sparse, long tables; nothing is ever a dense matrix):

* ``items(movie_id, rating_count, item_rank)`` - the chosen movies.
* ``cells(user_id, movie_id, rating)`` - one cell per user and item rated, the
  mean of that user's valid ratings of the item.
* ``sims(movie_id, other_id, similarity)`` - every ordered pair of items with a
  positive cosine, both directions, plus the diagonal at 1.  An absent pair has
  similarity 0.

``sim(i, j) = sum_u r(u,i) r(u,j) / (norm(i) norm(j))`` with
``norm(i) = sqrt(sum_u r(u,i)^2)`` over all raters of the item: no centring,
shrinkage or minimum overlap.

The number of items is capped (1000 by default), which bounds ``sims`` at
``cap^2`` rows.  Jobs broadcast ``sims`` only behind that bound and fall back
to shuffle joins beyond it, or when the model is uncapped.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.pairs import DEFAULT_BLOCK_SIZE, pair_products, seed_products, small_pair_products
from marquee.operators.ranking import top_n
from marquee.plans.sql_common import MODEL_ITEMS_CTE, VALID_RATINGS_CTE
from marquee.workspace import complete_tables, write_parquet

DEFAULT_MIN_RATINGS = 20
DEFAULT_MAX_ITEMS = 1000

# Largest item set whose similarity table (at most items^2 rows of 24 bytes)
# is broadcast to every executor: 2,000 items make at most 4 million rows.
BROADCAST_MAX_ITEMS = 2000


def select_model_items(
    ratings: DataFrame, min_ratings: int = DEFAULT_MIN_RATINGS, max_items: int | None = DEFAULT_MAX_ITEMS
) -> DataFrame:
    """Movies with at least ``min_ratings`` valid rows, capped at the ``max_items`` most rated.

    Ties on the count go to the lower id.  The catalog is not consulted.  With
    no cap, ``item_rank`` is null (ranking an unbounded set would need one task).
    """
    counts = (
        ratings.groupBy("movie_id")
        .agg(F.count(F.lit(1)).alias("rating_count"))
        .where(F.col("rating_count") >= min_ratings)
    )
    if max_items is None:
        return counts.withColumn("item_rank", F.lit(None).cast("int"))
    return top_n(counts, [F.desc("rating_count"), F.asc("movie_id")], max_items, rank_col="item_rank")


# Largest item cap whose id list (8 bytes per id) is broadcast for semi joins.
BROADCAST_MAX_ITEM_IDS = 1_000_000


def items_for_join(items: DataFrame, max_items: int | None) -> DataFrame:
    """The item ids, broadcast when the cap bounds their number; otherwise a shuffle join."""
    ids = items.select("movie_id")
    if max_items is not None and max_items <= BROADCAST_MAX_ITEM_IDS:
        return F.broadcast(ids)
    return ids


def model_ratings(ratings: DataFrame, items: DataFrame, max_items: int | None = DEFAULT_MAX_ITEMS) -> DataFrame:
    """Valid ratings of model items, columns unchanged (a semi join)."""
    return ratings.join(items_for_join(items, max_items), "movie_id", "left_semi").select(*ratings.columns)


def rating_cells(ratings: DataFrame, items: DataFrame, max_items: int | None = DEFAULT_MAX_ITEMS) -> DataFrame:
    """One cell per (user, item) with the mean of the user's valid ratings of it, dealt by user.

    Repeats are rare, so gathering them before the shuffle would only fill the tasks' memory.
    """
    return (
        model_ratings(ratings, items, max_items)
        .select("user_id", "movie_id", "rating")
        .repartition("user_id")
        .groupBy("user_id", "movie_id")
        .agg(F.avg("rating").alias("rating"))
    )


def item_norms(cells: DataFrame) -> DataFrame:
    return cells.groupBy("movie_id").agg(F.sqrt(F.sum(F.col("rating") * F.col("rating"))).alias("norm"))


def cosine_similarities(
    cells: DataFrame,
    items: DataFrame,
    max_items: int | None = DEFAULT_MAX_ITEMS,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """All positive cosines between items, both directions, plus the diagonal at 1."""
    norms = item_norms(cells)
    if max_items is not None and max_items <= BROADCAST_MAX_ITEMS:
        norms = F.broadcast(norms)
    one_block = max_items is not None and max_items <= block_size
    dots = small_pair_products(cells) if one_block else pair_products(cells, block_size)
    na = norms.select(F.col("movie_id").alias("item_a"), F.col("norm").alias("norm_a"))
    nb = norms.select(F.col("movie_id").alias("item_b"), F.col("norm").alias("norm_b"))
    half = (
        dots.join(na, "item_a")
        .join(nb, "item_b")
        .select("item_a", "item_b", F.try_divide(F.col("dot"), F.col("norm_a") * F.col("norm_b")).alias("similarity"))
        .where(F.col("similarity") > 0)
    )
    forward = half.select(F.col("item_a").alias("movie_id"), F.col("item_b").alias("other_id"), "similarity")
    backward = half.select(F.col("item_b").alias("movie_id"), F.col("item_a").alias("other_id"), "similarity")
    diagonal = items.select("movie_id", F.col("movie_id").alias("other_id"), F.lit(1.0).alias("similarity"))
    return forward.unionByName(backward).unionByName(diagonal)


@dataclass(frozen=True)
class ItemModel:
    """A fitted model: its item, cell and similarity tables, and the item cap it was fitted with."""

    items: DataFrame
    cells: DataFrame
    sims: DataFrame
    max_items: int | None
    path: str | None = None

    @property
    def sims_broadcastable(self) -> bool:
        """Whether ``sims`` has a proven small size (``max_items^2`` rows)."""
        return self.max_items is not None and self.max_items <= BROADCAST_MAX_ITEMS

    def n_items(self) -> int:
        """At most so many items: the cap, or else their number."""
        return self.items.count() if self.max_items is None else self.max_items

    def sims_for_join(self) -> DataFrame:
        return F.broadcast(self.sims) if self.sims_broadcastable else self.sims


def fit_in_memory(
    ratings: DataFrame,
    min_ratings: int = DEFAULT_MIN_RATINGS,
    max_items: int | None = DEFAULT_MAX_ITEMS,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> ItemModel:
    """The model as lazy DataFrames (nothing written); prefer :func:`fit` for reuse."""
    items = select_model_items(ratings, min_ratings, max_items)
    cells = rating_cells(ratings, items, max_items)
    sims = cosine_similarities(cells, items, max_items, block_size)
    return ItemModel(items, cells, sims, max_items)


def fit_cells(
    ratings: DataFrame, path: str, min_ratings: int = DEFAULT_MIN_RATINGS, max_items: int | None = DEFAULT_MAX_ITEMS
) -> tuple[DataFrame, DataFrame]:
    """Write the model's ``items`` and ``cells`` under ``path``, without comparing items."""
    spark = ratings.sparkSession
    write_parquet(select_model_items(ratings, min_ratings, max_items), f"{path}/items")
    items = spark.read.parquet(f"{path}/items")
    write_parquet(rating_cells(ratings, items, max_items), f"{path}/cells")
    return items, spark.read.parquet(f"{path}/cells")


def fit(
    ratings: DataFrame,
    path: str,
    min_ratings: int = DEFAULT_MIN_RATINGS,
    max_items: int | None = DEFAULT_MAX_ITEMS,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> ItemModel:
    """Fit the model and write ``items``, ``cells`` and ``sims`` under ``path`` (which must not exist).

    Each table is written and read back before the next is computed from it, so
    the lineage is cut at every step and a lost executor only recomputes the
    current step.  ``cells`` is written clustered by user, the layout scoring reads.
    """
    from marquee.operators.block_scoring import forget_similarity

    forget_similarity(path)
    items, cells = fit_cells(ratings, path, min_ratings, max_items)
    sims = cosine_similarities(cells, items, max_items, block_size)
    write_parquet(sims, f"{path}/sims")
    return load(ratings.sparkSession, path, max_items)


def load(spark: SparkSession, path: str, max_items: int | None) -> ItemModel:
    """A model written by :func:`fit`."""
    return ItemModel(
        spark.read.parquet(f"{path}/items"),
        spark.read.parquet(f"{path}/cells"),
        spark.read.parquet(f"{path}/sims"),
        max_items,
        path,
    )


def fit_or_load(
    ratings: DataFrame,
    path: str,
    min_ratings: int = DEFAULT_MIN_RATINGS,
    max_items: int | None = DEFAULT_MAX_ITEMS,
) -> ItemModel:
    """Reuse a complete model below ``path``, else fit one there.

    Each fit has a folder of its own, so one that was cut short never stands in the way.
    """
    spark = ratings.sparkSession
    for sims in complete_tables(spark, f"{path}/*/sims"):
        return load(spark, sims.removesuffix("/sims"), max_items)
    return fit(ratings, f"{path}/{uuid.uuid4().hex}", min_ratings, max_items)


def cells_or_load(
    ratings: DataFrame, path: str, min_ratings: int = DEFAULT_MIN_RATINGS, max_items: int | None = DEFAULT_MAX_ITEMS
) -> tuple[DataFrame, DataFrame]:
    """Items and cells of a model below ``path``, whether or not its similarities are there; else write them."""
    spark = ratings.sparkSession
    for cells in complete_tables(spark, f"{path}/*/cells"):
        return spark.read.parquet(f"{cells.removesuffix('/cells')}/items"), spark.read.parquet(cells)
    return fit_cells(ratings, f"{path}/{uuid.uuid4().hex}", min_ratings, max_items)


def seed_similarities(cells: DataFrame, seeds: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Positive cosines between each of ``seeds.movie_id`` and all other items: ``movie_id, other_id, similarity``."""
    norms = item_norms(cells)
    both = seed_products(cells, seeds, block_size).join(norms, "movie_id").join(norms.toDF("other_id", "other_norm"), "other_id")
    return both.select("movie_id", "other_id", (F.col("dot") / (F.col("norm") * F.col("other_norm"))).alias("similarity"))


# --- diagnostics ------------------------------------------------------------------


def model_stats(model: ItemModel, movies: DataFrame) -> DataFrame:
    """Users with a cell, items, sparsity of the user-item matrix and catalog coverage (percent)."""
    cell_counts = model.cells.agg(F.count_distinct("user_id").alias("n_users"), F.count(F.lit(1)).alias("n_cells"))
    n_movies = model.items.agg(F.count(F.lit(1))).scalar()
    catalog_rows = movies.agg(F.count(F.lit(1))).scalar()
    return cell_counts.select(
        "n_users",
        n_movies.alias("n_movies"),
        (F.lit(1.0) - F.try_divide(F.col("n_cells"), F.col("n_users") * n_movies)).alias("sparsity"),
        F.when(F.col("n_cells") > 0, F.try_divide(F.lit(100.0) * n_movies, catalog_rows)).alias("coverage"),
    )


def model_size_by_threshold(
    movies: DataFrame, ratings: DataFrame, thresholds: tuple[int, ...] = (5, 10, 20, 35, 50)
) -> DataFrame:
    """Size, sparsity and coverage of the uncapped model for each minimum-ratings threshold.

    A user has a cell at threshold ``t`` exactly when the most rated movie the
    user rated has at least ``t`` ratings, so one pass over the cells, dealt by
    user, serves every threshold.
    """
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("c"))
    pairs = ratings.select("user_id", "movie_id").repartition("user_id", "movie_id").distinct().join(counts, "movie_id")
    reach = lambda t: F.count_if(F.col("c") >= t)
    per_user = pairs.select("user_id", "c").repartition("user_id").groupBy("user_id").agg(
        F.max("c").alias("c"), *[reach(t).alias(f"cells_{t}") for t in thresholds]
    )
    rows = lambda totals, *names: totals.select(
        F.inline(F.array(*[F.struct(F.lit(t).alias("min_ratings"), *[F.coalesce(f"{name}_{t}", F.lit(0)).alias(name) for name in names]) for t in thresholds]))
    )
    sizes = per_user.agg(*[reach(t).alias(f"n_users_{t}") for t in thresholds], *[F.sum(f"cells_{t}").alias(f"n_cells_{t}") for t in thresholds])
    n_movies = counts.agg(*[reach(t).alias(f"n_movies_{t}") for t in thresholds])
    catalog_rows = movies.agg(F.count(F.lit(1))).scalar()
    out = rows(n_movies, "n_movies").join(rows(sizes, "n_users", "n_cells"), "min_ratings")
    return out.select(
        F.col("min_ratings").cast("int"),
        F.col("n_movies").cast("bigint"),
        F.col("n_users").cast("bigint"),
        F.col("n_cells").cast("bigint"),
        (F.lit(1.0) - F.try_divide(F.col("n_cells"), F.col("n_users") * F.col("n_movies"))).alias("sparsity"),
        F.try_divide(F.lit(100.0) * F.col("n_movies"), catalog_rows).alias("coverage"),
    )


def user_movie_pivot(ratings: DataFrame, n_movies: int = 1000) -> DataFrame:
    """Wide export: one row per user, one zero-filled column per most-rated movie.

    Columns are named ``m<movie_id>`` in id order.  The movie ids are collected
    (at most ``n_movies`` of them) to name the columns; pass a small cap.  A user's
    ratings are gathered in a short list, and only then spread over the columns.
    """
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("c"))
    ids = sorted(r.movie_id for r in top_n(counts, [F.desc("c"), F.asc("movie_id")], n_movies).collect())
    places = F.broadcast(ratings.sparkSession.createDataFrame(list(enumerate(ids)), "place int, movie_id bigint"))
    rated = ratings.join(places, "movie_id").select("user_id", "place", "rating").repartition("user_id")
    cells = rated.groupBy("user_id", "place").agg(F.avg("rating").alias("rating"))
    lists = cells.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("place", "rating"))).alias("rated"))
    # Each rating follows the zeros of the places since the one before it.
    zeros = lambda n: F.array_repeat(F.lit(0.0), n.cast("int"))
    before = lambda at: F.when(at > 0, F.get("rated", at - 1)["place"]).otherwise(-1)
    filled = F.flatten(F.transform("rated", lambda cell, at: F.array_append(zeros(cell["place"] - before(at) - 1), cell["rating"])))
    row = F.concat(filled, zeros(F.lit(len(ids) - 1) - F.element_at("rated", -1)["place"]))
    return lists.select("user_id", row.alias("row")).select("user_id", *[F.get("row", F.lit(at)).alias(f"m{i}") for at, i in enumerate(ids)])


# --- SQL forms of the results ------------------------------------------------------------

SELECT_MODEL_ITEMS_SQL = f"""
WITH {VALID_RATINGS_CTE}
SELECT movie_id, count(*) AS rating_count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, movie_id) AS INTEGER) AS item_rank
FROM valid GROUP BY movie_id HAVING count(*) >= 20
ORDER BY item_rank LIMIT 1000
"""

MODEL_RATINGS_SQL = f"""
WITH {VALID_RATINGS_CTE}, {MODEL_ITEMS_CTE}
SELECT user_id, movie_id, rating, rated_at FROM valid WHERE movie_id IN (SELECT movie_id FROM items)
"""

def model_cte(source: str = "valid", cap: int | None = 1000, min_ratings: int = 20) -> str:
    """SQL CTEs ``items``, ``cells``, ``norms``, ``dots`` and ``sims`` over the ratings relation ``source``."""
    limit = f"ORDER BY rating_count DESC, movie_id LIMIT {cap}" if cap is not None else ""
    return f"""
items AS (
    SELECT movie_id, count(*) AS rating_count FROM {source}
    GROUP BY movie_id HAVING count(*) >= {min_ratings} {limit}
),
cells AS (
    SELECT user_id, movie_id, avg(rating) AS rating FROM {source}
    WHERE movie_id IN (SELECT movie_id FROM items) GROUP BY user_id, movie_id
),
norms AS (SELECT movie_id, sqrt(sum(rating * rating)) AS norm FROM cells GROUP BY movie_id),
dots AS (
    SELECT a.movie_id AS movie_id, b.movie_id AS other_id, sum(a.rating * b.rating) AS dot
    FROM cells a JOIN cells b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY 1, 2
),
sims AS (
    SELECT d.movie_id, d.other_id, d.dot / (na.norm * nb.norm) AS similarity
    FROM dots d JOIN norms na ON na.movie_id = d.movie_id JOIN norms nb ON nb.movie_id = d.other_id
    WHERE d.dot > 0
    UNION ALL
    SELECT movie_id, movie_id, 1.0 FROM items
)"""


MODEL_CELLS_CTE = f"""{VALID_RATINGS_CTE}, {model_cte()}"""

RATING_CELLS_SQL = f"""
WITH {MODEL_CELLS_CTE}
SELECT user_id, movie_id, rating FROM cells
"""

SIMILARITY_CTE = MODEL_CELLS_CTE

UNCAPPED_SIMILARITY_CTE = f"""{VALID_RATINGS_CTE}, {model_cte(cap=None)}"""

DASHBOARD_SIMILARITY_SQL = f"""
WITH {UNCAPPED_SIMILARITY_CTE}
SELECT movie_id, other_id, similarity FROM sims
"""

FIT_ITEM_SIMILARITY_SQL = f"""
WITH {SIMILARITY_CTE}
SELECT movie_id, other_id, similarity FROM sims
"""

MODEL_STATS_SQL = f"""
WITH {MODEL_CELLS_CTE}
SELECT (SELECT count(DISTINCT user_id) FROM cells) AS n_users,
       (SELECT count(*) FROM items) AS n_movies,
       CASE WHEN (SELECT count(*) FROM cells) = 0 THEN NULL
            ELSE 1 - (SELECT count(*) FROM cells) / ((SELECT count(DISTINCT user_id) FROM cells) * (SELECT count(*) FROM items)) END AS sparsity,
       CASE WHEN (SELECT count(*) FROM movies) = 0 THEN NULL
            ELSE 100.0 * (SELECT count(*) FROM items) / (SELECT count(*) FROM movies) END AS coverage
"""

MODEL_SIZE_BY_THRESHOLD_SQL = f"""
WITH {VALID_RATINGS_CTE},
cnt AS (SELECT movie_id, count(*) AS c FROM valid GROUP BY movie_id),
t AS (SELECT unnest([5, 10, 20, 35, 50]) AS min_ratings),
cells AS (SELECT DISTINCT user_id, movie_id FROM valid)
SELECT CAST(t.min_ratings AS INTEGER) AS min_ratings,
       (SELECT count(*) FROM cnt WHERE c >= t.min_ratings) AS n_movies,
       (SELECT count(DISTINCT user_id) FROM cells JOIN cnt USING (movie_id) WHERE c >= t.min_ratings) AS n_users,
       (SELECT count(*) FROM cells JOIN cnt USING (movie_id) WHERE c >= t.min_ratings) AS n_cells,
       CASE WHEN (SELECT count(*) FROM cells JOIN cnt USING (movie_id) WHERE c >= t.min_ratings) = 0 THEN NULL
            ELSE 1 - (SELECT count(*) FROM cells JOIN cnt USING (movie_id) WHERE c >= t.min_ratings)
                 / ((SELECT count(DISTINCT user_id) FROM cells JOIN cnt USING (movie_id) WHERE c >= t.min_ratings)
                    * (SELECT count(*) FROM cnt WHERE c >= t.min_ratings)) END AS sparsity,
       100.0 * (SELECT count(*) FROM cnt WHERE c >= t.min_ratings) / (SELECT count(*) FROM movies) AS coverage
FROM t
"""
