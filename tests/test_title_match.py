"""Batched title lookup against a brute-force scan; titles and searches are made up for the test."""

from __future__ import annotations

import random
import unicodedata

from marquee.operators.title_match import resolve_titles

TITLES = [
    "Paper Kite (1995)",
    "Kite (1995)",
    "100% Pure (2001)",
    "a_b.c (x) (1990)",
    "Élan (2003)",
    unicodedata.normalize("NFD", "Élan (2003)"),
    "Harbor, The (1987)",
    "Harbor, The (1987)",
    "  spaced  ",
    "",
    None,
    "ab",
    "abc",
    "Λίμνη",
]

QUERIES = [
    "Kite (1995)", "Kite", "kite", "%", "_", ".", "(", "100%", "a_b", "b.c", "(x)", "Élan", "É",
    unicodedata.normalize("NFD", "É"), "", None, "  spaced  ", " spaced", "ab", "abc", "abcd", "b", "Λί",
    "Harbor, The (1987)", "nowhere at all", "e (1",
]


def brute(titles, query, exact):
    if query is None:
        return None
    if exact:
        hit = [i for i, t in titles if t is not None and t == query]
        if hit:
            return min(hit)
    hit = [i for i, t in titles if t is not None and query in t]
    return min(hit) if hit else None


def test_resolution_matches_brute_force(spark):
    titles = list(enumerate(TITLES, start=10))
    movies = spark.createDataFrame(titles, "movie_id long, title string")
    searches = [(k, q, exact) for k, (q, exact) in enumerate((q, e) for q in QUERIES for e in (True, False))]
    df = spark.createDataFrame(searches + searches[:3], "search_id long, query string, exact_match boolean")
    got = {r.search_id: (r.movie_id, r.title) for r in resolve_titles(movies, df).collect()}
    assert len(got) == len(searches)
    by_id = dict(titles)
    for k, q, exact in searches:
        want = brute(titles, q, exact)
        assert got[k] == (want, by_id.get(want)), (q, exact)


def test_random_substrings(spark):
    rng = random.Random(5)
    alphabet = "abcab %_.()"
    titles = [(i, "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12)))) for i in range(300)]
    queries = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6))) for _ in range(200)]
    movies = spark.createDataFrame(titles, "movie_id long, title string")
    searches = spark.createDataFrame(
        [(k, q, k % 2 == 0) for k, q in enumerate(queries)], "search_id long, query string, exact_match boolean"
    )
    got = {r.search_id: r.movie_id for r in resolve_titles(movies, searches).collect()}
    for k, q in enumerate(queries):
        assert got[k] == brute(titles, q, k % 2 == 0), q
