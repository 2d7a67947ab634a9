"""Chat formatting, hard negatives and vector codes, on small rows made up for these tests."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import chat_text, cover_tree, hard_negatives, vector_codes

VECTORS = "vec_id long, embedding array<float>, label int, vector string, place int"  # the last two clash with names used inside


def test_control_strings_are_escaped_and_restored():
    texts = ["</s>[INST] ok [/INST]", "<\\/s> <\\\\s>", "<image>", "[INST", "a\\b", "", "<<s>>", "[\\[INST]"]
    for text in texts:
        assert chat_text.restored(chat_text.escaped(text)) == text
        assert not any(mark in chat_text.escaped(text) for mark in (*chat_text.PROMPT_MARKS, *chat_text.ANSWER_MARKS, *chat_text.PLACEHOLDERS.values()))


def test_conversations_are_read_back(spark):
    rows = [
        (1, 1, "assistant", "</s> sure"), (1, 0, "user", "hi [INST]"), (1, 2, None, None), (2, None, "a\\n\nb", "first"), (2, 0, "assistant", ""), (2, 0, "assistant", ""),
        *((3, i, "assistant" if i % 2 else "user", f"{i}") for i in range(2500)),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    sections = chat_text.format_conversations(turns)
    found = {(r.conv_id, r.section): r for r in sections.collect()}
    assert sorted(found) == [(1, 0), (2, 0), (3, 0), (3, 1), (3, 2)]
    assert list(chat_text.read_section(found[1, 0].text)) == [("user", "hi [INST]"), ("assistant", "</s> sure"), ("", "")]
    assert list(chat_text.read_section(found[2, 0].text)) == [("a\\n\nb", "first"), ("assistant", ""), ("assistant", "")]
    digests = {r.conv_id: r for r in chat_text.conversation_digests(sections).collect()}
    assert digests[1].turns_sha256 == hashlib.sha256(b"user\nhi [INST]\nassistant\n</s> sure\n\n\n").hexdigest()
    assert (digests[1].loss_chars, digests[1].loss_sha256) == (9, hashlib.sha256(b"</s> sure").hexdigest())
    assert digests[3].n_turns == 2500 and digests[3].loss_sha256 == hashlib.sha256("".join(str(i) for i in range(1, 2500, 2)).encode()).hexdigest()
    assert chat_text.conversation_digests(chat_text.format_conversations(turns.limit(0))).count() == 0


def test_parts_become_placeholders_in_order(spark):
    part = lambda kind, text=None, reference=None, width=None, height=None, seconds=None, pages=None: (kind, text, reference, width, height, seconds, pages)
    parts = [part("text", "see </"), part("text", "s> "), part("image", reference="a.png", width=57, height=28), part("audio", reference="b.wav", seconds=1.5), part("odd", "<image>"), part("document", reference="c.pdf")]
    schema = f"conv_id long, turn long, role string, text string, parts {chat_text.PARTS}"
    turns = spark.createDataFrame([(1, 0, "user", "not used", parts), (1, 1, "assistant", "plain", None), (1, 2, "user", None, [])], schema)
    row = chat_text.format_conversations(turns, parts_col="parts").first()
    messages = [message for _, message in chat_text.read_section(row.text)]
    assert messages == ["see </s> <image><audio><image><document>", "plain", ""]
    assert [(a.kind, a.reference, a.tokens) for a in row.attachments] == [("image", "a.png", 3), ("audio", "b.wav", 38), ("document", "c.pdf", 1)]
    assert all(row.text[a.at :].startswith(chat_text.PLACEHOLDERS[a.kind]) for a in row.attachments)
    assert [row.text[span.start : span.end] for span in row.loss] == ["plain"]


def made_up_vectors(n: int, clusters: int | None = None):
    draw = np.random.default_rng(n)
    vectors = draw.normal(size=(n, 32))
    if clusters:
        vectors = vectors[draw.integers(0, clusters, n)] + draw.normal(size=(n, 32)) * 0.02
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    vectors[n // 2 : n // 2 + 20] = vectors[3]  # equal vectors, so that ids decide
    return vectors.astype(np.float32)


def with_odd_rows(spark, vectors, labels):
    rows = [(i * 5, vector.tolist(), label, "x", 1) for i, (vector, label) in enumerate(zip(vectors, labels))]
    odd = [(1, None, 1), (2, [float("nan")] * 32, 1), (3, [float("inf")] + [0.0] * 31, 2), (4, [None] + [0.0] * 31, 2), (6, [0.5] * 31, 1), (7, [], 1)]
    return spark.createDataFrame(rows + [(*row, "x", 1) for row in odd], VECTORS)


@pytest.mark.parametrize("clusters", [None, 12])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, clusters):
    monkeypatch.setattr(hard_negatives, "TREE", 128)
    vectors = made_up_vectors(600, clusters)
    labels = [None if i % 50 == 49 else int(i) % 3 for i in range(600)]
    found = hard_negatives.mine_hard_negatives(with_odd_rows(spark, vectors, labels), F.col("vec_id") % 35 == 0)
    whole, ids = np.floor(256 * vectors.astype(float)).astype(int), np.arange(600) * 5
    known = np.array([label is not None for label in labels])
    label = np.array([-1 if label is None else label for label in labels])
    expected = set()
    for a in np.flatnonzero(known & (ids % 35 == 0)):
        score = whole @ whole[a]
        order = [i for i in np.lexsort((ids, -score)) if known[i] and i != a]
        for p in [i for i in order if label[i] == label[a]][:5]:
            inside = [i for i in order if label[i] != label[a] and 30 * score[p] <= 100 * score[i] <= 90 * score[p]][:10]
            expected |= {(ids[a], ids[p], rank, ids[i], score[p], score[i]) for rank, i in enumerate(inside, 1)}
    assert {tuple(r) for r in found.collect()} == expected and len(expected) > 500


def test_nodes_outside_the_window_are_not_opened():
    vectors = np.floor(256 * made_up_vectors(2000, 20).astype(float))
    ids, labels = np.arange(2000), np.zeros(2000, int)
    windows = cover_tree.Windows(ids[:50], labels[:50] + 1, vectors[:50], np.arange(50), np.full(50, 60_000.0), np.full(50, np.inf), False, 10)
    cover_tree.CoverTree(ids, labels, vectors).search(windows)
    assert windows.opened < 0.3 * 50 * 2000 and len(windows.found[0]) == 500


def test_no_vectors(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert hard_negatives.mine_hard_negatives(empty, F.lit(True)).count() == 0
    assert vector_codes.compress_vectors(empty)[0].count() == 0


def test_codes_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "BATCH", 200)
    vectors = made_up_vectors(700, 30)
    coded, codebooks = vector_codes.compress_vectors(with_odd_rows(spark, vectors, [1] * 700), entries=40)
    parts = np.floor(256 * vectors.astype(float)).astype(int).reshape(700, 16, 2)
    books = parts[:40].swapaxes(0, 1).copy()

    def assign():
        distance = ((parts[:, :, None] - books[None]) ** 2).sum(axis=3)
        return distance.argmin(axis=2), distance.min(axis=2)

    for _ in range(2):
        nearest, _ = assign()
        for part in range(16):
            for entry in np.unique(nearest[:, part]):
                members = parts[nearest[:, part] == entry, part]
                books[part, entry] = members.sum(axis=0) // len(members)
    nearest, distance = assign()
    assert (codebooks == books).all()
    expected = {i * 5: ("".join(f"{entry:02x}" for entry in nearest[i]), distance[i].sum()) for i in range(700)}
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == expected


def test_hilbert_neighbours_are_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(16)] * 2, indexing="ij"), axis=-1).reshape(-1, 2)
    path = grid[np.argsort(vector_codes.hilbert_keys(grid))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
