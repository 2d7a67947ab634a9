"""Corpus operators against brute-force versions, on small rows that include odd ones.

All texts are made up for these tests, personal data included.
"""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import byte_bpe, fingerprints, near_copies, packing, personal_data, quality_rules, repeated_passages, sharding, token_records, url_rules
from marquee.llm.word_ids import WordTokenizer, tokenizer_file

SCHEMA = "doc_id long, text string, row long, class string, _starts int"  # the last three clash with names used inside


def made_up_texts() -> list[str | None]:
    draw = random.Random(7)
    vocabulary = ["".join(draw.choices("etaoinshrdé", k=draw.randint(2, 8))) for _ in range(400)]
    text = lambda n: " ".join(draw.choices(vocabulary, k=n))
    base, passage = text(200), text(70)
    near = [" ".join(w if i != at else "changed" for i, w in enumerate(base.split())) for at in (5, 90, 150)]
    with_passage = [f"{text(40)} {passage} {text(30)}" for _ in range(4)]
    odd = [None, "", "  \n\t ", "one", "Two words", "a a a a a a a a", "x" * 5000, "漢字 🙂\x00 é\x0bb  c", text(6000)]
    return [base, base, base.upper().replace("É", "é"), *near, *with_passage, *odd, "one", None]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 3, text, 1, "c", 2) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return WordTokenizer.from_file(tokenizer_file("word_bpe_49k.json"))


@pytest.fixture(scope="module")
def expected_ids(texts, tokenizer):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(tokenizer.definition)
    return [np.array(library.encode(text or "", add_special_tokens=False).ids + [1], "<u4").tobytes() for text in texts]


def words(text):
    return (text or "").encode().split()


def test_fingerprint_survives_insertion_and_compares_with_next(docs, texts, empty):
    rows = {r.doc_id: r for r in fingerprints.edit_likeness(docs).collect()}
    assert sorted(rows) == [3 * i for i in range(len(texts))]
    assert rows[0].fingerprint == rows[3].fingerprint and rows[0].near_next == 1.0
    for i, text in enumerate(texts):
        own, following = text or "", texts[(i + 1) % len(texts)] or ""
        quarter = len(own) // 4
        edited = own[: len(own) - quarter] + following[:quarter]
        assert rows[3 * i].n_chars == len(own)
        assert rows[3 * i].edited_fingerprint == fingerprints.as_text(fingerprints.chunk_set(edited, fingerprints.gear_table()))
    gear = fingerprints.gear_table()
    assert fingerprints.likeness(fingerprints.chunk_set(texts[0], gear), fingerprints.chunk_set("new " + texts[0], gear)) > 0.9
    assert fingerprints.edit_likeness(empty).count() == 0


def test_byte_bpe_equals_library_and_decodes(docs, texts, empty):
    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    vocabulary = byte_bpe.BpeVocabulary.from_file(path)
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary.load().rank_of, special_tokens={})
    encoded = byte_bpe.encode_texts(docs, vocabulary)
    assert {r.doc_id: list(r.ids) for r in encoded.collect()} == {3 * i: library.encode_ordinary(t or "") for i, t in enumerate(texts)}
    decoded = {r.doc_id: bytes(r.content) for r in byte_bpe.decode_ids(encoded, vocabulary).collect()}
    assert decoded == {3 * i: (t or "").encode() for i, t in enumerate(texts)}
    assert byte_bpe.encode_texts(empty, vocabulary).count() == 0


def brute_components(texts, size, percent):
    sets = []
    for text in texts:
        found = (text or "").encode().lower().split()
        n = min(size, len(found))
        sets.append({tuple(found[i : i + n]) for i in range(len(found) - n + 1)} if n else set())
    label = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    label[i] = min(label[i], label[j])
    return {3 * i: (len(sets[i]), 3 * label[i]) for i in range(len(texts))}


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_near_copies_equal_all_pairs(docs, texts, size, percent):
    found = near_copies.linked_documents(docs, near_copies.Similarity(size, percent)).collect()
    assert {r.doc_id: (r.n_ngrams, r.component_id) for r in found} == brute_components(texts, size, percent)


def test_only_ngrams_with_classes_outside_the_pivots_group_are_compared_again(spark):
    entry = lambda gram, number, pivot: (gram, number, 9, 0, 1, (pivot, 9, 0, 1))
    filed = spark.createDataFrame(
        [entry(1, 10, 10), entry(1, 11, 10), entry(2, 10, 10), entry(2, 11, 10), entry(2, 12, 10)] + [entry(3, number, 10) for number in (10, *range(20, 20 + near_copies.CROWDED))],
        "gram long, class long, size int, at int, share int, pivot struct<class: long, size: int, at: int, share: int>",
    )
    groups = spark.createDataFrame([(10, 10), (11, 10)], "class long, group long")
    few, many = near_copies.open_entries(filed, groups)
    assert {(r.gram, r.x["class"], r.x_outside) for r in few.collect()} == {(2, 10, False), (2, 11, False), (2, 12, True)}
    assert {r.gram for r in many.collect()} == {3} and many.count() == near_copies.CROWDED + 1


def test_parity_bits_never_exceed_the_difference():
    draw = np.random.default_rng(1)
    for _ in range(50):
        a, b = (np.unique(draw.integers(0, 500, 200)).astype(np.uint64) for _ in range(2))
        differing = np.unpackbits(np.frombuffer(near_copies.parity_bits(a), np.uint8) ^ np.frombuffer(near_copies.parity_bits(b), np.uint8)).sum()
        assert differing <= len(np.setxor1d(a, b))


def test_url_rules_prefer_the_longest_and_learn_from_labels(spark):
    urls = ["https://a.Example.org/es/1?x", "http://example.org/en/12", "http://org/x", "http://x.com/de/", "ftp://notorg/", None, "no scheme", "http://bad.net/spam/3"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    labelled = spark.createDataFrame([(f"http://bad.net/spam/{i}", True) for i in range(40)] + [(f"http://good.net/ok/{i}", False) for i in range(60)], "url string, rejected boolean")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_rules.filter_urls(pages, labelled).collect()}
    assert found == {
        0: ("a.example.org", "/es/1", "example.org/es/", "block"),
        1: ("example.org", "/en/12", "example.org/en/1", "block"),
        2: ("org", "/x", "org/", "allow"),
        3: ("x.com", "/de/", "com/de/", "block"),
        4: ("notorg", "/", None, "allow"),
        5: ("", "", None, "allow"),
        6: ("", "", None, "allow"),
        7: ("bad.net", "/spam/3", None, "block"),
    }


def test_pages_are_labelled_through_the_text_they_hold(spark):
    html = "<html><nav>menu</nav><article><h1>Bad</h1><p>Bad &amp; worse</p><p>text.</p></article></html>"
    pages = spark.createDataFrame([(1, "http://a/1", html), (2, "http://a/2", "<article><p>fine</p></article>"), (3, "http://a/3", None)], "page_id long, url string, html string")
    docs = spark.createDataFrame([(1, "fine"), (2, "Bad & worse\ntext."), (3, "elsewhere")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, 0), (3, 0, 1)], "doc_id long, quality int, toxic int")
    assert {tuple(r) for r in url_rules.labelled_pages(pages, docs, labels).collect()} == {("http://a/1", True), ("http://a/2", False)}


def test_repeated_passages_equal_brute_force(docs, texts, empty):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        found = words(text)
        windows = [tuple(found[k : k + 50]) for k in range(len(found) - 49)]
        gone = {k + j for k, window in enumerate(windows) if window in seen for j in range(50)}
        seen.update(windows)
        expected[3 * i] = (len(found), b" ".join(w for k, w in enumerate(found) if k not in gone).decode())
    cut = repeated_passages.with_cut(docs)
    assert {r.doc_id: (r.cut.n_words, r.cut.kept_text) for r in cut.collect()} == expected
    assert cut.columns == [*docs.columns, "cut"]
    assert repeated_passages.with_cut(empty).count() == 0


def test_repeats_are_cut_out_without_touching_the_rest(spark):
    passage = "\n".join(f"line {i} of it" for i in range(20))
    texts = [f"Title\n\n{passage}\n\nEnd.", f"  Other title\n\n{passage}\n\n\tThe  end.\n", passage, None, "é"]
    table = spark.createDataFrame([(i, text, "kept") for i, text in enumerate(texts)], "doc_id long, text string, cut string")
    found = repeated_passages.without_repeats(table)
    assert found.columns == table.columns
    assert {r.doc_id: (r.text, r.cut) for r in found.collect()} == {
        0: (texts[0], "kept"), 1: ("  Other title\n\nThe  end.\n", "kept"), 2: ("", "kept"), 3: (None, "kept"), 4: ("é", "kept")
    }


def test_shards_differ_by_one_row_and_slots_have_no_gaps(spark, docs, empty):
    many = spark.range(1003).select(F.col("id").alias("doc_id"), F.lit(None).cast("string").alias("text"))
    for table, rows in ((many, 1003), (docs, docs.count())):
        placed = sharding.assign_shards(table, 7).collect()
        slots = {s: sorted(r.slot for r in placed if r.shard == s) for s in range(7)}
        assert len(placed) == rows and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
        assert all(found == list(range(len(found))) for found in slots.values())
    assert sharding.assign_shards(empty, 7).count() == 0


def test_most_rows_keep_their_shard_when_one_is_added(spark):
    table = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"))
    before, after = ({r.doc_id: r.shard for r in sharding.assign_shards(table, n).collect()} for n in (10, 11))
    assert sum(before[i] == after[i] for i in before) > 10_000


def test_record_folders_may_be_named_as_spark_does():
    store, path = token_records._open_store("s3a://made-up-bucket/records?region=eu-west-1")
    assert (store.type_name, path) == ("s3", "made-up-bucket/records")


def test_token_records_round_trip(docs, expected_ids, empty, tokenizer, scratch):
    manifest = token_records.write_token_records(docs, tokenizer, scratch)
    rows = sorted(token_records.read_token_records(manifest, scratch).collect(), key=lambda r: r.doc_id)
    assert [bytes(r.ids) for r in rows] == expected_ids
    assert [r.start for r in rows] == [sum(len(ids) // 4 for ids in expected_ids[:i]) for i in range(len(rows))]
    first = min(manifest.collect(), key=lambda r: r.shard)
    assert token_records.read_record(scratch, first.path, 0) == (0, expected_ids[0])
    record = bytearray(token_records.frame(expected_ids[0]))
    record[12] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        token_records.unframe(bytes(record))


def test_quality_counts_equal_brute_force(docs, texts):
    found = {r.doc_id: r for r in quality_rules.text_counts(docs).drop("words").collect()}
    for i, text in enumerate(texts):
        split = words(text)
        windows = list(zip(split, split[1:], split[2:]))
        often = Counter(windows)
        covered = {k + j for k, window in enumerate(windows) if often[window] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if line.encode().split()]
        row = found[3 * i]
        assert (row.n_words, row.n_repeat_words, row.n_dup_lines) == (len(split), len(covered), len(lines) - len(set(lines)))
        assert row.word_chars == sum(len(w.decode()) for w in split)
        assert row.n_symbols == sum(c in "#*$%&|<>" for c in text or "")


def test_base_rules_reject_short_and_repetitive_texts(spark, empty):
    # 49 and 50 words without a repeated window; 100 words, of which 50 and 51 stand in repeated ones.
    plain = lambda n, start=0: [f"w{i}" for i in range(start, start + n)]
    repeated = lambda n: (["a", "b", "c"] * 17)[:n]
    texts = [plain(49), plain(50), repeated(50) + plain(50), repeated(51) + plain(49)]
    table = spark.createDataFrame([(i, " ".join(found)) for i, found in enumerate(texts)], "doc_id long, text string")
    no_labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = quality_rules.fit_quality(table, no_labels)
    judged = {r.doc_id: r for r in quality_rules.judge_quality(table, model).collect()}
    assert [judged[i].n_repeat_words for i in range(4)] == [0, 0, 50, 51]
    assert [judged[i].base_failed for i in range(4)] == [True, False, False, True]
    assert [judged[i].kept for i in range(4)] == [False, True, True, False]
    assert quality_rules.judge_quality(empty, quality_rules.fit_quality(empty, no_labels)).count() == 0


def test_quality_model_separates_held_out_junk(spark):
    draw = random.Random(3)
    prose, junk = ([f"{kind}{i}" for i in range(200)] for kind in ("word", "junk"))
    rows = [(i, " ".join(draw.choices(junk if i % 5 == 0 else prose, k=80))) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 != 0), 0) for i in range(200)], "doc_id long, quality int, toxic int")
    judged = quality_rules.judge_quality(table, quality_rules.fit_quality(table, labels)).where("doc_id >= 200").collect()
    assert sum(r.kept == (r.doc_id % 5 != 0) for r in judged) >= 0.95 * len(judged)


def test_ngram_scores_equal_exact_counts_in_a_large_vocabulary(spark, monkeypatch):
    monkeypatch.setattr(quality_rules, "FREQUENT", 64)  # so that most words are joined
    draw = random.Random(5)
    texts = [" ".join(f"w{int(draw.paretovariate(0.3)) % 40_000}" for _ in range(300)) for _ in range(150)] + ["", None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ratios = quality_rules.ngram_ratios(table, table.where("doc_id < 40"))
    numbers = table.select("doc_id", quality_rules.ngrams(quality_rules.word_numbers(F.col("text")), ratios.buckets).alias("grams"))
    grams = {r.doc_id: r.grams for r in numbers.collect()}
    assert all(len({g for g in grams[i] if g % 2}) == len(set(words(text))) for i, text in enumerate(texts))
    raw, good = Counter(g for found in grams.values() for g in found), Counter(g for i in range(40) for g in grams[i])
    assert len(raw) > 9_000
    shift = np.log(len(texts) + 1) - np.log(41)
    ratio = lambda g: (np.log(0.5) if g % 2 and raw[g] == 1 else np.log((good[g] + 1) / (raw[g] + 1))) + shift
    found = {r.row: r for r in quality_rules.likelihood_scores(table, ratios).collect()}
    rows = {r.doc_id: r.row for r in table.select("doc_id", quality_rules.row_hash("doc_id", "text")).collect()}
    for i, text in enumerate(texts):
        if not text:
            assert rows[i] not in found
            continue
        row = found[rows[i]]
        assert row.n == len(grams[i]) and row.score == pytest.approx(np.mean([ratio(g) for g in grams[i]]), abs=1e-5)
        assert row.lowest == pytest.approx(min(ratio(g) for g in grams[i] if g % 2), abs=1e-5)


def test_few_toxic_words_in_fluent_text_are_rejected(spark):
    draw = random.Random(4)
    prose = [f"word{i}" for i in range(200)]
    rows = [(i, " ".join(draw.choices(prose, k=300) + ["insult"] * (i % 5 == 0))) for i in range(1000)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(500)], "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality_rules.good_documents(table, quality_rules.fit_quality(table, labels)).collect()}
    assert not any(i % 5 == 0 for i in kept) and len(kept) >= 0.95 * 800


def test_personal_data_is_found_and_masked(spark):
    texts = [
        "Mail a.b@mail.example.com, or call +1 (255) 555-8013 é now",
        "ip 10.0.0.255 not 10.0.0.256; card 4539 1488 0343 6467 not 4539 1488 0343 6468",
        None,
        "",
    ]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans] for r in personal_data.find_personal_data(table).collect()}
    assert found == {
        0: [("email", "a.b@mail.example.com"), ("phone", "+1 (255) 555-8013")],
        1: [("ip", "10.0.0.255"), ("card", "4539 1488 0343 6467")],
        2: [],
        3: [],
    }
    masked = {r.doc_id: r.text for r in personal_data.sanitise(table).collect()}
    assert masked[0] == "Mail [EMAIL], or call [PHONE] é now" and masked[2] is None and masked[3] == ""


def test_words_that_disclose_an_entity_are_found(spark):
    known = [(i, f"{'abcdefgh'[i] * 4} Zorblat wrote from z@mail.example.com {'stuvwxyz'[i] * 4}") for i in range(6)]
    others = [(i, f"someone wrote from nowhere {i}") for i in range(6, 200)]
    table = spark.createDataFrame(known + others, "doc_id long, text string")
    terms = {r.doc_id: {t.value for t in r.terms} for r in personal_data.find_personal_data(table).collect()}
    assert all(terms[i] == {"zorblat"} for i in range(6)) and not any(terms[i] for i in range(6, 200))


def test_disclosing_words_are_masked_wherever_they_stand(spark):
    filler = lambda i: " ".join(f"{'abcdefgh'[i % 8]}{'stuvwxyz'[i // 8 % 8]}{'klmnopqr'[j]}word" for j in range(8)) + " plain" * 20
    known = [(i, f"Zorblat {filler(i)} {'abcdefgh'[i] * 4} z@mail.example.com {'stuvwxyz'[i] * 4} more ZORBLAT") for i in range(6)]
    others = [(6, "zorblat alone, without any address")] + [(i, f"{filler(i)} more alone without any address {i}") for i in range(7, 400)]
    table = spark.createDataFrame(known + others, "doc_id long, text string")
    masked = {r.doc_id: r.text for r in personal_data.sanitise(table).collect()}
    assert all(masked[i].startswith("[TERM] ") and masked[i].endswith(" more [TERM]") for i in range(6))
    assert masked[6] == "[TERM] alone, without any address" and all(masked[i] == text for i, text in others[1:])


def test_packing_places_every_id_once(docs, expected_ids, empty, tokenizer):
    rows = packing.pack_documents(docs, tokenizer).collect()
    pieces: dict[int, list] = {}
    windows: dict[int, list] = {}
    for r in rows:
        pieces.setdefault(r.doc_id, []).append(r)
        windows.setdefault(r.sequence_id, []).append(r)
        assert r.ids_crc32 == zlib.crc32(bytes(r.ids)) and len(r.ids) == 4 * r.length
    assert [b"".join(bytes(p.ids) for p in sorted(pieces[3 * i], key=lambda p: p.start)) for i in range(len(expected_ids))] == expected_ids
    for parts in windows.values():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == [sum(q.length for q in parts[:i]) for i in range(len(parts))]
        assert sum(p.length for p in parts) <= parts[0].context_size <= 2048
    assert packing.pack_documents(empty, tokenizer).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_all_windows_but_the_last_are_full(seed):
    lengths = random.Random(seed).choices(range(1, 5000), k=300)
    packed = packing.pack_lengths(lengths)
    assert all(sum(piece[0] for piece in pieces) == size for size, pieces in packed[:-1])
    assert sum(piece[0] for _, pieces in packed for piece in pieces) == sum(lengths)
