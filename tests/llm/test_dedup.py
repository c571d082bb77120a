"""Deduplication against brute force over small made-up tables."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from regimelens.llm import exact_dedup, jaccard_join, vector_dedup
from regimelens.llm.components import connected_components
from regimelens.llm.encoding import SLICE_CHARS
from regimelens.llm.shingles import word_hashes


def components(nodes, links):
    name = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(name[a], name[b])
            changed |= name[a] != low or name[b] != low
            name[a] = name[b] = low
    return name


def test_exact_duplicates(documents):
    rows = {r.doc_id: r for r in exact_dedup.exact_duplicates(documents).collect()}
    assert {i for i, r in rows.items() if r.keep_id == 10} == {4, 5, 10}
    assert {i for i, r in rows.items() if r.kept} == set(rows) - {0, 4, 5}
    assert rows[4].group_size == 3 and rows[0].keep_id == 1


def test_exact_duplicates_of_empty_table(no_documents):
    assert exact_dedup.exact_duplicates(no_documents).count() == 0


def test_components_of_chains_and_stars(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(0, 60)] + [(100, i) for i in range(101, 160)] + [
        (rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)] + [(7, 7), (None, 3)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [(a, b) for a, b in links if a is not None and a != b]
    nodes = {n for link in real for n in link}
    assert got == {n: c for n, c in components(nodes, real).items()}


def test_words_of_very_long_texts_keep_their_odd_spaces():
    for space in "\x85\xa0\u3000":
        word = f"one{space}word"
        text = "a " * (SLICE_CHARS // 2) + f"{word} end"
        words = word_hashes(text)
        assert len(words) == SLICE_CHARS // 2 + 2
        assert words[-2:].tolist() == word_hashes(f"{word} end").tolist()


@pytest.mark.parametrize("buckets", [1 << 26, 4])  # with few buckets, rare tokens don't come first
def test_similar_documents(spark, monkeypatch, buckets):
    monkeypatch.setattr(jaccard_join, "COUNT_BUCKETS", buckets)
    monkeypatch.setattr(jaccard_join, "_PART", min(buckets, jaccard_join._PART))
    rng = random.Random(4)
    base = [[f"w{rng.randrange(5000)}" for _ in range(n)] for n in (6, 30, 80, 200)]
    texts = [None, "", "one two", "One TWO", "one two three"]
    # Near copies of one text that isn't there itself, most of which don't link with one another.
    words = [f"v{k}" for k in range(120)]
    for i in range(150):
        copy = list(words)
        for _ in range(rng.choice((1, 2, 2, 3))):
            at = rng.randrange(len(copy))
            copy[at:at + 1] = rng.choice(([], [f"c{i}x{at}"], [copy[at], f"c{i}y{at}"]))
        texts.append(" ".join(copy))
    # Made-up variants of four texts with more and more words changed, and one passage in many texts.
    for words in base:
        for changes in (0, 0, 1, 2, 3, 5, 8, 13, 21):
            copy = list(words)
            for _ in range(min(changes, len(copy) // 3)):
                copy[rng.randrange(len(copy))] = f"n{rng.randrange(9999)}"
            texts.append(" ".join(copy))
    texts += [" ".join(base[3][:60] + [f"u{i}x{k}" for k in range(20)]) for i in range(12)]
    # Texts of different length with a passage in common that makes up most of them.
    texts += [" ".join([f"p{k}" for k in range(100)] + [f"o{i}x{k}" for k in range(rng.randrange(25))]) for i in range(60)]
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, node int, n int")
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k:k + 4]) for k in range(max(len(words) - 3, 1))} if words else set())
    links = [(a, b) for a in range(len(sets)) for b in range(a)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    expected = components(range(len(sets)), links)
    rows = {r.doc_id: r for r in jaccard_join.similar_documents(docs, words=4, percent=85).collect()}
    assert {i: r.component_id for i, r in rows.items()} == expected
    assert all(r.n_shingles == len(sets[i]) for i, r in rows.items())
    assert jaccard_join.similar_documents(docs.limit(0)).count() == 0


def test_similar_vectors(spark):
    rng = np.random.default_rng(3)
    centers = rng.normal(size=(12, 16))
    vectors = [(centers[i % 12] + rng.normal(scale=0.1 * (i % 4), size=16)).tolist() for i in range(240)]
    vectors += [vectors[0]] * 5 + [None, [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [1.0, 2.0], [2.0, 4.0]]
    labels = [(i % 12) % 3 for i in range(240)] + [0] * 5 + [0] * 6
    labels[5] = None
    df = spark.createDataFrame(list(zip(range(len(vectors)), vectors, labels)), "vec_id long, embedding array<double>, label int")

    def cosine(a, b):
        return float(np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b))

    good = [i for i, v in enumerate(vectors)
            if v and labels[i] is not None and None not in v and np.isfinite(v).all() and any(v)]
    links = [(a, b) for a in good for b in good if b < a and labels[a] == labels[b]
             and len(vectors[a]) == len(vectors[b]) and cosine(vectors[a], vectors[b]) >= 0.93]
    expected = components(range(len(vectors)), links)
    counts = dict.fromkeys(range(len(vectors)), 0)
    for a, b in links:
        counts[a] += 1
        counts[b] += 1
    rows = {r.vec_id: r for r in vector_dedup.similar_vectors(df, probes=None).collect()}
    assert {i: r.n_links for i, r in rows.items()} == counts
    assert {i: r.component_id for i, r in rows.items()} == expected
    assert vector_dedup.similar_vectors(df.filter(F.lit(False))).count() == 0


def test_links_found_with_many_lists(spark):
    rng = np.random.default_rng(7)
    x = np.repeat(rng.normal(size=(600, 64)), 5, axis=0)
    x += rng.normal(size=x.shape) * rng.uniform(0, 0.25, size=(len(x), 1))
    df = spark.createDataFrame([(i, v.tolist(), 0, 1, "x") for i, v in enumerate(x)],
                               "vec_id long, embedding array<float>, label int, node int, list string")
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.93
    np.fill_diagonal(links, False)
    rows = vector_dedup.similar_vectors(df, lists=60).toPandas().sort_values("vec_id")
    assert (rows["n_links"].to_numpy() <= links.sum(axis=1)).all()
    assert rows["n_links"].sum() % 2 == 0  # each link counts at both ends
    assert rows["n_links"].sum() >= 0.95 * links.sum()


def test_tokens_of_one_text_are_not_compared(spark):
    from regimelens.llm.jaccard_join import _first_tokens, _token_levels

    shared = " ".join(f"both{i}" for i in range(40))
    texts = spark.createDataFrame([(shared,), (shared + " end",), (" ".join(f"alone{i}" for i in range(40)),)], "text string")
    levels = _token_levels(texts, 4, 1 << 20)
    rows = texts.coalesce(1).mapInPandas(
        _first_tokens(4, 85, levels), "node long, n int, skipped int, first array<long>").collect()
    assert sorted((r.n, r.skipped, len(r.first)) for r in rows) == [(37, 0, 6), (37, 6, 0), (38, 1, 5)]


def test_token_counts_take_less_than_a_byte_each():
    rng = np.random.default_rng(8)
    counts = np.bincount(rng.integers(0, 1 << 16, 3000), minlength=1 << 16).astype(np.uint8)
    counts[[0, 9, -1]] = 255, 0, 7
    packed = jaccard_join._packed_counts(counts)
    assert len(packed) < 3000
    total = np.ones(1 << 16, np.int64)
    jaccard_join._add_counts(total, packed)
    assert (total == counts + np.int64(1)).all()


def test_whole_sets_are_shuffled_only_where_they_are_compared(spark, monkeypatch):
    """Sets are read by the joins that compare them, which leave out those of no pair."""
    read = []
    broadcast = jaccard_join.bounded_broadcast
    monkeypatch.setattr(jaccard_join, "bounded_broadcast", lambda df: read.append(df.columns) or broadcast(df))
    texts = [" ".join(f"w{i // 2}x{k}" for k in range(60)) + " end" * (i % 2) for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = jaccard_join.similar_documents(docs, words=4, percent=85).collect()
    assert {r.doc_id: r.component_id for r in rows} == {i: i // 2 * 2 for i in range(20)}
    assert ["node"] in read
