"""Spelling variants against a plain comparison of all words."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from regimelens.llm import spelling


def one_apart(a, b):
    if len(a) > len(b):
        a, b = b, a
    if a == b or len(b) - len(a) > 1:
        return False
    i = next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + 1:] == b[i + 1:] if len(a) == len(b) else a[i:] == b[i + 1:]


def plain_variants(occurrences):
    n = {w: k for w, k in Counter(occurrences).items() if w is not None and len(w) >= 6 and k >= 5}
    near = {w: [v for v in n if one_apart(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: f if f and n[f] >= 5 * n[w] else None for w, f in form.items()}
    rows = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        rows[w] = (form[w], root, n[w], len(near[w]), n.get(form[w]))
    return rows


def made_up_words():
    """Chains of misspellings, each rarer than the last, and words of few letters that lie close together."""
    rng = random.Random(9)
    words = []
    for base in ("corpus", "language", "straße" * 3, "élégante"):
        word = base
        for count in (3000, 600, 120, 24, 5):
            words += [word] * count
            k = rng.randrange(len(word))
            word = rng.choice((word[:k] + word[k + 1:] + "xy"[:rng.randrange(1, 3)], word[:k] + "zÿ"[k % 2] + word[k + 1:]))
    for _ in range(400):
        words += ["".join(rng.choices("abc", k=rng.randrange(5, 9)))] * rng.choice((4, 5, 6, 25, 30, 160))
    return words + ["aaaaaaa"] * 7 + ["aaaaaaaa"] * 40 + ["\U00020000corpus"] * 9 + ["q" * 3000] * 5 + ["q" * 2999] * 25 + [None] * 9


def test_equal_to_a_plain_comparison(spark, monkeypatch):
    words = made_up_words()
    df = spark.createDataFrame([(w, 1, "x") for w in words], "word string, n long, root string")
    expected = plain_variants(words)
    assert any(form and form != root for form, root, *_ in expected.values())
    for blocks in (spelling.MAX_BLOCKS, 4):  # full filters let nearly every edit pass
        monkeypatch.setattr(spelling, "MAX_BLOCKS", blocks)
        rows = spelling.spelling_variants(df).collect()
        assert len(rows) == len(expected)
        assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == expected


def test_filters_hold_all_words_and_few_others(spark):
    import numpy as np

    keys = np.random.default_rng(1).integers(0, 1 << 64, 60_000, np.uint64)
    words = spark.createDataFrame([(7, int(k)) for k in keys[:10_000].view(np.int64)], "letters int, key long")
    found = spelling._filters(words, {7: 10_000})[7]
    assert found.holds(keys[:10_000]).all()
    assert found.holds(keys[10_000:]).mean() < 0.01


def test_letter_runs(spark, documents, texts):
    rows = spelling.letter_runs(documents, least=3).collect()
    expected = Counter((i, re.sub("[A-Z]", lambda m: m[0].lower(), w)) for i, t in texts.items()
                       for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(w) >= 3)
    assert Counter((r.doc_id, r.word) for r in rows) == expected


def test_no_words(spark, no_documents):
    assert spelling.spelling_variants(spelling.letter_runs(no_documents)).count() == 0
    assert spelling.spelling_variants(spark.range(9).select(F.lit("once upon").alias("word")), least_count=10).count() == 0
