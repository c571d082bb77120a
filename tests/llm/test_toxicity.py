"""The toxicity models against a plain version, and expressions that only order or a late letter tells apart."""

import math
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from regimelens.llm import chars
from regimelens.llm import toxicity as tox


def learned_scores(spark, labelled, texts):
    docs = spark.createDataFrame([(i, t, y) for i, (t, y) in enumerate(labelled)], "doc_id long, text string, toxic int")
    score = tox.toxicity_scorer(spark, tox.toxicity_model(docs.drop("toxic"), docs.drop("text")))
    found = spark.createDataFrame(list(enumerate(texts)), "i long, text string").select("i", score("text").alias("s"))
    return [r.s for r in found.orderBy("i").collect()]


def plain_pieces(text):
    words = re.findall(r"[^\W\d_]+", (text or "").lower())
    return [w[k:k + 6] for w in words for k in range(0, len(w), 6)]


def plain_scores(labelled, texts):
    """The same models, text by text, with dictionaries of letters."""
    holds = Counter(p for t, _ in labelled for p in set(plain_pieces(t)))
    models = []
    for label in (0, 1):
        before = defaultdict(set)
        for text, y in labelled:
            row = ["", "", *plain_pieces(text)]
            for a, b, c in zip(row, row[1:], row[2:]):
                if y == label:
                    before[b, c].add(a)
        pairs = {pair: len(s) for pair, s in before.items()}
        models.append((pairs, Counter(c for _, c in pairs), defaultdict(list)))
        for (b, _), n in pairs.items():
            models[-1][2][b].append(n)

    def likelihood(model, b, c):
        pairs, singles, after = model
        free = sum(min(n, tox.DISCOUNT) for n in singles.values()) / singles.total()
        single = max(singles[c] - tox.DISCOUNT, 0) / singles.total() + free * holds[c] / holds.total()
        total = sum(after[b]) + tox.PRIOR_PAIRS
        rest = sum(min(n, tox.DISCOUNT) for n in after[b]) + tox.PRIOR_PAIRS
        return (max(pairs.get((b, c), 0) - tox.DISCOUNT, 0) + rest * single) / total

    out = []
    for text in texts:
        row = ["", *plain_pieces(text)]
        ratios = [likelihood(models[1], b, c) / likelihood(models[0], b, c) for b, c in zip(row, row[1:])]
        evidence = sum(math.log(1 - tox.TOXIC_SHARE + tox.TOXIC_SHARE * r) for r in ratios) / max(len(ratios), 1)
        odds = tox.CUTOFF / (1 - tox.CUTOFF) * math.exp(tox.STEEPNESS * (evidence - tox.THRESHOLD))
        out.append(odds / (1 + odds))
    return out


def test_scores_equal_those_of_a_plain_version(spark):
    rng = random.Random(5)
    words = ["the", "of", "river", "mountains", "é", "unbelievable", "gar", "garden", "gardeners"]
    labelled = [(" ".join(rng.choices(words, weights=range(1 + y, 10 + y), k=rng.randint(0, 30))), y)
                for y in [0, 1, 1] * 20]
    labelled += [(None, 1), ("", 0), ("7 !?", 1), labelled[0], (labelled[1][0], None)]
    texts = [t for t, _ in labelled]
    assert learned_scores(spark, labelled, texts) == pytest.approx(plain_scores(labelled, texts), abs=1e-9)


@pytest.mark.parametrize("toxic, clean, gap, letters", [
    ("grey wolf", "wolf grey", " ", ["stone", "lake", "hill", "road", "tree", "bird", "snow", "leaf", "moss", "fern"]),
    # Chinese without spaces; only the order of the last letters differs.
    ("山水火", "山火水", "", list("天地人日月木金土石田竹米")),
])
def test_expressions_told_apart_by_their_order(spark, toxic, clean, gap, letters):
    rng = random.Random(3)

    def text(expression):
        return gap.join([*rng.choices(letters, k=12), expression, *rng.choices(letters, k=3)])

    labelled = []
    for _ in range(300):
        around = text("@")
        labelled += [(around.replace("@", toxic), 1), (around.replace("@", clean), 0)]
    scores = learned_scores(spark, labelled, [text(e) for e in [toxic, clean] * 20])
    assert min(scores[::2]) > max(scores[1::2])


def test_empty_tables_long_texts_and_repeated_rows(spark, documents, no_documents):
    labels = documents.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"), F.lit("x").alias("piece"))
    assert tox.toxicity_model(no_documents, labels).empty
    twice = documents.union(documents)
    score = tox.toxicity_scorer(spark, tox.toxicity_model(twice, labels))
    rows = twice.select("doc_id", score("text").alias("s")).distinct().collect()
    assert len(rows) == documents.count() and all(0 <= r.s <= 1 for r in rows)
    long = spark.range(1).select(F.repeat(F.lit("quiet river "), 400_000).alias("text"))
    assert long.select(score("text").alias("s")).first().s < tox.CUTOFF


def test_large_models_are_gathered_as_columns(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(150)]
    texts = [(i, " ".join(rng.choices(words, k=600)), i % 2) for i in range(400)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, toxic int").repartition(4).persist()
    docs.count()
    arrow = spark.conf.get("spark.sql.execution.arrow.pyspark.enabled")
    spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", "false")
    tracemalloc.start()
    try:
        model = tox.toxicity_model(docs.drop("toxic"), docs.drop("text"))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
        spark.conf.set("spark.sql.execution.arrow.pyspark.enabled", arrow)
        docs.unpersist()
    assert len(model) > 20_000 and peak < 120 * len(model)


def test_texts_are_worked_through_in_small_parts(spark, monkeypatch):
    real = tox._document_counts

    def counts(batches):
        def small():
            for batch in batches:
                assert batch["text"].str.len().sum() < 5 << 20
                yield batch
        return real(small())

    monkeypatch.setattr(tox, "_document_counts", counts)
    docs = spark.range(0, 3000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("quiet river "), 800).alias("text"))
    assert len(tox.toxicity_model(docs, docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic"))))
    # Short texts share small blocks, and a long one isn't cut for that.
    sizes = [len(codes) for codes, _, _ in chars.blocks(["quiet river " * 800] * 100 + ["quiet river " * 50_000])]
    assert max(sizes[:-1]) <= 250_001 and sizes[-1] == 600_001
