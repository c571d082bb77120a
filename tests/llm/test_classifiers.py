"""Accuracy of the classifiers on the fold that they never learn from, and odd texts."""

from pyspark.sql import functions as F

import corpus_pipeline
from regimelens.llm import chars, language, queries, toxicity


def test_toxicity_of_held_out_documents(spark, sf001):
    scores = queries.toxicity_scores(spark, sf001)
    known = scores.filter("held_out").join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").toPandas()
    toxic, called = known["toxic"] == 1, known["predicted"] == 1
    assert (toxic & called).sum() >= 0.85 * toxic.sum()
    assert (~toxic & called).sum() <= 0.02 * (~toxic).sum()


def test_language_of_held_out_documents(spark, sf001):
    found = queries.document_languages(spark, sf001).filter("held_out")
    known = found.join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id").toPandas()
    assert (known["lang_pred"] == known["lang"]).mean() > 0.98


def test_texts_in_unlearned_languages_are_dropped(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    # Made-up texts: four languages that the table doesn't label, random letters, and two short texts in English.
    others = [
        "Сегодня утром мы пошли на рынок и купили хлеб, сыр и яблоки.",
        "Σήμερα το πρωί πήγαμε στην αγορά και αγοράσαμε ψωμί και τυρί.",
        "今天早上我们去市场买了面包、奶酪和苹果。",
        "Dziś rano poszliśmy na targ i kupiliśmy świeży chleb, żółty ser oraz jabłka.",
        "xqzj vkwpt hgfrd mnbvcx qwrtp zlkjh sdfgx cvbnq wpqzk jhtrv",
        "A.", "The cat.",
    ]
    added = spark.createDataFrame([(-1 - i, t, None) for i, t in enumerate(others)], docs.schema)
    kept = corpus_pipeline.drop_unknown_language(spark, docs.unionByName(added), sf001).toPandas()["doc_id"]
    assert set(kept[kept < 0]) == {-6, -7}
    assert (kept >= 0).sum() >= 0.995 * docs.count()
    # A language that is only left unlabelled is dropped too.
    unlabelled = docs.withColumn("lang", F.expr("nullif(lang, 'de')"))
    kept = corpus_pipeline.drop_unknown_language(spark, unlabelled, sf001).select("doc_id")
    german = docs.filter("lang = 'de'")
    assert german.join(kept, "doc_id").count() <= 0.1 * german.count()


def test_texts_without_letters_and_without_models(spark, documents):
    identify = language.language_identifier(spark, language.language_model(documents))
    found = {r.doc_id: r.found for r in documents.select("doc_id", identify("text").alias("found")).collect()}
    assert {i for i, f in found.items() if f.lang == "und"} == {0, 1, 2, 3, 12}
    labels = documents.select("doc_id", F.lit(None).cast("int").alias("toxic"))
    score = toxicity.toxicity_scorer(spark, toxicity.toxicity_model(documents, labels))
    assert documents.filter(score("text") >= toxicity.CUTOFF).count() == 0


def test_rare_letters_and_emoji_beyond_them(spark):
    # The flag of England is made of tag characters, which are no letters; the other text is rare Chinese script.
    flag = "\U0001f3f4" + "".join(chr(0xE0000 + ord(c)) for c in "gbeng") + "\U000e007f"
    assert [bool(codes.any()) for codes, _, _ in (next(chars.blocks([t])) for t in (flag, "\U00020001"))] == [False, True]
