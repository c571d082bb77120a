"""Incremental jobs that run again into the folder of an earlier run."""

import math

from pyspark.sql import functions as F

from regimelens.functions import jsonfields
from regimelens.plans import features, regime


def test_second_feature_run_adds_nothing(spark, odd, tmp_path):
    assert features.features_incremental(spark, odd, str(tmp_path)).count() > 0
    assert features.features_incremental(spark, odd, str(tmp_path)).count() == 0


def test_rescored_minutes_read_as_one_score(spark, odd, tmp_path):
    out = str(tmp_path)
    regime.regime_history(spark, odd, out)
    again = regime.regime_incremental(spark, odd, out).toPandas()
    scores = regime.current_rows(spark, out, "regime").toPandas()
    assert len(again) and scores["minute_ts"].is_unique
    merged = scores.merge(again, on="minute_ts", suffixes=("", "_again"))
    assert len(merged) == len(again) and (merged["score"] == merged["score_again"]).all()
    sums = regime.current_rows(spark, out, "regime_contribs").groupBy("minute_ts").agg(
        F.coalesce(F.sum("contrib"), F.lit(0.0)).alias("total")).toPandas()
    both = scores.merge(sums, on="minute_ts")
    assert len(both) == len(scores)
    assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(both["score"], both["total"]))


def test_json_text_holds_exactly_one_value(spark):
    # Made-up texts, most of them damaged on purpose.
    texts = {'{"a": 1}': True, ' {"a": 1} ': True, '{"a": 1, "a": 2}': True, "[1, 2]": True, '{"a": 1} garbage': False,
             '{"a": 1}{"a": 2}': False, '{"a": 1}, {"a": 2}': False, '{"a": 1}]': False, '{"a": 1': False, "": False}
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.text: r.ok for r in df.select("text", jsonfields.parse(F.col("text")).isNotNull().alias("ok")).collect()}
    assert got == texts
