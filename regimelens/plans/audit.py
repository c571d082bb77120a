"""Jobs that explain the stored results: lost quotes and changes of regime."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regimelens import config, schemas
from regimelens.config import ScoreParams
from regimelens.operators import audit
from regimelens.operators import ingest as ing
from regimelens.operators import provider as prov
from regimelens.operators import regime as reg
from regimelens.plans.common import output_folder, prepare, universe
from regimelens.plans.ingest import classified_responses, decoded_records
from regimelens.plans.regime import REGIME_CONTRIBUTIONS_SQL, REGIME_HISTORY_SQL
from regimelens.sources import tables
from regimelens.sources.sinks import write_and_reload

REGIME_SWITCH_DRIVERS_SQL = f"""
WITH c AS ({REGIME_CONTRIBUTIONS_SQL}),
r AS (SELECT minute_ts, label, lag(minute_ts) OVER w AS previous_minute, lag(label) OVER w AS previous_label
      FROM ({REGIME_HISTORY_SQL}) WINDOW w AS (ORDER BY minute_ts)),
d AS (SELECT r.*, c.symbol, coalesce(sum(contrib) FILTER (c.minute_ts = previous_minute), 0) AS contrib_before,
             coalesce(sum(contrib) FILTER (c.minute_ts = r.minute_ts), 0) AS contrib_after
      FROM r JOIN c ON c.minute_ts IN (r.minute_ts, r.previous_minute) WHERE label != previous_label GROUP BY ALL)
SELECT *, contrib_after - contrib_before AS change FROM d
"""


def quote_loss_audit(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Where quotes get lost: minutes per symbol and date from provider response to stored contribution."""
    prepare(spark)
    out = output_folder(spark, "quote_loss_audit", out_dir)
    return audit.quote_losses({
        "provided": ("", prov.accepted_messages(classified_responses(spark, data_dir, out))),
        "landed": ("not_landed", ing.accepted_quotes(decoded_records(spark, tables.quote_messages(spark, data_dir), out))),
        "stored": ("not_stored", tables.stored_quotes(spark, data_dir)),
        "featured": ("not_featured", tables.stored_features(spark, data_dir)),
        "scored": ("not_scored", tables.stored_contribs(spark, data_dir)),
    })


def regime_switch_drivers(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                          params: ScoreParams = config.DEFAULT_PARAMS) -> DataFrame:
    """How far each symbol's contribution moved at every change of the regime's label."""
    prepare(spark)
    out = output_folder(spark, "regime_switch_drivers", out_dir)
    contribs = write_and_reload(spark, reg.contributions(tables.stored_features(spark, data_dir), universe(spark, data_dir)),
                                f"{out}/contribs", schemas.CONTRIBS, mode="overwrite")
    return audit.switch_drivers(contribs, reg.score_minutes(contribs, params))
