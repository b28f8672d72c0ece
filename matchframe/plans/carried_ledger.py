"""One prediction ledger carried through the season, update by update."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.operators import feed as fd
from matchframe.operators import ledger as led
from matchframe.plans.feed import FIRST_REPORTS_SQL, MATCHED_REPORTS_SQL
from matchframe.plans.live import load_live
from matchframe.sources.storage import dataset_dir, latest_version, materialize, write_new_version
from matchframe.sources.tables import read_table


def carry_ledger_forward(spark: SparkSession, data_dir: str, until: datetime | None = None) -> DataFrame:
    """Update the carried ledger: renew predictions of coming matches and settle the reported ones.

    Starts from the newest version of the carried ledger, or from the stored
    ledger when there is none, and takes in the forecast runs and reports up
    to ``until`` (all, if not given). Ledger rows locked since the last update
    join it. Writes the ledger and its accuracy summary as new versions, so an
    update that is repeated or fails damages nothing.
    """
    base = dataset_dir(spark, data_dir, "carried_ledger")
    carried = led.as_locked(read_table(spark, data_dir, "prediction_ledger"))
    newest = latest_version(spark, base)
    if newest:
        stored = spark.read.parquet(newest)
        carried = stored.unionByName(carried.join(stored, "ledger_row", "left_anti"))

    forecasts, feed = read_table(spark, data_dir, "model_forecasts"), read_table(spark, data_dir, "result_feed")
    if until:
        forecasts, feed = forecasts.filter(F.col("created_at") <= until), feed.filter(F.col("reported_at") <= until)
    f = materialize(load_live(spark, data_dir))
    firsts = fd.first_reports(fd.matched(fd.validated(feed), f, read_table(spark, data_dir, "team_aliases")))
    reports = materialize(firsts.join(f.select("fixture_id", *led.KEY), "fixture_id").withColumnsRenamed(
        {"hg": "home_goals", "ag": "away_goals"}))

    ledger = spark.read.parquet(write_new_version(led.carry(carried, forecasts, reports), base))
    write_new_version(led.summary(ledger), dataset_dir(spark, data_dir, "carried_ledger_summary"))
    return ledger.select("ledger_row", *led.KEY, "predicted_result", F.col("run.run_id").alias("run_id"),
                         "actual_result", "prediction_correct", "prediction_status")


# SQL (DuckDB dialect) stating what the ledger holds once all runs and reports are taken in.
CARRIED_LEDGER_SQL = f"""
WITH {MATCHED_REPORTS_SQL}, {FIRST_REPORTS_SQL},
l AS (SELECT *, prediction_status = 'pending' AND row_number() OVER (
        PARTITION BY competition, season, match_week, home_team, away_team ORDER BY ledger_row) = 1 AS is_open
      FROM prediction_ledger),
s AS (SELECT l.*, x.hg, x.ag, x.reported_at
      FROM l LEFT JOIN fx x ON l.is_open AND x.competition = l.competition AND x.season = l.season
        AND x.match_week = l.match_week AND x.home_team = l.home_team AND x.away_team = l.away_team),
p AS (SELECT s.ledger_row, m.run_id, m.predicted_result
      FROM s JOIN model_forecasts m ON s.is_open AND m.competition = s.competition AND m.season = s.season
        AND m.match_week = s.match_week AND m.home_team = s.home_team AND m.away_team = s.away_team
        AND m.created_at > s.locked_at AND (s.reported_at IS NULL OR m.created_at < s.reported_at)
      QUALIFY row_number() OVER (PARTITION BY s.ledger_row ORDER BY m.created_at DESC, m.run_id DESC, m.forecast_id) = 1),
j AS (SELECT s.* EXCLUDE (predicted_result), p.run_id,
             CASE WHEN p.run_id IS NOT NULL THEN p.predicted_result ELSE s.predicted_result END AS predicted_result,
             CASE WHEN hg > ag THEN 'H' WHEN hg < ag THEN 'A' WHEN hg = ag THEN 'D' END AS ar
      FROM s LEFT JOIN p USING (ledger_row))
SELECT ledger_row, competition, season, match_week, home_team, away_team, predicted_result, run_id,
       coalesce(ar, actual_result) AS actual_result,
       CASE WHEN ar IS NOT NULL THEN coalesce(predicted_result = ar, false) ELSE prediction_correct END AS prediction_correct,
       CASE WHEN ar IS NULL THEN prediction_status WHEN predicted_result = ar THEN 'correct' ELSE 'incorrect' END
         AS prediction_status
FROM j
"""
