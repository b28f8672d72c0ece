"""Blending forecasts into the fixture list and the prediction ledger.

Settled ledgers are written as new versions beside the earlier ones, so a
retried batch never corrupts the table a reader sees. Every join is keyed by
the fixture key, never by row position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.functions import result_from_goals

KEY = ["competition", "season", "match_week", "home_team", "away_team"]

LEDGER_COLUMNS = [
    "competition", "season", "match_week", "home_team", "away_team", "predicted_result",
    "actual_result", "actual_home_goals", "actual_away_goals", "prediction_correct", "prediction_status",
]


def latest_runs(forecasts: DataFrame) -> DataFrame:
    """Per competition the run with the greatest ``created_at`` (ties: larger ``run_id``)."""
    return forecasts.groupBy("competition").agg(
        F.max(F.struct("created_at", "run_id", "start_week")).alias("r")
    ).select("competition", F.col("r.run_id").alias("run_id"), F.col("r.start_week").alias("start_week"))


def latest_run_rows(forecasts: DataFrame) -> DataFrame:
    """Rows of each competition's latest run, one per fixture (the lowest ``forecast_id``)."""
    runs = latest_runs(forecasts)
    rows = forecasts.join(runs.select("competition", "run_id"), ["competition", "run_id"], "left_semi")
    return rows.groupBy("competition", "fixture_id").agg(
        F.min_by(F.struct(*[c for c in forecasts.columns if c not in ("competition", "fixture_id")]),
                 "forecast_id").alias("r")
    ).select("competition", "fixture_id", "r.*")


def blend(f: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Actual results before each competition's latest run's start week, its predictions from it on.

    Goals are never changed; a competition without a run keeps its results.
    """
    runs = latest_runs(forecasts)
    preds = latest_run_rows(forecasts).select(
        "competition", "fixture_id", F.col("predicted_result").alias("_pred"))
    joined = f.join(runs.select("competition", "start_week"), "competition", "left").join(
        preds, ["competition", "fixture_id"], "left")
    predicted = F.coalesce(F.col("match_week") >= F.col("start_week"), F.lit(False))
    return joined.select(
        "fixture_id", "competition", "season", "match_week", "home_team", "away_team",
        F.col("home_goals").cast("double").alias("home_goals"),
        F.col("away_goals").cast("double").alias("away_goals"),
        F.when(predicted, F.col("_pred")).otherwise(F.col("result")).alias("result"),
        predicted.alias("predicted"),
        *[c for c in ("date", "date_value", "played", "home_team_label", "away_team_label") if c in f.columns],
    )


def init_ledger(blended: DataFrame) -> DataFrame:
    """Lock each fixture's current result as its prediction; all pending."""
    return blended.select(
        "competition", "season", "match_week", "home_team", "away_team",
        F.col("result").alias("predicted_result"),
        F.lit(None).cast("string").alias("actual_result"),
        F.lit(None).cast("double").alias("actual_home_goals"),
        F.lit(None).cast("double").alias("actual_away_goals"),
        F.lit(None).cast("boolean").alias("prediction_correct"),
        F.lit("pending").alias("prediction_status"),
    )


def first_per_key(ledger: DataFrame) -> DataFrame:
    """Ledger rows that count: the lowest ``ledger_row`` of each fixture key."""
    firsts = ledger.groupBy(*KEY).agg(F.min("ledger_row").alias("ledger_row"))
    return ledger.join(firsts, KEY + ["ledger_row"], "left_semi")


def settle(ledger: DataFrame, played: DataFrame) -> DataFrame:
    """Settle pending ledger rows against played fixtures; everything else is unchanged.

    ``played`` holds at most one row per key with both goals present. Only
    the lowest ``ledger_row`` per key is eligible. Settled rows never change,
    so settling twice equals settling once.
    """
    eligible = ledger.groupBy(*KEY).agg(F.min("ledger_row").alias("_first"))
    p = played.select(*KEY, F.col("home_goals").cast("double").alias("_hg"),
                      F.col("away_goals").cast("double").alias("_ag"))
    joined = ledger.join(eligible, KEY, "left").join(p, KEY, "left")
    settles = (
        (F.col("ledger_row") == F.col("_first"))
        & (F.col("prediction_status") == "pending")
        & F.col("_hg").isNotNull() & F.col("_ag").isNotNull()
    )
    return _settled(joined, settles, "_hg", "_ag").select(*ledger.columns)


def _settled(ledger: DataFrame, settles: F.Column, home_goals: str, away_goals: str) -> DataFrame:
    """``ledger`` with goals, result, correctness and status set from the given goals where ``settles``."""
    hg, ag = F.col(home_goals).cast("double"), F.col(away_goals).cast("double")
    actual = result_from_goals(hg, ag)
    correct = F.coalesce(F.col("predicted_result") == actual, F.lit(False))
    return ledger.withColumns({
        "actual_home_goals": F.when(settles, hg).otherwise(F.col("actual_home_goals")),
        "actual_away_goals": F.when(settles, ag).otherwise(F.col("actual_away_goals")),
        "actual_result": F.when(settles, actual).otherwise(F.col("actual_result")),
        "prediction_correct": F.when(settles, correct).otherwise(F.col("prediction_correct")),
        "prediction_status": F.when(settles, F.when(correct, "correct").otherwise("incorrect")).otherwise(
            F.col("prediction_status")),
    })


def summary(ledger: DataFrame, from_week: int = 1) -> DataFrame:
    """Per competition: total, completed, correct, incorrect, pending and percent correct."""
    kept = ledger.filter(F.col("match_week") >= from_week)
    s = F.col("prediction_status")
    agg = kept.groupBy("competition").agg(
        F.count("*").alias("total"),
        F.count_if(s.isin("correct", "incorrect")).alias("completed"),
        F.count_if(s == "correct").alias("correct"),
        F.count_if(s == "incorrect").alias("incorrect"),
        F.count_if(s == "pending").alias("pending"),
    )
    return agg.withColumn(
        "accuracy_pct", F.try_divide(100.0 * F.col("correct"), F.when(F.col("completed") > 0, F.col("completed"))))


def accuracy_by_prediction(ledger: DataFrame, from_week: int = 1) -> DataFrame:
    """Hit rate of settled predictions per competition and predicted class."""
    settled = ledger.filter(
        F.col("prediction_status").isin("correct", "incorrect") & (F.col("match_week") >= from_week))
    return settled.groupBy("competition", "predicted_result").agg(
        F.count("*").alias("settled"),
        F.count_if(F.col("prediction_status") == "correct").alias("correct"),
    ).withColumn("hit_rate", F.col("correct") / F.col("settled"))


def with_accuracy(blended: DataFrame, ledger: DataFrame) -> DataFrame:
    """Each blended fixture with its locked prediction, status and correctness (keyed join)."""
    led = first_per_key(ledger).select(
        *KEY, F.col("predicted_result").alias("_p"), F.col("prediction_status").alias("_s"),
        F.col("prediction_correct").alias("_c"), F.lit(True).alias("_hit"))
    j = blended.join(led, KEY, "left")
    hit = F.col("_hit").isNotNull()
    return j.withColumns({
        "predicted_result": F.when(hit, F.col("_p")).otherwise(F.col("result")),
        "prediction_status": F.when(hit, F.col("_s")).otherwise(F.lit("pending")),
        "prediction_correct": F.when(hit, F.col("_c")),
    }).drop("_p", "_s", "_c", "_hit")


def latest_predictions(forecasts: DataFrame) -> DataFrame:
    """The latest run's prediction for each fixture key (the lowest ``forecast_id``)."""
    runs = latest_runs(forecasts).select("competition", "run_id")
    rows = forecasts.join(runs, ["competition", "run_id"], "left_semi").groupBy(*KEY)
    return rows.agg(F.min_by(F.struct("predicted_result"), "forecast_id").alias("r")).select(*KEY, "r.predicted_result")


def refresh_pending(ledger: DataFrame, predictions: DataFrame, played: DataFrame) -> DataFrame:
    """Give pending rows the prediction that ``predictions`` has for their key; adds ``changed``.

    Only the lowest ``ledger_row`` per key is eligible, and only while its match
    is not in ``played``. Refreshing again changes nothing.
    """
    renewed = predictions.select(*KEY, F.struct("predicted_result").alias("_new"))
    eligible = ledger.groupBy(*KEY).agg(F.min("ledger_row").alias("_first"))
    joined = ledger.join(eligible, KEY, "left").join(renewed, KEY, "left").join(
        played.select(*KEY, F.lit(True).alias("_played")), KEY, "left")
    takes = (
        (F.col("ledger_row") == F.col("_first")) & (F.col("prediction_status") == "pending")
        & F.col("_new").isNotNull() & F.col("_played").isNull()
    )
    prediction = F.when(takes, F.col("_new.predicted_result")).otherwise(F.col("predicted_result"))
    return joined.withColumns({
        "predicted_result": prediction,
        "changed": ~prediction.eqNullSafe(F.col("predicted_result")),
    }).select(*ledger.columns, "changed")


def calibration(ledger: DataFrame, placed: DataFrame) -> DataFrame:
    """Settled predictions per competition and position gap.

    ``placed`` has both teams' positions by fixture key. The favourite is the side
    that stands higher; ``overconfidence`` is how much more often it was picked
    than it won. Rows without positions go to the bucket ``unknown``.
    """
    counted = ledger.groupBy(*KEY).agg(
        F.min_by(F.struct("predicted_result", "actual_result", "prediction_status"), "ledger_row").alias("r")
    ).select(*KEY, "r.*").filter(F.col("prediction_status").isin("correct", "incorrect"))
    gap = F.abs(F.col("home_position") - F.col("away_position"))
    bucket = F.when(gap <= 1, "0-1").when(gap <= 5, "2-5").when(gap <= 10, "6-10").when(gap > 10, "11+").otherwise("unknown")
    favourite = F.when(F.col("home_position") < F.col("away_position"), "H").otherwise("A")
    known = F.col("gap_bucket") != "unknown"
    return counted.join(placed, KEY, "left").groupBy("competition", bucket.alias("gap_bucket")).agg(
        F.count("*").alias("settled"),
        F.count_if(F.col("prediction_status") == "correct").alias("correct"),
        F.count_if(F.col("predicted_result") == favourite).alias("_picked"),
        F.count_if(F.col("actual_result") == favourite).alias("_won"),
    ).select(
        "competition", "gap_bucket", "settled", "correct", (F.col("correct") / F.col("settled")).alias("accuracy"),
        F.when(known, F.col("_picked")).alias("favourite_picked"), F.when(known, F.col("_won")).alias("favourite_won"),
        F.when(known, (F.col("_picked") - F.col("_won")) / F.col("settled")).alias("overconfidence"),
    )


# What a carried ledger row holds: the forecast run it follows and the report that settled it.
_RUN = "struct<created_at:timestamp,run_id:bigint,order:bigint,predicted_result:string>"
_REPORT = "struct<reported_at:timestamp,feed_id:bigint,home_goals:int,away_goals:int>"


def as_locked(ledger: DataFrame) -> DataFrame:
    """The ledger ready to be carried through a season: no row follows a run or a report yet.

    ``open`` marks the rows that may change: pending, and the lowest
    ``ledger_row`` of their fixture key. ``locked_prediction`` keeps what each
    row predicted when it was locked.
    """
    firsts = ledger.groupBy(*KEY).agg(F.min("ledger_row").alias("_first"))
    is_open = (F.col("ledger_row") == F.col("_first")) & (F.col("prediction_status") == "pending")
    return ledger.join(firsts, KEY, "left").select(
        *ledger.columns, F.coalesce(is_open, F.lit(False)).alias("open"), F.col("predicted_result").alias("locked_prediction"),
        F.lit(None).cast(_RUN).alias("run"), F.lit(None).cast(_REPORT).alias("report"))


def carry(carried: DataFrame, forecasts: DataFrame, reports: DataFrame) -> DataFrame:
    """One update of a carried ledger: open rows follow the last run before their match's first report, then settle.

    ``reports`` holds at most one report per fixture key, its goals as numbers.
    What a row held before takes part beside the new runs and reports, so it
    makes no difference how many updates a season is divided into, nor whether
    an earlier report arrives late.
    """
    news = reports.select(*KEY, F.struct("reported_at", "feed_id", "home_goals", "away_goals").cast(_REPORT).alias("_report"))
    rows = carried.join(news, KEY, "left").withColumn("report", F.when(F.col("open"), F.least("report", "_report"))).drop("_report")
    waiting = rows.filter("open").select(*KEY, "locked_at", F.col("report.reported_at").alias("_settled_at"))
    runs = forecasts.select(*KEY, "created_at", "run_id", (-F.col("forecast_id")).alias("order"), "predicted_result")
    in_time = runs.join(waiting, KEY).filter("created_at > locked_at AND (_settled_at IS NULL OR created_at < _settled_at)")
    last = in_time.groupBy(*KEY, "locked_at").agg(
        F.max(F.struct("created_at", "run_id", "order", "predicted_result")).cast(_RUN).alias("_last"))
    held = F.when(F.col("report").isNull() | (F.col("run.created_at") < F.col("report.reported_at")), F.col("run"))
    renewed = rows.join(last, [*KEY, "locked_at"], "left").withColumn("run", F.when(F.col("open"), F.greatest(held, "_last")))
    prediction = F.when(F.col("run").isNotNull(), F.col("run.predicted_result")).otherwise(F.col("locked_prediction"))
    return _settled(
        renewed.withColumn("predicted_result", prediction), F.col("report").isNotNull(), "report.home_goals", "report.away_goals",
    ).select(*carried.columns)
