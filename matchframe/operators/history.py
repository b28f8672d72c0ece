"""Cleaning the raw results history into the match table ``H``.

Raw deliveries repeat exactly, get re-sent with corrected scores, and carry
mixed season and date formats. ``H`` keeps one row per ``match_id`` (the
latest delivery), normalises labels and dates, and sets aside rows that
cannot be used, with the reason, instead of guessing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchframe.functions import (
    is_valid_season,
    normalize_season,
    parse_match_date,
    result_from_goals,
    strip_ws,
)

HISTORY_COLUMNS = [
    "competition", "season", "match_id", "match_week", "date",
    "home_team", "away_team", "home_goals", "away_goals", "result",
]

RAW_COLUMNS = [
    "match_id", "competition", "season", "match_week", "match_date", "home_team",
    "away_team", "full_time_home_goals", "full_time_away_goals", "full_time_result",
    "home_team_points", "away_team_points", "ingested_at",
]

# Days after the match date beyond which a delivery counts as late.
LATE_AFTER_DAYS = 30


def latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """One row per ``match_id``: the delivery with the latest ``ingested_at``.

    A partial ``max_by`` collapses exact repeats before the shuffle.
    """
    payload = [c for c in deliveries.columns if c not in ("match_id", "ingested_at")]
    return (
        deliveries.groupBy("match_id")
        .agg(F.max_by(F.struct(*payload), "ingested_at").alias("r"), F.max("ingested_at").alias("ingested_at"))
        .select("match_id", "r.*", "ingested_at")
    )


def _readable(raw: DataFrame) -> DataFrame:
    """Deliveries with trimmed names, widened seasons, parsed dates and the result."""
    given = F.upper(strip_ws("full_time_result"))
    derived = result_from_goals("full_time_home_goals", "full_time_away_goals")
    return raw.select(
        "competition",
        normalize_season("season").alias("season"),
        "match_id",
        "match_week",
        parse_match_date("match_date").alias("date"),
        strip_ws("home_team").alias("home_team"),
        strip_ws("away_team").alias("away_team"),
        F.col("full_time_home_goals").alias("home_goals"),
        F.col("full_time_away_goals").alias("away_goals"),
        F.when(given.isin("H", "D", "A"), given).otherwise(derived).alias("result"),
        "ingested_at",
    )


def _judged(latest: DataFrame) -> DataFrame:
    """Adds the result that the goals give and the reasons to quarantine."""
    return latest.withColumns(
        {
            "goal_result": result_from_goals("home_goals", "away_goals"),
            "bad_season": ~is_valid_season("season"),
            "null_week": F.col("match_week").isNull(),
            "null_goals": F.col("home_goals").isNull() | F.col("away_goals").isNull(),
            "bad_date": F.col("date").isNull(),
        }
    )


_REASONS = ["bad_season", "null_week", "null_goals", "bad_date"]


def _is_bad() -> F.Column:
    return F.col("bad_season") | F.col("null_week") | F.col("null_goals") | F.col("bad_date")


def normalized_latest(raw: DataFrame) -> DataFrame:
    """Latest delivery per match, normalised, with its quarantine flags (before filtering).

    Deliveries are read before they are compared: dates and results take less room than their texts.
    """
    return _judged(latest_deliveries(_readable(raw)))


def clean_history(raw: DataFrame, normalized: DataFrame | None = None) -> DataFrame:
    """The clean match history ``H``: one valid row per match, columns of ``HISTORY_COLUMNS``.

    ``normalized`` may pass a stored :func:`normalized_latest` to avoid recomputing it.
    """
    latest = normalized_latest(raw) if normalized is None else normalized
    return latest.filter(~_is_bad()).select(*HISTORY_COLUMNS)


def quarantined_rows(raw: DataFrame, normalized: DataFrame | None = None) -> DataFrame:
    """Latest deliveries that fail validation, with every reason they have."""
    reasons = F.array_compact(
        F.array(*[F.when(F.col(r), F.lit(r)) for r in _REASONS])
    )
    latest = normalized_latest(raw) if normalized is None else normalized
    return (
        latest
        .filter(_is_bad())
        .select(*HISTORY_COLUMNS, "ingested_at", F.array_join(reasons, ",").alias("reason"))
    )


def history_quality(raw: DataFrame, normalized: DataFrame | None = None,
                    with_quarantined: bool = False) -> DataFrame:
    """Per competition: what ingesting found in the raw results.

    Raw-row counts and repeat counts come from one aggregate over the raw
    rows; everything about kept rows from one aggregate over the latest
    deliveries. Both are partial aggregates keyed by competition.
    """
    distinct_rows = raw.select(*RAW_COLUMNS).distinct()
    per_match = distinct_rows.groupBy("competition", "match_id").agg(F.count("*").alias("versions"))
    raw_counts = raw.groupBy("competition").agg(F.count("*").alias("raw_rows"))
    distinct_counts = per_match.groupBy("competition").agg(
        F.sum("versions").alias("distinct_rows"),
        F.count_if(F.col("versions") > 1).alias("corrected"),
    )
    latest = normalized_latest(raw) if normalized is None else normalized
    kept = latest.groupBy("competition").agg(
        F.count_if(
            F.col("date").isNotNull()
            # Whole days since the epoch keep the comparison independent of the session time zone.
            & (F.unix_seconds("ingested_at") > (F.unix_date("date") + LATE_AFTER_DAYS) * 86400)
        ).alias("late"),
        F.count_if(F.col("goal_result").isNotNull() & (F.col("result") != F.col("goal_result"))).alias("contradicting"),
        *[F.count_if(F.col(r)).alias(r) for r in _REASONS],
        F.count_if(~_is_bad()).alias("written"),
        F.count_if(_is_bad()).alias("quarantined"),
    )
    return (
        raw_counts.join(distinct_counts, "competition", "left")
        .join(kept, "competition", "left")
        .select(
            "competition",
            "raw_rows",
            (F.col("raw_rows") - F.col("distinct_rows")).alias("exact_repeats"),
            "corrected",
            "late",
            "contradicting",
            *_REASONS,
            "written",
            *(["quarantined"] if with_quarantined else []),
        )
    )


def ingest_report(quality: DataFrame) -> DataFrame:
    """Counts an ingest reports per competition: read, repeated, corrected, quarantined, written."""
    return quality.select(
        "competition", F.col("raw_rows").alias("read"), F.col("exact_repeats").alias("repeated"),
        "corrected", "quarantined", "written")


def normalize_results(raw: DataFrame) -> DataFrame:
    """Raw columns renamed into the match schema, every row kept as delivered."""
    return raw.select(
        "match_id", "competition", "season", "match_week",
        F.col("match_date").alias("date"), "home_team", "away_team",
        F.col("full_time_home_goals").alias("home_goals"),
        F.col("full_time_away_goals").alias("away_goals"),
        F.col("full_time_result").alias("result"),
        "home_team_points", "away_team_points",
    )


def season_floor(history: DataFrame, first: str = "2005-2006") -> DataFrame:
    """History from season ``first`` on (``YYYY-YYYY`` text orders by year)."""
    return history.filter(F.col("season") >= F.lit(first))


def latest_seasons(history: DataFrame, n: int = 4) -> DataFrame:
    """The latest ``n`` distinct seasons of each competition."""
    seasons = history.select("competition", "season").distinct()
    ranked = seasons.withColumn(
        "k", F.dense_rank().over(Window.partitionBy("competition").orderBy(F.col("season").desc()))
    )
    return ranked.filter(F.col("k") <= n).select("competition", "season")


def last_n_seasons(history: DataFrame, n: int = 4) -> DataFrame:
    """Rows of each competition's latest ``n`` distinct seasons.

    Seasons are ranked on their own. The first one to keep is a single row for each
    competition, which is sent to the history: its rows are neither moved nor sorted.
    """
    first = latest_seasons(history, n).groupBy("competition").agg(F.min("season").alias("first_season"))
    return history.join(F.broadcast(first), "competition").filter("season >= first_season").select(*history.columns)


def latest_season(history: DataFrame) -> DataFrame:
    """Latest season of each competition and its highest week."""
    return history.groupBy("competition").agg(
        F.max(F.struct("season", "match_week")).alias("a")
    ).select("competition", "a.season", "a.match_week")
