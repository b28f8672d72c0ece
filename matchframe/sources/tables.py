"""Explicit schemas of the input tables and a reader that enforces them.

Reading with a fixed schema keeps every job independent of file inference and
lets the Parquet scan prune columns and push filters down.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _I, _L, _D, _B, _TS = (
    T.StringType(),
    T.IntegerType(),
    T.LongType(),
    T.DoubleType(),
    T.BooleanType(),
    T.TimestampType(),
)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    # Raw results history, one row per delivery of a match.
    "match_results": _schema(
        ("match_id", _L), ("competition", _S), ("season", _S), ("match_week", _I),
        ("match_date", _S), ("home_team", _S), ("away_team", _S),
        ("full_time_home_goals", _I), ("full_time_away_goals", _I), ("full_time_result", _S),
        ("home_team_points", _I), ("away_team_points", _I), ("ingested_at", _TS),
    ),
    # Live-season fixture list; null goals mean unplayed.
    "fixtures": _schema(
        ("fixture_id", _L), ("competition", _S), ("season", _S), ("match_week", _I),
        ("date", _S), ("home_team", _S), ("away_team", _S), ("home_goals", _D),
        ("away_goals", _D), ("result", _S), ("home_team_label", _I), ("away_team_label", _I),
    ),
    # Reported live results in arrival order; goals are free text.
    "result_feed": _schema(
        ("feed_id", _L), ("competition", _S), ("season", _S), ("match_week", _I),
        ("home_team", _S), ("away_team", _S), ("home_goals", _S), ("away_goals", _S),
        ("reported_at", _TS), ("source", _S),
    ),
    "fixture_pages": _schema(
        ("page_id", _L), ("url", _S), ("competition", _S), ("fetched_at", _TS), ("html", _S),
    ),
    "team_aliases": _schema(("alias_id", _L), ("competition", _S), ("alias", _S), ("team", _S)),
    "team_labels": _schema(("team", _S), ("competition", _S), ("label", _I)),
    "prediction_ledger": _schema(
        ("ledger_row", _L), ("competition", _S), ("season", _S), ("match_week", _I),
        ("date", _S), ("home_team", _S), ("away_team", _S), ("predicted_result", _S),
        ("actual_result", _S), ("actual_home_goals", _D), ("actual_away_goals", _D),
        ("prediction_correct", _B), ("prediction_status", _S), ("locked_at", _TS),
    ),
    "model_forecasts": _schema(
        ("forecast_id", _L), ("run_id", _L), ("competition", _S), ("season", _S),
        ("fixture_id", _L), ("match_week", _I), ("date", _S), ("home_team", _S),
        ("away_team", _S), ("predicted_result", _S), ("start_week", _I), ("created_at", _TS),
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of one input table inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with the columns it was stored with."""
    return spark.read.parquet(table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its explicit schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
