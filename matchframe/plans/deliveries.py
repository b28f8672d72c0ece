"""Jobs that take in tables delivered as files."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.sources.csv_files import read_csv
from matchframe.sources.storage import write_new_version
from matchframe.sources.tables import SCHEMAS

# Columns that both kinds of delivery share, and their names in each table.
_SHARED = {
    "row_id": ("match_id", "fixture_id"), "competition": ("competition", "competition"), "season": ("season", "season"),
    "match_week": ("match_week", "match_week"), "match_date": ("match_date", "date"), "home_team": ("home_team", "home_team"),
    "away_team": ("away_team", "away_team"), "home_goals": ("full_time_home_goals", "home_goals"),
    "away_goals": ("full_time_away_goals", "away_goals"), "result": ("full_time_result", "result"),
}


def load_csv_deliveries(spark: SparkSession, results: Iterable[str], fixtures: Iterable[str], target: str) -> DataFrame:
    """Load delivered CSV files of match results and fixture lists into typed tables.

    ``results`` and ``fixtures`` are paths of deliveries, each with a header of
    its own. The tables are written as new versions under
    ``target/match_results`` and ``target/fixtures``, with all columns that the other
    jobs read. Returns one row per delivered row in shared columns, ``source``
    telling the two kinds apart.
    """
    loaded = []
    for i, (source, name, paths) in enumerate((("results", "match_results", results), ("fixtures", "fixtures", fixtures))):
        rows = reduce(DataFrame.unionByName, [read_csv(spark, path, SCHEMAS[name]) for path in paths])
        stored = spark.read.parquet(write_new_version(rows, f"{target}/{name}"))
        columns = [F.col(names[i]).alias(shared) for shared, names in _SHARED.items()]
        loaded.append(stored.select(F.lit(source).alias("source"), *columns).withColumns(
            {goals: F.col(goals).cast("double") for goals in ("home_goals", "away_goals")}))
    return loaded[0].unionByName(loaded[1])
