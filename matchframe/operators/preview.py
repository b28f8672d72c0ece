"""What is known of the matches still to be played."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchframe.operators.live import FORM_N, fixture_sides
from matchframe.operators.standings import rank_table, table_sort


def current_teams(f: DataFrame, n: int = FORM_N) -> DataFrame:
    """Every live team's ``position`` after all played matches and its last ``n`` outcomes, oldest first."""
    counted = F.col("counted")
    played = F.when(counted, F.struct("match_week", "date_value", "fixture_id", "outcome"))
    totals = fixture_sides(f).groupBy("competition", "team").agg(
        *[F.coalesce(F.sum(F.when(counted, value)), F.lit(0)).alias(name) for name, value in (
            ("points", F.col("points")), ("goal_diff", F.col("goals_for") - F.col("goals_against")), ("goals_for", F.col("goals_for")))],
        F.reverse(F.slice(F.sort_array(F.collect_list(played), asc=False), 1, n)).alias("recent"))
    return rank_table(totals, ["competition"], table_sort(), "position").select(
        "competition", "team", F.col("position").cast("int").alias("position"), F.col("recent.outcome").alias("form"))


def past_meetings(coming: DataFrame, history: DataFrame, played: DataFrame, n: int = FORM_N) -> DataFrame:
    """How the last ``n`` meetings of each coming match's teams ended, credited to today's teams.

    ``played`` matches of the live season count as later than all of ``history``.
    Only matches between teams that meet again are sorted.
    """
    first, second = F.least("home_team", "away_team"), F.greatest("home_team", "away_team")
    pair = ["competition", "first", "second"]
    winner = F.when(F.col("result") == "H", F.col("home_team")).when(F.col("result") == "A", F.col("away_team"))

    def meetings(matches: DataFrame, season: int, week: F.Column, date: str, key: str) -> DataFrame:
        return matches.select(
            "competition", first.alias("first"), second.alias("second"), winner.alias("winner"), (F.col("result") == "D").alias("drawn"),
            F.struct(F.lit(season).alias("live"), week.alias("week"), F.col(date).alias("date"), F.col(key).alias("key")).alias("at"))

    again = coming.select("fixture_id", "competition", "home_team", "away_team", first.alias("first"), second.alias("second"))
    both = meetings(history, 0, F.lit(0), "date", "match_id").unionByName(
        meetings(played, 1, F.col("match_week"), "date_value", "fixture_id"))
    latest = both.join(again.select(*pair).distinct(), pair, "left_semi").withColumn(
        "back", F.row_number().over(Window.partitionBy(*pair).orderBy(F.desc("at")))).filter(F.col("back") <= n)
    record = latest.groupBy(*pair).agg(
        F.count_if(F.col("winner") == F.col("first")).alias("first_wins"), F.count_if("drawn").alias("draws"),
        F.count_if(F.col("winner") == F.col("second")).alias("second_wins"))
    home_first = F.col("home_team") == F.col("first")
    counts = {
        "home_team_wins": F.when(home_first, F.col("first_wins")).otherwise(F.col("second_wins")), "draws": F.col("draws"),
        "away_team_wins": F.when(home_first, F.col("second_wins")).otherwise(F.col("first_wins")),
    }
    return again.join(record, pair, "left").select(
        "fixture_id", *[F.coalesce(c, F.lit(0)).cast("int").alias(name) for name, c in counts.items()])


def upcoming(f: DataFrame, history: DataFrame) -> DataFrame:
    """Each match of ``f`` still to be played with both teams' position, form and past meetings."""
    coming, teams = f.filter(~F.col("played")), current_teams(f)
    out = coming.join(past_meetings(coming, history, f.filter("played")), "fixture_id")
    for side in ("home", "away"):
        out = out.join(teams.withColumnsRenamed({"team": f"{side}_team", "position": f"{side}_position", "form": f"{side}_form"}),
                       ["competition", f"{side}_team"], "left")
    return out
