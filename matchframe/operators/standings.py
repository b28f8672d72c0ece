"""Team-side views of matches, season totals and league tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchframe.functions import outcome_for, points_for_outcome


def team_matches(matches: DataFrame, result_col: str = "result") -> DataFrame:
    """Two rows per match, one per side: team, opponent, venue, goals, outcome, points.

    Built with ``inline(array(struct, struct))`` so both sides come out of one
    pass over the input, inside one code-generated stage.
    """
    def side(venue: str, team: str, opp: str, gf: str, ga: str) -> F.Column:
        outcome = outcome_for(F.col(result_col), venue == "home")
        return F.struct(
            F.lit(venue).alias("venue"),
            F.col(team).alias("team"),
            F.col(opp).alias("opponent"),
            F.col(gf).alias("goals_for"),
            F.col(ga).alias("goals_against"),
            outcome.alias("outcome"),
            points_for_outcome(outcome).alias("points"),
        )

    keep = [c for c in matches.columns if c not in (
        "home_team", "away_team", "home_goals", "away_goals")]
    return matches.select(
        *keep,
        F.inline(F.array(
            side("home", "home_team", "away_team", "home_goals", "away_goals"),
            side("away", "away_team", "home_team", "away_goals", "home_goals"),
        )),
    )


def team_totals(matches: DataFrame, keys: tuple[str, ...] = ("competition", "season")) -> DataFrame:
    """Played, W, D, L, points and goals per team; points follow ``result``.

    A partial (map-side) aggregate keyed by ``keys`` + team: the shuffle carries
    one row per team and task, not one per match.
    """
    sides = team_matches(matches)
    return sides.groupBy(*keys, "team").agg(
        F.count("*").alias("played"),
        F.count_if(F.col("outcome") == "W").alias("wins"),
        F.count_if(F.col("outcome") == "D").alias("draws"),
        F.count_if(F.col("outcome") == "L").alias("losses"),
        F.coalesce(F.sum("points"), F.lit(0)).cast("long").alias("points"),
        F.coalesce(F.sum("goals_for"), F.lit(0)).cast("long").alias("goals_for"),
        F.coalesce(F.sum("goals_against"), F.lit(0)).cast("long").alias("goals_against"),
    ).withColumn("goal_diff", F.col("goals_for") - F.col("goals_against"))


def rank_table(totals: DataFrame, keys: list[str], order: list[F.Column], name: str = "rank") -> DataFrame:
    """Unshared ranks 1..N within ``keys`` by ``order`` (which should end with the team)."""
    return totals.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))


def table_sort() -> list[F.Column]:
    """League table order: points, goal difference, goals scored, then team name."""
    return [F.col("points").desc(), F.col("goal_diff").desc(), F.col("goals_for").desc(), F.col("team").asc()]


def season_standings(history: DataFrame) -> DataFrame:
    """Final table of every competition-season; ranks 1..N are never shared."""
    totals = team_totals(history)
    ranked = rank_table(totals, ["competition", "season"], table_sort())
    return ranked.select(
        "competition", "season", F.col("rank").cast("int"), "team",
        *[F.col(c).cast("int").alias(c) for c in (
            "played", "wins", "draws", "losses", "points", "goals_for", "goals_against", "goal_diff")],
    )


def champions(standings: DataFrame) -> DataFrame:
    """Top team of every competition-season with its points."""
    return standings.filter(F.col("rank") == 1).select("competition", "season", "team", "points")


def season_table(standings: DataFrame, season: str) -> DataFrame:
    """The nine display columns of one season's table, for every competition."""
    return standings.filter(F.col("season") == season).select(
        "competition", "rank", "team", "points", "wins", "draws", "losses",
        "goals_for", "goals_against", "goal_diff",
    )


def team_roster(matches: DataFrame, keys: tuple[str, ...] = ("competition", "season")) -> DataFrame:
    """Distinct teams per ``keys``, home or away."""
    return matches.select(
        *keys, F.explode(F.array("home_team", "away_team")).alias("team")
    ).distinct()


def team_dictionary(history: DataFrame) -> DataFrame:
    """Alphabetical integer codes per competition, from 0 (binary string order)."""
    roster = team_roster(history, ("competition",))
    w = Window.partitionBy("competition").orderBy("team")
    return roster.select("competition", "team", (F.row_number().over(w) - 1).cast("int").alias("label"))


def projected_table(blended: DataFrame) -> DataFrame:
    """Table from actual plus predicted results: points, then wins, then name.

    A null result lists its teams with nothing added; goals are not used.
    """
    sides = team_matches(blended)
    totals = sides.groupBy("competition", "team").agg(
        F.count_if(F.col("outcome") == "W").cast("int").alias("wins"),
        F.count_if(F.col("outcome") == "D").cast("int").alias("draws"),
        F.count_if(F.col("outcome") == "L").cast("int").alias("losses"),
    ).withColumn("points", (3 * F.col("wins") + F.col("draws")).cast("int"))
    ranked = rank_table(
        totals, ["competition"],
        [F.col("points").desc(), F.col("wins").desc(), F.col("team").asc()],
    )
    return ranked.select("competition", F.col("rank").cast("int"), "team", "wins", "draws", "losses", "points")
