"""Historical priors: the goal curve and the pair prior.

Both are computed from each competition's latest seasons and feed the
forecast regime, where a team's goal columns are its historical curve at the
forecast week and the head-to-head goal columns come from the pair prior.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchframe.operators.history import last_n_seasons
from matchframe.operators.standings import team_matches

CURVE_VALUE_COLUMNS = ["goals_for", "goals_against", "goal_diff", "sample_size"]


def goal_curve(history: DataFrame, n_seasons: int = 4, weeks: int | None = None) -> DataFrame:
    """Per competition, team and week ``w`` in ``1..weeks``: mean cumulative goals through ``w``.

    Seasons count once the team has a match at or before ``w``; ``weeks``
    defaults to each competition's highest week in the whole history.
    """
    if weeks is None:
        horizon = history.groupBy("competition").agg(F.max("match_week").alias("weeks"))
    else:
        horizon = history.select("competition").distinct().withColumn("weeks", F.lit(weeks))
    return mean_goals(goals_through_week(last_n_seasons(history, n_seasons), horizon), ["competition", "team", "match_week"])


def goals_through_week(history: DataFrame, horizon: DataFrame) -> DataFrame:
    """Goals and matches (``cgf``, ``cga``, ``cn``) of every team and season through each week up to the competition's ``weeks``.

    All matches of a team are brought together once. Each week with a match gives the
    totals of the weeks up to the team's next one; weeks before its first count nothing.
    """
    known = team_matches(history).join(F.broadcast(horizon), "competition").filter("weeks >= 1")
    counted = F.col("match_week").between(1, F.col("weeks"))
    sides = known.select(
        "competition", "season", "team", "weeks", F.greatest(F.lit(1), F.least("match_week", "weeks")).alias("week"),
        F.when(counted, F.col("goals_for")).otherwise(0).alias("gf"), F.when(counted, F.col("goals_against")).otherwise(0).alias("ga"),
        counted.cast("int").alias("n")).repartition("competition", "team")
    by_week = Window.partitionBy("competition", "season", "team").orderBy("week")
    upto = by_week.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    totals = sides.select(
        "competition", "season", "team", "weeks", "week", F.lead("week").over(by_week).alias("next"), F.min("week").over(upto).alias("first"),
        *[F.sum(c).over(upto).alias(f"c{c}") for c in ("gf", "ga", "n")]).filter("next IS NULL OR next > week")
    begin = F.when(F.col("week") == F.col("first"), 1).otherwise(F.col("week"))
    filled = totals.withColumn("match_week", F.explode(F.sequence(begin, F.coalesce(F.col("next") - 1, "weeks"))))
    return filled.select("competition", "season", "team", "match_week", *[
        F.when(F.col("match_week") >= F.col("week"), F.col(c)).otherwise(0).alias(c) for c in ("cgf", "cga", "cn")])


def mean_goals(through_week: DataFrame, keys: list[str]) -> DataFrame:
    """Means of ``goals_through_week`` rows over the seasons in which the team had played by then.

    Means and their difference are rounded half-even to 2 places after subtracting.
    """
    agg = through_week.groupBy(*keys).agg(
        F.avg(F.when(F.col("cn") > 0, F.col("cgf"))).alias("gf"),
        F.avg(F.when(F.col("cn") > 0, F.col("cga"))).alias("ga"),
        F.count_if(F.col("cn") > 0).cast("int").alias("sample_size"),
    )
    return agg.withColumn("match_week", F.col("match_week").cast("int")).select(*keys, *_rounded_means(F.col("gf"), F.col("ga")), "sample_size")


def _rounded_means(gf: F.Column, ga: F.Column) -> list[F.Column]:
    gf, ga = F.coalesce(gf, F.lit(0.0)), F.coalesce(ga, F.lit(0.0))
    return [F.bround(gf, 2).alias("goals_for"), F.bround(ga, 2).alias("goals_against"), F.bround(gf - ga, 2).alias("goal_diff")]


def mean_goals_before(through_week: DataFrame, place: str, n_seasons: int) -> DataFrame:
    """For each of the ``goals_through_week`` rows, the team's means through that week in the ``n_seasons`` seasons before.

    ``place`` numbers a competition's seasons. Rows without a match in those seasons are left out.
    """
    before = Window.partitionBy("competition", "team", "match_week").orderBy(place).rangeBetween(-n_seasons, -1)
    means = through_week.select("*", *[F.avg(F.when(F.col("cn") > 0, F.col(c))).over(before).alias(m) for c, m in (("cgf", "gf"), ("cga", "ga"))])
    return means.filter("gf IS NOT NULL").select(*through_week.columns, *_rounded_means(F.col("gf"), F.col("ga")))


def pair_prior(history: DataFrame, n_seasons: int = 4, up_to_date=None) -> DataFrame:
    """For each ordered pair that met: the team's mean goals at home and away against the opponent.

    A venue without matches gives 0.0. Not rounded.
    """
    kept = last_n_seasons(history, n_seasons)
    if up_to_date is not None:
        kept = kept.filter(F.col("date") <= F.lit(up_to_date).cast("date"))
    sides = team_matches(kept)
    return sides.groupBy("competition", "team", "opponent").agg(
        F.coalesce(F.avg(F.when(F.col("venue") == "home", F.col("goals_for"))), F.lit(0.0)).alias("home_avg_goals"),
        F.coalesce(F.avg(F.when(F.col("venue") == "away", F.col("goals_for"))), F.lit(0.0)).alias("away_avg_goals"),
    )


def attach_goal_curve(f: DataFrame, curve: DataFrame, week_col: str = "match_week") -> DataFrame:
    """Each side's curve values at the fixture's week; a miss counts 0.0."""
    c = curve.select("competition", "team", F.col("match_week").alias(week_col),
                     "goals_for", "goals_against", "goal_diff")
    out = f
    for side in ("home", "away"):
        out = out.join(
            c.withColumnsRenamed({
                "team": f"{side}_team", "goals_for": f"{side}_team_goals_for",
                "goals_against": f"{side}_team_goals_against", "goal_diff": f"{side}_team_goal_diff"}),
            ["competition", f"{side}_team", week_col], "left",
        )
    return out.fillna(0.0, subset=[f"{s}_team_{k}" for s in ("home", "away")
                                   for k in ("goals_for", "goals_against", "goal_diff")])


def attach_pair_prior(f: DataFrame, prior: DataFrame) -> DataFrame:
    """Pair prior of the ordered pair (home, away); both values are the home team's goals."""
    p = prior.select(
        "competition", F.col("team").alias("home_team"), F.col("opponent").alias("away_team"),
        F.col("home_avg_goals").alias("home_avg_h2h_goals"), F.col("away_avg_goals").alias("away_avg_h2h_goals"))
    return f.join(p, ["competition", "home_team", "away_team"], "left").fillna(
        0.0, subset=["home_avg_h2h_goals", "away_avg_h2h_goals"])


# JSON documents: one per competition.
CURVE_DOC_TYPE = (
    "map<string, map<string, struct<goals_for: double, goals_against: double, "
    "goal_diff: double, sample_size: int>>>"
)
PRIOR_DOC_TYPE = "map<string, struct<home_avg_goals: double, away_avg_goals: double>>"
PAIR_SEPARATOR = "__vs__"


def curve_documents(curve: DataFrame) -> DataFrame:
    """``(competition, doc)``: team -> week as text -> values, as one JSON text per competition.

    Built in two aggregation levels (team, then competition), so no single
    step holds more than one competition's curve.
    """
    per_team = curve.groupBy("competition", "team").agg(
        F.map_from_entries(F.collect_list(F.struct(
            F.col("match_week").cast("string"),
            F.struct(*CURVE_VALUE_COLUMNS)))).alias("weeks"))
    return per_team.groupBy("competition").agg(
        F.to_json(F.map_from_entries(F.collect_list(F.struct("team", "weeks")))).alias("doc"))


def curve_from_documents(docs: DataFrame) -> DataFrame:
    """Flatten goal-curve documents back into one row per competition, team and week."""
    parsed = docs.select("competition", F.explode(F.from_json("doc", CURVE_DOC_TYPE)).alias("team", "weeks"))
    return parsed.select(
        "competition", "team", F.explode("weeks").alias("week", "v")
    ).select(
        "competition", "team", F.col("week").cast("int").alias("match_week"),
        *[F.col(f"v.{c}").alias(c) for c in CURVE_VALUE_COLUMNS],
    )


def prior_documents(prior: DataFrame) -> DataFrame:
    """``(competition, doc)``: ``TEAM__vs__OPPONENT`` -> the two means, one JSON text per competition."""
    return prior.groupBy("competition").agg(F.to_json(F.map_from_entries(F.collect_list(F.struct(
        F.concat_ws(PAIR_SEPARATOR, "team", "opponent"),
        F.struct("home_avg_goals", "away_avg_goals"))))).alias("doc"))


def prior_from_documents(docs: DataFrame) -> DataFrame:
    """Flatten pair-prior documents back into rows, splitting keys at the first separator."""
    parsed = docs.select("competition", F.explode(F.from_json("doc", PRIOR_DOC_TYPE)).alias("pair", "v"))
    parts = F.split("pair", PAIR_SEPARATOR, 2)
    return parsed.select(
        "competition", parts[0].alias("team"), parts[1].alias("opponent"),
        F.col("v.home_avg_goals").alias("home_avg_goals"), F.col("v.away_avg_goals").alias("away_avg_goals"),
    )
