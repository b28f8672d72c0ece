"""Jobs computing, storing and attaching the historical priors."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe.operators import priors as pr
from matchframe.operators.features import side_state
from matchframe.operators.history import latest_season
from matchframe.plans.history import CLEAN_HISTORY_SQL, load_history
from matchframe.plans.live import LIVE_FIXTURES_SQL, load_live
from matchframe.sources.documents import read_documents, stored_competitions, write_documents
from matchframe.sources.storage import dataset_dir, materialize

CURVE_COLUMNS = ["competition", "team", "match_week", "goals_for", "goals_against", "goal_diff", "sample_size"]


def goal_curve(spark: SparkSession, data_dir: str, n_seasons: int = 4, weeks: int | None = None) -> DataFrame:
    """Mean cumulative goals per team and week over each competition's latest seasons."""
    return pr.goal_curve(materialize(load_history(spark, data_dir)), n_seasons, weeks)


def pair_prior(spark: SparkSession, data_dir: str, n_seasons: int = 4, up_to_date=None) -> DataFrame:
    """Mean goals of each team against each opponent at home and away, recent seasons."""
    return pr.pair_prior(materialize(load_history(spark, data_dir)), n_seasons, up_to_date)


def _store_missing(spark: SparkSession, path: str, docs: DataFrame) -> None:
    """Append documents of competitions not yet stored under ``path``; stored ones stay as they are."""
    if stored_competitions(spark, path):
        have = read_documents(spark, path).select("competition").distinct()
        docs = docs.join(have, "competition", "left_anti")
        write_documents(docs, path, mode="append")
    else:
        write_documents(docs, path, mode="append")


def build_historical_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store each competition's goal curve and pair prior, once.

    Competitions whose documents are already stored are skipped and their
    stored rows returned unchanged. Returns the stored goal-curve rows.
    """
    h = materialize(load_history(spark, data_dir))
    base = dataset_dir(spark, data_dir, "priors")
    _store_missing(spark, f"{base}/goal_curve", pr.curve_documents(pr.goal_curve(h, 4)))
    _store_missing(spark, f"{base}/pair_prior", pr.prior_documents(pr.pair_prior(h, 4)))
    return pr.curve_from_documents(read_documents(spark, f"{base}/goal_curve")).select(*CURVE_COLUMNS)


def stored_pair_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair prior rows as stored by :func:`build_historical_priors` (built when absent)."""
    build_historical_priors(spark, data_dir)
    base = dataset_dir(spark, data_dir, "priors")
    return pr.prior_from_documents(read_documents(spark, f"{base}/pair_prior"))


def goal_curve_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the goal curve as one document per competition and read it back as rows."""
    path = f"{dataset_dir(spark, data_dir, 'goal_curve_json')}/{uuid.uuid4().hex}"
    write_documents(pr.curve_documents(goal_curve(spark, data_dir)), path)
    return pr.curve_from_documents(read_documents(spark, path)).select(*CURVE_COLUMNS)


def pair_prior_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pair prior as one document per competition and read it back as rows."""
    path = f"{dataset_dir(spark, data_dir, 'pair_prior_json')}/{uuid.uuid4().hex}"
    write_documents(pr.prior_documents(pair_prior(spark, data_dir)), path)
    return pr.prior_from_documents(read_documents(spark, path))


def attach_goal_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each live fixture's curve values for both sides at its week; misses count zero."""
    f = load_live(spark, data_dir).select("fixture_id", "competition", "match_week", "home_team", "away_team")
    out = pr.attach_goal_curve(f, goal_curve(spark, data_dir))
    return out.select(
        "fixture_id", "home_team_goals_for", "home_team_goals_against", "home_team_goal_diff",
        "away_team_goals_for", "away_team_goals_against", "away_team_goal_diff")


def attach_pair_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each live fixture's pair prior for (home, away); misses count zero."""
    f = load_live(spark, data_dir).select("fixture_id", "competition", "home_team", "away_team")
    return pr.attach_pair_prior(f, pair_prior(spark, data_dir)).select(
        "fixture_id", "home_avg_h2h_goals", "away_avg_h2h_goals")


def carried_goals(history: DataFrame) -> DataFrame:
    """Per competition and team: pre-match goal totals at its first match of the last week
    of the competition's latest season."""
    last = latest_season(history).select("competition", "season")
    season = history.join(last, ["competition", "season"], "left_semi")
    state = side_state(season)
    top = Window.partitionBy("competition")
    weeks = season.select("match_id", "match_week")
    state = state.join(weeks, "match_id").withColumn("top", F.max("match_week").over(top))
    at_top = state.filter(F.col("match_week") == F.col("top"))
    return at_top.groupBy("competition", "team").agg(
        F.min_by(F.struct("goals_for", "goals_against", "goal_diff"), "match_id").alias("g")
    ).select("competition", "team", "g.*")


def carry_forward_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed each live fixture's goal totals from the previous season's last week."""
    f = load_live(spark, data_dir).select("fixture_id", "competition", "home_team", "away_team")
    carried = carried_goals(load_history(spark, data_dir))
    out = f
    for side in ("home", "away"):
        out = out.join(carried.withColumnsRenamed({
            "team": f"{side}_team", "goals_for": f"{side}_team_goals_for",
            "goals_against": f"{side}_team_goals_against", "goal_diff": f"{side}_team_goal_diff"}),
            ["competition", f"{side}_team"], "left")
    cols = [f"{s}_team_{k}" for s in ("home", "away") for k in ("goals_for", "goals_against", "goal_diff")]
    return out.select(
        "fixture_id", *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in cols],
        F.lit(0.0).alias("home_avg_h2h_goals"), F.lit(0.0).alias("away_avg_h2h_goals"),
    )


# SQL (DuckDB dialect) stating what the prior jobs return.
_KEPT_SQL = f"""
h AS ({CLEAN_HISTORY_SQL}),
k AS (SELECT competition, season FROM (SELECT DISTINCT competition, season FROM h)
      QUALIFY row_number() OVER (PARTITION BY competition ORDER BY season DESC) <= 4),
kept AS (SELECT h.* FROM h JOIN k USING (competition, season))
"""

GOAL_CURVE_SQL = f"""
WITH {_KEPT_SQL},
s AS (SELECT competition, season, home_team AS team, match_week, home_goals AS gf, away_goals AS ga FROM kept
      UNION ALL SELECT competition, season, away_team, match_week, away_goals, home_goals FROM kept),
horizon AS (SELECT competition, max(match_week) AS weeks FROM h GROUP BY competition),
grid AS (SELECT DISTINCT s.competition, s.team, w.week AS match_week
         FROM s JOIN horizon USING (competition), range(1, 1000) AS w(week)
         WHERE w.week <= horizon.weeks),
per AS (SELECT g.competition, g.team, g.match_week, s.season, sum(s.gf) AS cgf, sum(s.ga) AS cga
        FROM grid g JOIN s ON s.competition = g.competition AND s.team = g.team AND s.match_week <= g.match_week
        GROUP BY g.competition, g.team, g.match_week, s.season),
a AS (SELECT g.competition, g.team, g.match_week, avg(per.cgf) AS gf, avg(per.cga) AS ga, count(per.season) AS n
      FROM grid g LEFT JOIN per USING (competition, team, match_week)
      GROUP BY g.competition, g.team, g.match_week)
SELECT competition, team, CAST(match_week AS INTEGER) AS match_week,
       round_even(coalesce(gf, 0.0), 2) AS goals_for, round_even(coalesce(ga, 0.0), 2) AS goals_against,
       round_even(coalesce(gf, 0.0) - coalesce(ga, 0.0), 2) AS goal_diff, CAST(n AS INTEGER) AS sample_size
FROM a
"""

PAIR_PRIOR_SQL = f"""
WITH {_KEPT_SQL},
s AS (SELECT competition, home_team AS team, away_team AS opponent, 'home' AS venue, home_goals AS g FROM kept
      UNION ALL SELECT competition, away_team, home_team, 'away', away_goals FROM kept)
SELECT competition, team, opponent,
       coalesce(avg(g) FILTER (WHERE venue = 'home'), 0.0) AS home_avg_goals,
       coalesce(avg(g) FILTER (WHERE venue = 'away'), 0.0) AS away_avg_goals
FROM s GROUP BY competition, team, opponent
"""

ATTACH_GOAL_CURVE_SQL = f"""
WITH f AS ({LIVE_FIXTURES_SQL}), c AS ({GOAL_CURVE_SQL})
SELECT f.fixture_id,
       coalesce(ch.goals_for, 0.0) AS home_team_goals_for, coalesce(ch.goals_against, 0.0) AS home_team_goals_against,
       coalesce(ch.goal_diff, 0.0) AS home_team_goal_diff,
       coalesce(ca.goals_for, 0.0) AS away_team_goals_for, coalesce(ca.goals_against, 0.0) AS away_team_goals_against,
       coalesce(ca.goal_diff, 0.0) AS away_team_goal_diff
FROM f LEFT JOIN c ch ON ch.competition = f.competition AND ch.team = f.home_team AND ch.match_week = f.match_week
       LEFT JOIN c ca ON ca.competition = f.competition AND ca.team = f.away_team AND ca.match_week = f.match_week
"""

ATTACH_PAIR_PRIOR_SQL = f"""
WITH f AS ({LIVE_FIXTURES_SQL}), p AS ({PAIR_PRIOR_SQL})
SELECT f.fixture_id, coalesce(p.home_avg_goals, 0.0) AS home_avg_h2h_goals,
       coalesce(p.away_avg_goals, 0.0) AS away_avg_h2h_goals
FROM f LEFT JOIN p ON p.competition = f.competition AND p.team = f.home_team AND p.opponent = f.away_team
"""

CARRY_FORWARD_GOALS_SQL = f"""
WITH h AS ({CLEAN_HISTORY_SQL}), f AS ({LIVE_FIXTURES_SQL}),
l AS (SELECT competition, max(season) AS season FROM h GROUP BY competition),
ls AS (SELECT h.* FROM h JOIN l USING (competition, season)),
top AS (SELECT competition, max(match_week) AS w FROM ls GROUP BY competition),
s AS (SELECT match_id, competition, season, date, home_team AS team, home_goals AS gf, away_goals AS ga FROM ls
      UNION ALL SELECT match_id, competition, season, date, away_team, away_goals, home_goals FROM ls),
pre AS (SELECT match_id, competition, team,
               coalesce(sum(gf) OVER w, 0) AS gf_, coalesce(sum(ga) OVER w, 0) AS ga_
        FROM s WINDOW w AS (PARTITION BY competition, season, team ORDER BY date, match_id
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
c AS (SELECT pre.competition, pre.team, arg_min(pre.gf_, pre.match_id) AS gf, arg_min(pre.ga_, pre.match_id) AS ga
      FROM pre JOIN ls USING (match_id) JOIN top ON top.competition = ls.competition AND ls.match_week = top.w
      GROUP BY pre.competition, pre.team)
SELECT f.fixture_id,
  CAST(coalesce(ch.gf, 0) AS INTEGER) AS home_team_goals_for,
  CAST(coalesce(ch.ga, 0) AS INTEGER) AS home_team_goals_against,
  CAST(coalesce(ch.gf - ch.ga, 0) AS INTEGER) AS home_team_goal_diff,
  CAST(coalesce(ca.gf, 0) AS INTEGER) AS away_team_goals_for,
  CAST(coalesce(ca.ga, 0) AS INTEGER) AS away_team_goals_against,
  CAST(coalesce(ca.gf - ca.ga, 0) AS INTEGER) AS away_team_goal_diff,
  0.0 AS home_avg_h2h_goals, 0.0 AS away_avg_h2h_goals
FROM f LEFT JOIN c ch ON ch.competition = f.competition AND ch.team = f.home_team
       LEFT JOIN c ca ON ca.competition = f.competition AND ca.team = f.away_team
"""
