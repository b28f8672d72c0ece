"""Forecast jobs: forecast-regime features, rule-based recursive forecasts and tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe.operators import forecast as fc
from matchframe.operators.evaluation import accuracy_by
from matchframe.operators.forecast import replay_seasons
from matchframe.operators.priors import goal_curve, pair_prior
from matchframe.operators.standings import team_matches
from matchframe.plans.history import load_history
from matchframe.plans.live import LIVE_FIXTURES_SQL, load_live
from matchframe.plans.priors import GOAL_CURVE_SQL, PAIR_PRIOR_SQL
from matchframe.sources.storage import dataset_dir, materialize, write_new_version

FORECAST_FEATURE_OUTPUT = ["fixture_id", *fc.FORECAST_FEATURES]


def _priors(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    h = materialize(load_history(spark, data_dir))
    return goal_curve(h, 4), pair_prior(h, 4)


def forecast_features(spark: SparkSession, data_dir: str, start_week: int = 16) -> DataFrame:
    """The 25 forecast-regime features of the fixtures of ``start_week``."""
    f = load_live(spark, data_dir)
    curve, prior = _priors(spark, data_dir)
    visible = f.filter(F.col("match_week") < start_week)
    rows = f.filter(F.col("match_week") == start_week)
    return fc.week_features(f, visible, rows, curve, prior, start_week).select(*FORECAST_FEATURE_OUTPUT)


def _checkpointed(df: DataFrame) -> DataFrame:
    return materialize(df)


def recursive_forecast_rule(spark: SparkSession, data_dir: str, start_week: int = 16) -> DataFrame:
    """Forecast the rest of the live season week by week with the position rule."""
    f = load_live(spark, data_dir)
    curve, _ = _priors(spark, data_dir)
    curve = materialize(curve.filter(F.col("match_week") >= start_week))
    weeks = fc.recursive_rule_forecast(f, curve, start_week, _checkpointed)
    cols = ["fixture_id", "competition", "match_week", "home_team", "away_team",
            "home_position", "away_position", "predicted_result"]
    if not weeks:
        return f.limit(0).select(*[F.lit(None).alias(c) for c in cols])
    return reduce(DataFrame.unionByName, [w.select(*cols) for w in weeks])


def forecast_rule_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy per week of the position rule's forecasts of past seasons, each made from mid-season on.

    Writes every prediction beside its result (``rule_backtest_rows``) and the
    accuracy per competition (``rule_backtest_summary``), to set beside the
    forest's backtest.
    """
    predicted = replay_seasons(materialize(load_history(spark, data_dir)), materialize)
    out = write_new_version(predicted, dataset_dir(spark, data_dir, "rule_backtest_rows"))
    scored = spark.read.parquet(out).withColumn("actual", F.col("actual_result"))
    write_new_version(accuracy_by(scored, ["competition"]), dataset_dir(spark, data_dir, "rule_backtest_summary"))
    return accuracy_by(scored, ["competition", "season", "match_week"])


def standings_as_of(spark: SparkSession, data_dir: str, week: int = 15, top: int = 20) -> DataFrame:
    """Live table after ``week``, ties broken by that week's goal curve; top ``top`` per competition."""
    f = load_live(spark, data_dir)
    curve, _ = _priors(spark, data_dir)
    roster = f.select("competition", F.explode(F.array("home_team", "away_team")).alias("team")).distinct()
    done = f.filter((F.col("match_week") <= week) & F.col("result").isNotNull()).select(
        "competition", "season", "match_id" if "match_id" in f.columns else F.col("fixture_id").alias("match_id"),
        "home_team", "away_team", F.col("home_goals").cast("int").alias("home_goals"),
        F.col("away_goals").cast("int").alias("away_goals"), "result")
    sides = team_matches(done)
    totals = sides.groupBy("competition", "team").agg(
        F.count("*").alias("played"),
        F.count_if(F.col("outcome") == "W").alias("wins"),
        F.count_if(F.col("outcome") == "D").alias("draws"),
        F.count_if(F.col("outcome") == "L").alias("losses"),
        F.sum("points").cast("long").alias("points"),
        F.sum("goals_for").cast("long").alias("goals_for"),
        F.sum("goals_against").cast("long").alias("goals_against"),
    )
    c = curve.filter(F.col("match_week") == week).select(
        "competition", "team", F.col("goal_diff").alias("cgd"), F.col("goals_for").alias("cgf"))
    t = roster.join(totals, ["competition", "team"], "left").join(c, ["competition", "team"], "left")
    t = t.fillna(0, subset=["played", "wins", "draws", "losses", "points", "goals_for", "goals_against"]).fillna(
        0.0, subset=["cgd", "cgf"])
    w = Window.partitionBy("competition").orderBy(
        F.col("points").desc(), F.col("cgd").desc(), F.col("cgf").desc(), F.col("team").asc())
    ranked = t.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top)
    return ranked.select("competition", "rank", "team", "played", "wins", "draws", "losses", "points",
                         "goals_for", "goals_against")


# SQL (DuckDB dialect) stating what the table-after-a-week job returns.
STANDINGS_AS_OF_SQL = f"""
WITH f AS ({LIVE_FIXTURES_SQL}), c AS ({GOAL_CURVE_SQL}),
teams AS (SELECT DISTINCT competition, home_team AS team FROM f UNION SELECT DISTINCT competition, away_team FROM f),
d AS (SELECT * FROM f WHERE match_week <= 15 AND result IS NOT NULL),
s AS (SELECT competition, home_team AS team, CAST(home_goals AS INTEGER) AS gf, CAST(away_goals AS INTEGER) AS ga,
             CASE result WHEN 'H' THEN 'W' WHEN 'D' THEN 'D' WHEN 'A' THEN 'L' END AS o FROM d
      UNION ALL SELECT competition, away_team, CAST(away_goals AS INTEGER), CAST(home_goals AS INTEGER),
             CASE result WHEN 'A' THEN 'W' WHEN 'D' THEN 'D' WHEN 'H' THEN 'L' END FROM d),
t AS (SELECT competition, team, count(*) AS played, count(*) FILTER (WHERE o = 'W') AS wins,
             count(*) FILTER (WHERE o = 'D') AS draws, count(*) FILTER (WHERE o = 'L') AS losses,
             sum(CASE o WHEN 'W' THEN 3 WHEN 'D' THEN 1 WHEN 'L' THEN 0 END) AS points,
             sum(gf) AS goals_for, sum(ga) AS goals_against FROM s GROUP BY competition, team),
x AS (SELECT teams.competition, teams.team, coalesce(t.played, 0) AS played, coalesce(t.wins, 0) AS wins,
             coalesce(t.draws, 0) AS draws, coalesce(t.losses, 0) AS losses, coalesce(t.points, 0) AS points,
             coalesce(t.goals_for, 0) AS goals_for, coalesce(t.goals_against, 0) AS goals_against,
             coalesce(c.goal_diff, 0.0) AS cgd, coalesce(c.goals_for, 0.0) AS cgf
      FROM teams LEFT JOIN t USING (competition, team)
      LEFT JOIN c ON c.competition = teams.competition AND c.team = teams.team AND c.match_week = 15),
r AS (SELECT *, row_number() OVER (PARTITION BY competition ORDER BY points DESC, cgd DESC, cgf DESC, team) AS rank
      FROM x)
SELECT competition, CAST(rank AS INTEGER) AS rank, team, CAST(played AS BIGINT) AS played,
       CAST(wins AS BIGINT) AS wins, CAST(draws AS BIGINT) AS draws, CAST(losses AS BIGINT) AS losses,
       CAST(points AS BIGINT) AS points, CAST(goals_for AS BIGINT) AS goals_for,
       CAST(goals_against AS BIGINT) AS goals_against
FROM r WHERE rank <= 20
"""

FORECAST_FEATURES_SQL = f"""
WITH f AS ({LIVE_FIXTURES_SQL}), c AS ({GOAL_CURVE_SQL}), pp AS ({PAIR_PRIOR_SQL}),
vis AS (SELECT * FROM f WHERE match_week < 16 AND result IS NOT NULL),
s AS (SELECT fixture_id, competition, match_week, date_value, home_team AS team,
             CASE result WHEN 'H' THEN 'W' WHEN 'D' THEN 'D' WHEN 'A' THEN 'L' END AS o FROM vis
      UNION ALL SELECT fixture_id, competition, match_week, date_value, away_team,
             CASE result WHEN 'A' THEN 'W' WHEN 'D' THEN 'D' WHEN 'H' THEN 'L' END FROM vis),
ranked AS (SELECT *, row_number() OVER (PARTITION BY competition, team
             ORDER BY match_week DESC, date_value DESC NULLS LAST, fixture_id DESC) AS k FROM s),
ts AS (SELECT competition, team,
         sum(CASE o WHEN 'W' THEN 3 WHEN 'D' THEN 1 WHEN 'L' THEN 0 END) AS points,
         count(*) FILTER (WHERE k <= 5 AND o = 'W') AS wf, count(*) FILTER (WHERE k <= 5 AND o = 'D') AS df,
         count(*) FILTER (WHERE k <= 5 AND o = 'L') AS lf
       FROM ranked GROUP BY competition, team),
teams AS (SELECT DISTINCT competition, home_team AS team FROM f UNION SELECT DISTINCT competition, away_team FROM f),
st AS (SELECT teams.competition, teams.team, coalesce(ts.points, 0) AS points, coalesce(ts.wf, 0) AS wf,
              coalesce(ts.df, 0) AS df, coalesce(ts.lf, 0) AS lf,
              row_number() OVER (PARTITION BY teams.competition ORDER BY coalesce(ts.points, 0) DESC,
                   coalesce(c.goal_diff, 0.0) DESC, coalesce(c.goals_for, 0.0) DESC, teams.team) AS position
       FROM teams LEFT JOIN ts USING (competition, team)
       LEFT JOIN c ON c.competition = teams.competition AND c.team = teams.team AND c.match_week = 16),
mt AS (SELECT q.fixture_id, m.result AS r,
              row_number() OVER (PARTITION BY q.fixture_id
                ORDER BY m.match_week DESC, m.date_value DESC NULLS LAST, m.fixture_id DESC) AS k
       FROM f q JOIN vis m ON m.competition = q.competition AND m.season = q.season
         AND least(m.home_team, m.away_team) = least(q.home_team, q.away_team)
         AND greatest(m.home_team, m.away_team) = greatest(q.home_team, q.away_team)
       WHERE q.match_week = 16),
hh AS (SELECT fixture_id, count(*) FILTER (WHERE r = 'H') AS hw, count(*) FILTER (WHERE r = 'D') AS dr,
              count(*) FILTER (WHERE r = 'A') AS aw FROM mt WHERE k <= 5 GROUP BY fixture_id),
w AS (SELECT * FROM f WHERE match_week = 16)
SELECT w.fixture_id,
  CAST(sh.wf AS INTEGER) AS home_win_form, CAST(sh.df AS INTEGER) AS home_draw_form,
  CAST(sh.lf AS INTEGER) AS home_loss_form, CAST(sa.wf AS INTEGER) AS away_win_form,
  CAST(sa.df AS INTEGER) AS away_draw_form, CAST(sa.lf AS INTEGER) AS away_loss_form,
  CAST(sh.position AS INTEGER) AS home_position, CAST(sa.position AS INTEGER) AS away_position,
  CAST(sh.points AS INTEGER) AS home_points, CAST(sa.points AS INTEGER) AS away_points,
  CAST(abs(sh.position - sa.position) AS INTEGER) AS position_gap,
  CAST(abs(sh.points - sa.points) AS INTEGER) AS points_gap,
  CAST(coalesce(w.home_team_label, 0) AS INTEGER) AS home_team_label,
  CAST(coalesce(w.away_team_label, 0) AS INTEGER) AS away_team_label,
  CAST(coalesce(hh.hw, 0) AS INTEGER) AS h2h_home_wins, CAST(coalesce(hh.dr, 0) AS INTEGER) AS h2h_draws,
  CAST(coalesce(hh.aw, 0) AS INTEGER) AS h2h_away_wins,
  coalesce(pp.home_avg_goals, 0.0) AS home_avg_h2h_goals, coalesce(pp.away_avg_goals, 0.0) AS away_avg_h2h_goals,
  coalesce(ch.goals_for, 0.0) AS home_team_goals_for, coalesce(ch.goals_against, 0.0) AS home_team_goals_against,
  coalesce(ch.goal_diff, 0.0) AS home_team_goal_diff,
  coalesce(ca.goals_for, 0.0) AS away_team_goals_for, coalesce(ca.goals_against, 0.0) AS away_team_goals_against,
  coalesce(ca.goal_diff, 0.0) AS away_team_goal_diff
FROM w
JOIN st sh ON sh.competition = w.competition AND sh.team = w.home_team
JOIN st sa ON sa.competition = w.competition AND sa.team = w.away_team
LEFT JOIN hh ON hh.fixture_id = w.fixture_id
LEFT JOIN pp ON pp.competition = w.competition AND pp.team = w.home_team AND pp.opponent = w.away_team
LEFT JOIN c ch ON ch.competition = w.competition AND ch.team = w.home_team AND ch.match_week = 16
LEFT JOIN c ca ON ca.competition = w.competition AND ca.team = w.away_team AND ca.match_week = 16
"""


def _unrolled_rule_forecast_sql(start_week: int = 16, last_week: int = 80) -> str:
    """The recursive rule forecast written out week by week (weeks without fixtures change nothing)."""
    def points_of(pred: str) -> str:
        return (f"SELECT competition, team, sum(x) AS dp FROM ("
                f"SELECT competition, home_team AS team, CASE pr WHEN 'H' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS x "
                f"FROM {pred} UNION ALL SELECT competition, away_team, "
                f"CASE pr WHEN 'A' THEN 3 WHEN 'D' THEN 1 ELSE 0 END FROM {pred}) GROUP BY competition, team")

    ctes = [
        f"f AS MATERIALIZED ({LIVE_FIXTURES_SQL})",
        f"c AS MATERIALIZED ({GOAL_CURVE_SQL})",
        "teams AS MATERIALIZED (SELECT DISTINCT competition, home_team AS team FROM f "
        "UNION SELECT DISTINCT competition, away_team FROM f)",
        f"known AS MATERIALIZED (SELECT * FROM f WHERE match_week < {start_week} AND result IS NOT NULL)",
        f"p{start_week} AS MATERIALIZED (SELECT t.competition, t.team, coalesce(k.points, 0) AS points FROM teams t "
        "LEFT JOIN (SELECT competition, team, sum(x) AS points FROM ("
        "SELECT competition, home_team AS team, CASE result WHEN 'H' THEN 3 WHEN 'D' THEN 1 WHEN 'A' THEN 0 END AS x "
        "FROM known UNION ALL SELECT competition, away_team, "
        "CASE result WHEN 'A' THEN 3 WHEN 'D' THEN 1 WHEN 'H' THEN 0 END FROM known) "
        "GROUP BY competition, team) k USING (competition, team))",
    ]
    for w in range(start_week, last_week + 1):
        ctes.append(
            f"pos{w} AS MATERIALIZED (SELECT p.competition, p.team, row_number() OVER (PARTITION BY p.competition "
            f"ORDER BY p.points DESC, coalesce(c.goal_diff, 0.0) DESC, coalesce(c.goals_for, 0.0) DESC, p.team) "
            f"AS position FROM p{w} p LEFT JOIN c ON c.competition = p.competition AND c.team = p.team "
            f"AND c.match_week = {w})")
        ctes.append(
            f"pred{w} AS MATERIALIZED (SELECT f.fixture_id, f.competition, f.match_week, f.home_team, f.away_team, "
            f"CAST(ph.position AS INTEGER) AS hp, CAST(pa.position AS INTEGER) AS ap, "
            f"CASE WHEN abs(ph.position - pa.position) <= 1 THEN 'D' WHEN ph.position < pa.position THEN 'H' "
            f"ELSE 'A' END AS pr FROM f JOIN pos{w} ph ON ph.competition = f.competition AND ph.team = f.home_team "
            f"JOIN pos{w} pa ON pa.competition = f.competition AND pa.team = f.away_team "
            f"WHERE f.match_week = {w})")
        if w < last_week:
            ctes.append(
                f"p{w + 1} AS MATERIALIZED (SELECT p.competition, p.team, p.points + coalesce(d.dp, 0) AS points "
                f"FROM p{w} p LEFT JOIN ({points_of(f'pred{w}')}) d USING (competition, team))")
    body = " UNION ALL ".join(f"SELECT * FROM pred{w}" for w in range(start_week, last_week + 1))
    return (
        "WITH " + ",\n".join(ctes)
        + f"\nSELECT fixture_id, competition, match_week, home_team, away_team, hp AS home_position, "
          f"ap AS away_position, pr AS predicted_result FROM ({body})"
    )


RECURSIVE_RULE_FORECAST_SQL = _unrolled_rule_forecast_sql()
