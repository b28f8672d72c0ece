"""Jobs producing the match-regime (training) features of the history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.operators import features as feat
from matchframe.operators.history import latest_seasons
from matchframe.plans.history import CLEAN_HISTORY_SQL, load_history
from matchframe.sources.storage import dataset_dir, materialize, write_new_version
from matchframe.sources.tables import read_table


def rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each side's wins, draws and losses over its last five earlier matches of the season."""
    return feat.rolling_form(load_history(spark, data_dir))


def form_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each side's last five outcomes before the match, oldest first."""
    return feat.form_sequence(load_history(spark, data_dir))


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each side's season points and goal totals before the match."""
    return feat.running_totals(load_history(spark, data_dir)).select(
        "match_id", "home_points", "away_points", "home_team_goals_for", "home_team_goals_against",
        "home_team_goal_diff", "away_team_goals_for", "away_team_goals_against", "away_team_goal_diff",
    )


def match_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each side's table position just before the match, among all the season's teams."""
    return feat.match_position(materialize(load_history(spark, data_dir)))


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last five meetings of the two teams across seasons, seen from today's home team."""
    return feat.head_to_head(load_history(spark, data_dir))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 25-feature training table.

    The clean history feeds five window and join branches, so it is
    materialised once in the checkpoint area instead of being recomputed by
    each branch.
    """
    history = materialize(load_history(spark, data_dir))
    return feat.match_features(history, read_table(spark, data_dir, "team_labels"))


def recent_features(spark: SparkSession, data_dir: str, n_seasons: int, until: str | None = None) -> DataFrame:
    """Stored features, with the ``date``, of the matches in each competition's latest ``n_seasons`` seasons.

    With ``until`` the latest season that counts is that one.
    """
    history = materialize(load_history(spark, data_dir))
    # Stored, the few seasons are known to be small, and the history is filtered in place.
    seasons = materialize(latest_seasons(history if until is None else history.filter(F.col("season") <= until), n_seasons))
    dates = history.join(seasons, ["competition", "season"], "left_semi").select("match_id", "date")
    table = feat.match_features(history, read_table(spark, data_dir, "team_labels"), seasons)
    return materialize(table.join(dates, "match_id"))


def match_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table and write it partitioned by competition and season."""
    table = feature_table(spark, data_dir)
    out = write_new_version(table, dataset_dir(spark, data_dir, "match_features"),
                            partition_by=("competition", "season"))
    stored = spark.read.schema(table.schema).parquet(out)
    return stored.select(
        "match_id", "competition", "season", "match_week", "home_team", "away_team", "result",
        *feat.FEATURE_COLUMNS,
    )


def h2h_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per competition: matches with and without an earlier meeting of the two teams."""
    h = load_history(spark, data_dir)
    h2h = feat.head_to_head(h).join(h.select("match_id", "competition"), "match_id")
    met = (F.col("h2h_home_wins") + F.col("h2h_draws") + F.col("h2h_away_wins")) > 0
    return h2h.groupBy("competition").agg(
        F.count_if(met).alias("with_meeting"), F.count_if(~met).alias("without_meeting")
    )


# SQL (DuckDB dialect) stating what the match-regime jobs return.
_SIDES_SQL = f"""
WITH h AS ({CLEAN_HISTORY_SQL}),
s AS (
  SELECT match_id, competition, season, date, 'home' AS venue, home_team AS team,
         home_goals AS gf, away_goals AS ga,
         CASE result WHEN 'H' THEN 'W' WHEN 'D' THEN 'D' WHEN 'A' THEN 'L' END AS o FROM h
  UNION ALL
  SELECT match_id, competition, season, date, 'away', away_team, away_goals, home_goals,
         CASE result WHEN 'A' THEN 'W' WHEN 'D' THEN 'D' WHEN 'H' THEN 'L' END FROM h)
"""

ROLLING_FORM_SQL = _SIDES_SQL + """,
f AS (
  SELECT match_id, venue,
         coalesce(sum(CASE WHEN o = 'W' THEN 1 ELSE 0 END) OVER w, 0) AS wf,
         coalesce(sum(CASE WHEN o = 'D' THEN 1 ELSE 0 END) OVER w, 0) AS df,
         coalesce(sum(CASE WHEN o = 'L' THEN 1 ELSE 0 END) OVER w, 0) AS lf
  FROM s
  WINDOW w AS (PARTITION BY competition, season, team ORDER BY date, match_id
               ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING))
SELECT match_id,
  CAST(max(CASE WHEN venue = 'home' THEN wf END) AS INTEGER) AS home_win_form,
  CAST(max(CASE WHEN venue = 'home' THEN df END) AS INTEGER) AS home_draw_form,
  CAST(max(CASE WHEN venue = 'home' THEN lf END) AS INTEGER) AS home_loss_form,
  CAST(max(CASE WHEN venue = 'away' THEN wf END) AS INTEGER) AS away_win_form,
  CAST(max(CASE WHEN venue = 'away' THEN df END) AS INTEGER) AS away_draw_form,
  CAST(max(CASE WHEN venue = 'away' THEN lf END) AS INTEGER) AS away_loss_form
FROM f GROUP BY match_id
"""

RUNNING_TOTALS_SQL = _SIDES_SQL + """,
f AS (
  SELECT match_id, venue,
         coalesce(sum(CASE o WHEN 'W' THEN 3 WHEN 'D' THEN 1 ELSE 0 END) OVER w, 0) AS p,
         coalesce(sum(gf) OVER w, 0) AS gf_, coalesce(sum(ga) OVER w, 0) AS ga_
  FROM s
  WINDOW w AS (PARTITION BY competition, season, team ORDER BY date, match_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
SELECT match_id,
  CAST(max(CASE WHEN venue = 'home' THEN p END) AS INTEGER) AS home_points,
  CAST(max(CASE WHEN venue = 'away' THEN p END) AS INTEGER) AS away_points,
  CAST(max(CASE WHEN venue = 'home' THEN gf_ END) AS INTEGER) AS home_team_goals_for,
  CAST(max(CASE WHEN venue = 'home' THEN ga_ END) AS INTEGER) AS home_team_goals_against,
  CAST(max(CASE WHEN venue = 'home' THEN gf_ - ga_ END) AS INTEGER) AS home_team_goal_diff,
  CAST(max(CASE WHEN venue = 'away' THEN gf_ END) AS INTEGER) AS away_team_goals_for,
  CAST(max(CASE WHEN venue = 'away' THEN ga_ END) AS INTEGER) AS away_team_goals_against,
  CAST(max(CASE WHEN venue = 'away' THEN gf_ - ga_ END) AS INTEGER) AS away_team_goal_diff
FROM f GROUP BY match_id
"""

HEAD_TO_HEAD_SQL = f"""
WITH h AS ({CLEAN_HISTORY_SQL}),
m AS (
  SELECT match_id, competition, date, home_team, away_team, result,
         home_goals, away_goals, least(home_team, away_team) AS t1, greatest(home_team, away_team) AS t2
  FROM h),
f AS (
  SELECT match_id, home_team, t1,
    count(*) OVER w AS k,
    coalesce(sum(CASE WHEN (result = 'H' AND home_team = t1) OR (result = 'A' AND away_team = t1)
                      THEN 1 ELSE 0 END) OVER w, 0) AS w1,
    coalesce(sum(CASE WHEN result = 'D' THEN 1 ELSE 0 END) OVER w, 0) AS dr,
    coalesce(sum(CASE WHEN (result = 'H' AND home_team = t2) OR (result = 'A' AND away_team = t2)
                      THEN 1 ELSE 0 END) OVER w, 0) AS w2,
    sum(CASE WHEN home_team = t1 THEN home_goals ELSE away_goals END) OVER w AS g1,
    sum(CASE WHEN home_team = t1 THEN away_goals ELSE home_goals END) OVER w AS g2
  FROM m
  WINDOW w AS (PARTITION BY competition, t1, t2 ORDER BY date, match_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING))
SELECT match_id,
  CAST(CASE WHEN home_team = t1 THEN w1 ELSE w2 END AS INTEGER) AS h2h_home_wins,
  CAST(dr AS INTEGER) AS h2h_draws,
  CAST(CASE WHEN home_team = t1 THEN w2 ELSE w1 END AS INTEGER) AS h2h_away_wins,
  CASE WHEN k = 0 THEN 0.0 WHEN home_team = t1 THEN g1 / k ELSE g2 / k END AS home_avg_h2h_goals,
  CASE WHEN k = 0 THEN 0.0 WHEN home_team = t1 THEN g2 / k ELSE g1 / k END AS away_avg_h2h_goals
FROM f
"""

H2H_COVERAGE_SQL = f"""
WITH x AS ({HEAD_TO_HEAD_SQL}), h AS ({CLEAN_HISTORY_SQL})
SELECT h.competition,
  CAST(count(*) FILTER (WHERE h2h_home_wins + h2h_draws + h2h_away_wins > 0) AS BIGINT) AS with_meeting,
  CAST(count(*) FILTER (WHERE h2h_home_wins + h2h_draws + h2h_away_wins = 0) AS BIGINT) AS without_meeting
FROM x JOIN h USING (match_id) GROUP BY h.competition
"""

MATCH_POSITION_SQL = f"""
WITH h AS ({CLEAN_HISTORY_SQL}),
s AS (SELECT match_id, competition, season, date, home_team AS team, home_goals AS gf, away_goals AS ga,
             CASE result WHEN 'H' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS p FROM h
      UNION ALL
      SELECT match_id, competition, season, date, away_team, away_goals, home_goals,
             CASE result WHEN 'A' THEN 3 WHEN 'D' THEN 1 ELSE 0 END FROM h),
r AS (SELECT DISTINCT competition, season, team FROM s),
q AS (SELECT h.match_id, h.competition, h.season, h.date, h.home_team, h.away_team, r.team
      FROM h JOIN r USING (competition, season)),
st AS (SELECT q.match_id, q.home_team, q.away_team, q.team, coalesce(sum(s.p), 0) AS p,
              coalesce(sum(s.gf - s.ga), 0) AS gd, coalesce(sum(s.gf), 0) AS gf
       FROM q LEFT JOIN s ON s.competition = q.competition AND s.season = q.season AND s.team = q.team
              AND (s.date < q.date OR (s.date = q.date AND s.match_id < q.match_id))
       GROUP BY q.match_id, q.home_team, q.away_team, q.team),
rk AS (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY p DESC, gd DESC, gf DESC, team) AS pos FROM st)
SELECT match_id, CAST(max(pos) FILTER (WHERE team = home_team) AS INTEGER) AS home_position,
       CAST(max(pos) FILTER (WHERE team = away_team) AS INTEGER) AS away_position
FROM rk GROUP BY match_id
"""

MATCH_FEATURES_SQL = f"""
WITH h AS ({CLEAN_HISTORY_SQL}), fo AS ({ROLLING_FORM_SQL}), rt AS ({RUNNING_TOTALS_SQL}),
po AS ({MATCH_POSITION_SQL}), hh AS ({HEAD_TO_HEAD_SQL})
SELECT h.match_id, h.competition, h.season, h.match_week, h.home_team, h.away_team, h.result,
  fo.home_win_form, fo.home_draw_form, fo.home_loss_form, fo.away_win_form, fo.away_draw_form, fo.away_loss_form,
  po.home_position, po.away_position, rt.home_points, rt.away_points,
  CAST(abs(po.home_position - po.away_position) AS INTEGER) AS position_gap,
  CAST(abs(rt.home_points - rt.away_points) AS INTEGER) AS points_gap,
  lh.label AS home_team_label, la.label AS away_team_label,
  hh.h2h_home_wins, hh.h2h_draws, hh.h2h_away_wins, hh.home_avg_h2h_goals, hh.away_avg_h2h_goals,
  rt.home_team_goals_for, rt.home_team_goals_against, rt.home_team_goal_diff,
  rt.away_team_goals_for, rt.away_team_goals_against, rt.away_team_goal_diff
FROM h JOIN fo USING (match_id) JOIN rt USING (match_id) JOIN po USING (match_id) JOIN hh USING (match_id)
LEFT JOIN team_labels lh ON lh.competition = h.competition AND lh.team = h.home_team
LEFT JOIN team_labels la ON la.competition = h.competition AND la.team = h.away_team
"""

FORM_SEQUENCE_SQL = _SIDES_SQL + """,
f AS (
  SELECT match_id, venue, coalesce(list(o) OVER w, []) AS form FROM s
  WINDOW w AS (PARTITION BY competition, season, team ORDER BY date, match_id
               ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING))
SELECT match_id, max(form) FILTER (WHERE venue = 'home') AS home_form,
       max(form) FILTER (WHERE venue = 'away') AS away_form
FROM f GROUP BY match_id
"""
