"""Jobs over the live season's fixture list (weekly regime)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchframe.functions import parse_fixture_date, render_date, result_from_goals
from matchframe.operators import live
from matchframe.sources.storage import dataset_dir, write_new_version
from matchframe.sources.tables import read_stored, read_table


def load_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """The canonical live fixture list ``F`` (lazy)."""
    return live.live_fixtures(read_table(spark, data_dir, "fixtures"), read_table(spark, data_dir, "team_aliases"))


def canonical_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixture names trimmed and mapped through the alias table, with match flags."""
    named = live.canonical_names(read_table(spark, data_dir, "fixtures"), read_table(spark, data_dir, "team_aliases"))
    return named.select("fixture_id", "home_team", "away_team", "home_mapped", "away_mapped")


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    named = live.canonical_names(read_table(spark, data_dir, "fixtures"), read_table(spark, data_dir, "team_aliases"))
    labels = read_table(spark, data_dir, "team_labels").select("competition", "team", "label")
    out = named.drop("home_team_label", "away_team_label")
    for side in ("home", "away"):
        out = out.join(
            labels.withColumnsRenamed({"team": f"{side}_team", "label": f"{side}_team_label"}),
            ["competition", f"{side}_team"], "left")
    return out


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each side's label by exact canonical name; stored labels are ignored."""
    return _labelled(spark, data_dir).select(
        "fixture_id", "home_team", "away_team", "home_team_label", "away_team_label")


def unmapped_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live-season teams (canonical names) with no label."""
    named = live.canonical_names(read_table(spark, data_dir, "fixtures"), read_table(spark, data_dir, "team_aliases"))
    teams = named.select("competition", F.explode(F.array("home_team", "away_team")).alias("team")).distinct()
    labels = read_table(spark, data_dir, "team_labels").select("competition", "team")
    return teams.join(labels, ["competition", "team"], "left_anti")


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixture dates parsed from the accepted formats and rendered as yyyy/MM/dd."""
    fx = read_table(spark, data_dir, "fixtures")
    d = parse_fixture_date("date")
    return fx.select("fixture_id", d.alias("date_value"), render_date(d).alias("date_text"))


def derive_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Result letter from the goals, and the weekly refresh of the stored result."""
    fx = read_table(spark, data_dir, "fixtures")
    derived = result_from_goals("home_goals", "away_goals")
    both = F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()
    return fx.select(
        "fixture_id", derived.alias("derived_result"),
        F.when(both, derived).otherwise(F.col("result")).alias("refreshed_result"),
    )


# Columns the weekly feature job expects, with their types, in table order.
EXPECTED_FEATURE_COLUMNS: list[tuple[str, T.DataType]] = [
    *[(c, T.IntegerType()) for c in (
        "home_win_form", "home_draw_form", "home_loss_form", "away_win_form", "away_draw_form", "away_loss_form",
        "home_position", "away_position", "home_points", "away_points", "position_gap", "points_gap",
        "h2h_home_wins", "h2h_draws", "h2h_away_wins")],
    ("home_avg_h2h_goals", T.DoubleType()), ("away_avg_h2h_goals", T.DoubleType()),
    *[(c, T.IntegerType()) for c in (
        "home_team_goals_for", "home_team_goals_against", "home_team_goal_diff",
        "away_team_goals_for", "away_team_goals_against", "away_team_goal_diff")],
]


def conform(df: DataFrame, expected: list[tuple[str, T.DataType]] = EXPECTED_FEATURE_COLUMNS) -> DataFrame:
    """Add each expected column the table lacks as a typed null; keep everything else."""
    missing = {n: F.lit(None).cast(t) for n, t in expected if n not in df.columns}
    return df.withColumns(missing) if missing else df


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fixture table with every expected feature column, absent ones as typed nulls."""
    return conform(read_stored(spark, data_dir, "fixtures"))


# Goal and label feature columns whose presence the audit reports, in report order.
AUDITED_COLUMNS = [
    "home_team_goals_for", "home_team_goals_against", "home_team_goal_diff",
    "away_team_goals_for", "away_team_goals_against", "away_team_goal_diff",
    "home_avg_h2h_goals", "away_avg_h2h_goals", "home_team_label", "away_team_label",
]


def audit_columns(df: DataFrame, columns: list[str] = AUDITED_COLUMNS) -> DataFrame:
    """Per competition and audited column: present, rows and missing values, in one pass."""
    present = [c for c in columns if c in df.columns]
    counts = df.groupBy("competition").agg(
        F.count("*").alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"m_{i}") for i, c in enumerate(columns) if c in present],
    )
    entries = [
        F.struct(
            F.lit(c).alias("column_name"), F.lit(i).alias("ord"), F.lit(c in present).alias("present"),
            (F.col(f"m_{i}") if c in present else F.col("rows")).alias("missing"),
        )
        for i, c in enumerate(columns)
    ]
    return counts.select("competition", "rows", F.inline(F.array(*entries))).select(
        "competition", "column_name", "present", "rows", "missing"
    )


def feature_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence and missing counts of the goal and label feature columns per competition."""
    return audit_columns(read_stored(spark, data_dir, "fixtures"))


WEEKLY_STATE_COLUMNS = [
    "fixture_id", "home_win_form", "home_draw_form", "home_loss_form", "away_win_form", "away_draw_form",
    "away_loss_form", "home_points", "away_points", "home_team_goals_for", "home_team_goals_against",
    "home_team_goal_diff", "away_team_goals_for", "away_team_goals_against", "away_team_goal_diff",
]


def weekly_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fixture's form, points and goal totals of both teams at the start of its week."""
    return live.weekly_state(load_live(spark, data_dir)).select(*WEEKLY_STATE_COLUMNS)


def weekly_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table position of every team at the start of every week, idle teams included."""
    return live.weekly_position(load_live(spark, data_dir))


def weekly_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last five played meetings of each fixture's pair earlier in the season, by venue."""
    return live.weekly_head_to_head(load_live(spark, data_dir))


REFRESH_COLUMNS = ["fixture_id", "competition", "match_week", "home_team", "away_team", "result",
                   *live.WEEKLY_FEATURE_COLUMNS]


def weekly_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live fixtures with refreshed results and the 25 weekly features (lazy)."""
    return live.weekly_features(load_live(spark, data_dir))


def refresh_weekly_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly rerun: refreshed results and the 25 features, written as a new fixture table.

    The table goes to a new version folder, never over its input, with dates
    rendered as ``yyyy/MM/dd``.
    """
    table = weekly_feature_table(spark, data_dir)
    out = live.render_fixture_dates(table).drop("played", "date_value")
    path = write_new_version(out, dataset_dir(spark, data_dir, "weekly_fixtures"))
    return spark.read.parquet(path).select(*REFRESH_COLUMNS)


def feature_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute position and points gaps of each live fixture."""
    return weekly_feature_table(spark, data_dir).select("fixture_id", "position_gap", "points_gap")


# SQL (DuckDB dialect) stating what the result refresh returns.
DERIVE_RESULT_SQL = """
SELECT fixture_id,
       CASE WHEN home_goals > away_goals THEN 'H' WHEN home_goals < away_goals THEN 'A'
            WHEN home_goals = away_goals THEN 'D' END AS derived_result,
       CASE WHEN home_goals IS NOT NULL AND away_goals IS NOT NULL THEN
            CASE WHEN home_goals > away_goals THEN 'H' WHEN home_goals < away_goals THEN 'A' ELSE 'D' END
            ELSE result END AS refreshed_result
FROM fixtures
"""

CANONICAL_TEAMS_SQL = r"""
WITH a AS (SELECT competition, alias, min(team) AS team FROM team_aliases GROUP BY competition, alias),
f AS (SELECT fixture_id, competition, regexp_replace(home_team, '^\s+|\s+$', '', 'g') AS h,
             regexp_replace(away_team, '^\s+|\s+$', '', 'g') AS w FROM fixtures)
SELECT f.fixture_id, coalesce(ah.team, f.h) AS home_team, coalesce(aw.team, f.w) AS away_team,
       ah.team IS NOT NULL AS home_mapped, aw.team IS NOT NULL AS away_mapped
FROM f LEFT JOIN a ah ON ah.competition = f.competition AND ah.alias = f.h
       LEFT JOIN a aw ON aw.competition = f.competition AND aw.alias = f.w
"""

NORMALIZE_DATES_SQL = r"""
WITH d AS (
  SELECT fixture_id, CAST(coalesce(
           try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%Y/%m/%d'),
           try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d'),
           try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%d/%m/%Y')) AS DATE) AS date_value
  FROM fixtures)
SELECT fixture_id, date_value, strftime(date_value, '%Y/%m/%d') AS date_text FROM d
"""

# The canonical live fixture list F in SQL: trimmed names through the alias map, one row per key.
LIVE_FIXTURES_SQL = r"""
WITH a AS (SELECT competition, alias, min(team) AS team FROM team_aliases GROUP BY competition, alias),
t AS (SELECT *, regexp_replace(home_team, '^\s+|\s+$', '', 'g') AS h0,
             regexp_replace(away_team, '^\s+|\s+$', '', 'g') AS a0 FROM fixtures),
n AS (
  SELECT t.fixture_id, t.competition, t.season, t.match_week, t.date,
         coalesce(ah.team, t.h0) AS home_team, coalesce(aw.team, t.a0) AS away_team,
         t.home_goals, t.away_goals, t.result AS stored_result, t.home_team_label, t.away_team_label
  FROM t LEFT JOIN a ah ON ah.competition = t.competition AND ah.alias = t.h0
         LEFT JOIN a aw ON aw.competition = t.competition AND aw.alias = t.a0
  WHERE t.match_week IS NOT NULL),
d AS (SELECT * FROM n QUALIFY row_number() OVER (
        PARTITION BY competition, season, match_week, home_team, away_team ORDER BY fixture_id) = 1)
SELECT *, home_goals IS NOT NULL AND away_goals IS NOT NULL AS played,
  CASE WHEN home_goals IS NOT NULL AND away_goals IS NOT NULL THEN
       CASE WHEN home_goals > away_goals THEN 'H' WHEN home_goals < away_goals THEN 'A' ELSE 'D' END
       ELSE stored_result END AS result,
  CAST(coalesce(try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%Y/%m/%d'),
                try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d'),
                try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%d/%m/%Y')) AS DATE) AS date_value
FROM d
"""

# Played fixtures from each side's point of view.
_LIVE_SIDES_SQL = f"""
f AS ({LIVE_FIXTURES_SQL}),
s AS (
  SELECT fixture_id, competition, season, match_week, date_value, home_team AS team,
         CAST(home_goals AS INTEGER) AS gf, CAST(away_goals AS INTEGER) AS ga FROM f WHERE played
  UNION ALL
  SELECT fixture_id, competition, season, match_week, date_value, away_team,
         CAST(away_goals AS INTEGER), CAST(home_goals AS INTEGER) FROM f WHERE played)
"""

WEEKLY_POSITION_SQL = f"""
WITH {_LIVE_SIDES_SQL},
teams AS (SELECT DISTINCT competition, home_team AS team FROM f UNION SELECT DISTINCT competition, away_team FROM f),
weeks AS (SELECT DISTINCT competition, match_week FROM f),
g AS (
  SELECT t.competition, w.match_week, t.team,
         coalesce(sum(CASE WHEN s.gf > s.ga THEN 3 WHEN s.gf = s.ga THEN 1 ELSE 0 END), 0) AS points,
         coalesce(sum(s.gf - s.ga), 0) AS goal_diff, coalesce(sum(s.gf), 0) AS goals_for
  FROM teams t JOIN weeks w ON w.competition = t.competition
  LEFT JOIN s ON s.competition = t.competition AND s.team = t.team AND s.match_week < w.match_week
  GROUP BY t.competition, w.match_week, t.team)
SELECT competition, match_week, team,
       CAST(row_number() OVER (PARTITION BY competition, match_week
            ORDER BY points DESC, goal_diff DESC, goals_for DESC, team) AS INTEGER) AS position,
       CAST(points AS INTEGER) AS points, CAST(goal_diff AS INTEGER) AS goal_diff,
       CAST(goals_for AS INTEGER) AS goals_for
FROM g
"""

WEEKLY_STATE_SQL = f"""
WITH {_LIVE_SIDES_SQL},
q AS (SELECT fixture_id, competition, season, match_week, 'home' AS side, home_team AS team FROM f
      UNION ALL SELECT fixture_id, competition, season, match_week, 'away', away_team FROM f),
v AS (
  SELECT q.fixture_id, q.side, s.gf, s.ga,
         CASE WHEN s.gf > s.ga THEN 'W' WHEN s.gf = s.ga THEN 'D' ELSE 'L' END AS o,
         row_number() OVER (PARTITION BY q.fixture_id, q.side
              ORDER BY s.match_week DESC, s.date_value DESC NULLS LAST, s.fixture_id DESC) AS k
  FROM q JOIN s ON s.competition = q.competition AND s.season = q.season AND s.team = q.team
              AND s.match_week < q.match_week),
a AS (
  SELECT q.fixture_id, q.side,
    coalesce(count(*) FILTER (WHERE v.k <= 5 AND v.o = 'W'), 0) AS wf,
    coalesce(count(*) FILTER (WHERE v.k <= 5 AND v.o = 'D'), 0) AS df,
    coalesce(count(*) FILTER (WHERE v.k <= 5 AND v.o = 'L'), 0) AS lf,
    coalesce(sum(CASE v.o WHEN 'W' THEN 3 WHEN 'D' THEN 1 WHEN 'L' THEN 0 END), 0) AS p,
    coalesce(sum(v.gf), 0) AS gf, coalesce(sum(v.ga), 0) AS ga
  FROM q LEFT JOIN v ON v.fixture_id = q.fixture_id AND v.side = q.side
  GROUP BY q.fixture_id, q.side)
SELECT fixture_id,
  CAST(max(wf) FILTER (WHERE side = 'home') AS INTEGER) AS home_win_form,
  CAST(max(df) FILTER (WHERE side = 'home') AS INTEGER) AS home_draw_form,
  CAST(max(lf) FILTER (WHERE side = 'home') AS INTEGER) AS home_loss_form,
  CAST(max(wf) FILTER (WHERE side = 'away') AS INTEGER) AS away_win_form,
  CAST(max(df) FILTER (WHERE side = 'away') AS INTEGER) AS away_draw_form,
  CAST(max(lf) FILTER (WHERE side = 'away') AS INTEGER) AS away_loss_form,
  CAST(max(p) FILTER (WHERE side = 'home') AS INTEGER) AS home_points,
  CAST(max(p) FILTER (WHERE side = 'away') AS INTEGER) AS away_points,
  CAST(max(gf) FILTER (WHERE side = 'home') AS INTEGER) AS home_team_goals_for,
  CAST(max(ga) FILTER (WHERE side = 'home') AS INTEGER) AS home_team_goals_against,
  CAST(max(gf - ga) FILTER (WHERE side = 'home') AS INTEGER) AS home_team_goal_diff,
  CAST(max(gf) FILTER (WHERE side = 'away') AS INTEGER) AS away_team_goals_for,
  CAST(max(ga) FILTER (WHERE side = 'away') AS INTEGER) AS away_team_goals_against,
  CAST(max(gf - ga) FILTER (WHERE side = 'away') AS INTEGER) AS away_team_goal_diff
FROM a GROUP BY fixture_id
"""

WEEKLY_HEAD_TO_HEAD_SQL = f"""
WITH f AS ({LIVE_FIXTURES_SQL}),
v AS (
  SELECT q.fixture_id, m.home_goals, m.away_goals,
         CASE WHEN m.home_goals > m.away_goals THEN 'H' WHEN m.home_goals < m.away_goals THEN 'A' ELSE 'D' END AS r,
         row_number() OVER (PARTITION BY q.fixture_id
              ORDER BY m.match_week DESC, m.date_value DESC NULLS LAST, m.fixture_id DESC) AS k
  FROM f q JOIN f m ON m.competition = q.competition AND m.season = q.season AND m.played
    AND least(m.home_team, m.away_team) = least(q.home_team, q.away_team)
    AND greatest(m.home_team, m.away_team) = greatest(q.home_team, q.away_team)
    AND m.match_week < q.match_week),
a AS (
  SELECT f.fixture_id,
    count(v.r) FILTER (WHERE v.r = 'H') AS hw, count(v.r) FILTER (WHERE v.r = 'D') AS dr,
    count(v.r) FILTER (WHERE v.r = 'A') AS aw, count(v.r) AS n,
    sum(v.home_goals) AS hg, sum(v.away_goals) AS ag
  FROM f LEFT JOIN v ON v.fixture_id = f.fixture_id AND v.k <= 5
  GROUP BY f.fixture_id)
SELECT fixture_id, CAST(hw AS INTEGER) AS h2h_home_wins, CAST(dr AS INTEGER) AS h2h_draws,
       CAST(aw AS INTEGER) AS h2h_away_wins,
       CASE WHEN n = 0 THEN 0.0 ELSE hg / n END AS home_avg_h2h_goals,
       CASE WHEN n = 0 THEN 0.0 ELSE ag / n END AS away_avg_h2h_goals
FROM a
"""

UNMAPPED_TEAMS_SQL = f"""
WITH n AS ({CANONICAL_TEAMS_SQL}), f AS (SELECT fixture_id, competition FROM fixtures),
t AS (SELECT DISTINCT f.competition, n.home_team AS team FROM n JOIN f USING (fixture_id)
      UNION SELECT DISTINCT f.competition, n.away_team FROM n JOIN f USING (fixture_id))
SELECT competition, team FROM t
WHERE NOT EXISTS (SELECT 1 FROM team_labels l WHERE l.competition = t.competition AND l.team = t.team)
"""

REFRESH_WEEKLY_FEATURES_SQL = f"""
WITH f AS ({LIVE_FIXTURES_SQL}), st AS ({WEEKLY_STATE_SQL}), po AS ({WEEKLY_POSITION_SQL}),
hh AS ({WEEKLY_HEAD_TO_HEAD_SQL})
SELECT f.fixture_id, f.competition, f.match_week, f.home_team, f.away_team, f.result,
  st.home_win_form, st.home_draw_form, st.home_loss_form, st.away_win_form, st.away_draw_form, st.away_loss_form,
  ph.position AS home_position, pa.position AS away_position, st.home_points, st.away_points,
  CAST(abs(ph.position - pa.position) AS INTEGER) AS position_gap,
  CAST(abs(st.home_points - st.away_points) AS INTEGER) AS points_gap,
  f.home_team_label, f.away_team_label,
  hh.h2h_home_wins, hh.h2h_draws, hh.h2h_away_wins, hh.home_avg_h2h_goals, hh.away_avg_h2h_goals,
  st.home_team_goals_for, st.home_team_goals_against, st.home_team_goal_diff,
  st.away_team_goals_for, st.away_team_goals_against, st.away_team_goal_diff
FROM f JOIN st USING (fixture_id) JOIN hh USING (fixture_id)
JOIN po ph ON ph.competition = f.competition AND ph.match_week = f.match_week AND ph.team = f.home_team
JOIN po pa ON pa.competition = f.competition AND pa.match_week = f.match_week AND pa.team = f.away_team
"""

FEATURE_GAPS_SQL = f"""
SELECT fixture_id, position_gap, points_gap FROM ({REFRESH_WEEKLY_FEATURES_SQL})
"""

ATTACH_LABELS_SQL = f"""
WITH n AS ({CANONICAL_TEAMS_SQL}), f AS (SELECT fixture_id, competition FROM fixtures)
SELECT n.fixture_id, n.home_team, n.away_team, lh.label AS home_team_label, la.label AS away_team_label
FROM n JOIN f USING (fixture_id)
LEFT JOIN team_labels lh ON lh.competition = f.competition AND lh.team = n.home_team
LEFT JOIN team_labels la ON la.competition = f.competition AND la.team = n.away_team
"""

CONFORM_SCHEMA_SQL = """
SELECT *,
  CAST(NULL AS INTEGER) AS home_win_form, CAST(NULL AS INTEGER) AS home_draw_form,
  CAST(NULL AS INTEGER) AS home_loss_form, CAST(NULL AS INTEGER) AS away_win_form,
  CAST(NULL AS INTEGER) AS away_draw_form, CAST(NULL AS INTEGER) AS away_loss_form,
  CAST(NULL AS INTEGER) AS home_position, CAST(NULL AS INTEGER) AS away_position,
  CAST(NULL AS INTEGER) AS home_points, CAST(NULL AS INTEGER) AS away_points,
  CAST(NULL AS INTEGER) AS position_gap, CAST(NULL AS INTEGER) AS points_gap,
  CAST(NULL AS INTEGER) AS h2h_home_wins, CAST(NULL AS INTEGER) AS h2h_draws, CAST(NULL AS INTEGER) AS h2h_away_wins,
  CAST(NULL AS DOUBLE) AS home_avg_h2h_goals, CAST(NULL AS DOUBLE) AS away_avg_h2h_goals,
  CAST(NULL AS INTEGER) AS home_team_goals_for, CAST(NULL AS INTEGER) AS home_team_goals_against,
  CAST(NULL AS INTEGER) AS home_team_goal_diff, CAST(NULL AS INTEGER) AS away_team_goals_for,
  CAST(NULL AS INTEGER) AS away_team_goals_against, CAST(NULL AS INTEGER) AS away_team_goal_diff
FROM fixtures
"""

FEATURE_AUDIT_SQL = """
WITH c AS (SELECT competition, count(*) AS n, count(*) FILTER (WHERE home_team_label IS NULL) AS mh,
                  count(*) FILTER (WHERE away_team_label IS NULL) AS ma FROM fixtures GROUP BY competition),
cols AS (SELECT * FROM (VALUES ('home_team_goals_for'), ('home_team_goals_against'), ('home_team_goal_diff'),
         ('away_team_goals_for'), ('away_team_goals_against'), ('away_team_goal_diff'),
         ('home_avg_h2h_goals'), ('away_avg_h2h_goals'), ('home_team_label'), ('away_team_label')) v(column_name))
SELECT c.competition, cols.column_name, cols.column_name IN ('home_team_label', 'away_team_label') AS present,
       CAST(c.n AS BIGINT) AS rows,
       CAST(CASE cols.column_name WHEN 'home_team_label' THEN c.mh WHEN 'away_team_label' THEN c.ma ELSE c.n END
            AS BIGINT) AS missing
FROM c, cols
"""
