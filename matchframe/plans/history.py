"""Jobs over the results history: ingest, standings, profiles and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchframe.operators import history as hist
from matchframe.operators import standings as st
from matchframe.sources.storage import dataset_dir, latest_version, materialize, write_new_version
from matchframe.sources.tables import read_table

HISTORY_SCHEMA = T.StructType([
    T.StructField("competition", T.StringType()),
    T.StructField("season", T.StringType()),
    T.StructField("match_id", T.LongType()),
    T.StructField("match_week", T.IntegerType()),
    T.StructField("date", T.DateType()),
    T.StructField("home_team", T.StringType()),
    T.StructField("away_team", T.StringType()),
    T.StructField("home_goals", T.IntegerType()),
    T.StructField("away_goals", T.IntegerType()),
    T.StructField("result", T.StringType()),
])


def raw_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw results table as delivered, read with its explicit schema."""
    return read_table(spark, data_dir, "match_results")


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean history ``H`` computed from the raw results (lazy; nothing written)."""
    return hist.clean_history(raw_results(spark, data_dir))


def ingest_match_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and normalise raw results, quarantine bad rows, write ``H``.

    Writes new versions of the clean history, partitioned by competition and
    season, of the quarantined deliveries with their reasons, and of a
    per-competition count report. Returns ``H`` as written.
    """
    raw = raw_results(spark, data_dir)
    # The deduplicated, normalised deliveries feed three outputs: aggregate the raw rows once.
    latest = materialize(hist.normalized_latest(raw))
    out = write_new_version(hist.clean_history(raw, latest), dataset_dir(spark, data_dir, "history"),
                            partition_by=("competition", "season"))
    write_new_version(hist.quarantined_rows(raw, latest), dataset_dir(spark, data_dir, "history_quarantine"))
    report = hist.ingest_report(hist.history_quality(raw, latest, with_quarantined=True))
    write_new_version(report, dataset_dir(spark, data_dir, "history_report"))
    return spark.read.schema(HISTORY_SCHEMA).parquet(out).select(*hist.HISTORY_COLUMNS)


def history_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per competition: repeats, corrections, late rows, contradictions, quarantine reasons."""
    return hist.history_quality(raw_results(spark, data_dir))


def normalize_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw results renamed into the match schema; every delivery kept."""
    return hist.normalize_results(raw_results(spark, data_dir))


def season_floor(spark: SparkSession, data_dir: str, first: str = "2005-2006") -> DataFrame:
    """Clean history from season ``first`` on."""
    return hist.season_floor(load_history(spark, data_dir), first)


def last_n_seasons(spark: SparkSession, data_dir: str, n: int = 4) -> DataFrame:
    """Matches of each competition's latest ``n`` seasons."""
    return hist.last_n_seasons(load_history(spark, data_dir), n).select("match_id", "competition", "season")


def latest_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest season of each competition and its highest week."""
    return hist.latest_season(load_history(spark, data_dir))


def team_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two rows per match, one per side, with outcome and points."""
    sides = st.team_matches(load_history(spark, data_dir))
    return sides.select(
        "match_id", "venue", "competition", "season", "match_week", "date", "team",
        "opponent", "goals_for", "goals_against", "outcome", F.col("points").cast("int"),
    )


def team_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played, won, drawn, lost, points and goals per team and season."""
    return st.team_totals(load_history(spark, data_dir))


def season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final table of every competition-season (lazy; nothing written)."""
    return st.season_standings(load_history(spark, data_dir))


def build_season_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final tables of every competition-season, written one folder per season.

    Only the seasons present are replaced in the output; others stay as stored.
    """
    base = dataset_dir(spark, data_dir, "standings")
    standings = materialize(season_standings(spark, data_dir))
    stored = latest_version(spark, base)
    whole = standings
    if stored:
        others = spark.read.schema(standings.schema).parquet(stored).join(
            standings.select("season").distinct(), "season", "left_anti")
        whole = standings.unionByName(others)
    write_new_version(whole, base, partition_by=("season",))
    return standings


def champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winner of every competition-season with its points."""
    return st.champions(season_standings(spark, data_dir))


def season_table(spark: SparkSession, data_dir: str, season: str = "2024-2025") -> DataFrame:
    """Display columns of one season's final tables, every competition."""
    return st.season_table(season_standings(spark, data_dir), season)


def team_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct teams of every competition-season."""
    return st.team_roster(load_history(spark, data_dir))


def team_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alphabetical integer codes of every competition's teams, from zero."""
    return st.team_dictionary(load_history(spark, data_dir))


def games_per_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches per week number over all seasons, per competition."""
    return load_history(spark, data_dir).groupBy("competition", "match_week").agg(
        F.count("*").alias("matches")
    )


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches, seasons, teams and the seasons and weeks present, per competition.

    Distinct counts are computed from pre-aggregated distinct keys, so the
    per-competition shuffle carries at most one row per team or season.
    """
    h = load_history(spark, data_dir)
    counts = h.groupBy("competition").agg(F.count("*").alias("matches"))
    seasons = h.select("competition", "season").distinct().groupBy("competition").agg(
        F.count("*").alias("seasons"), F.sort_array(F.collect_list("season")).alias("season_list"))
    weeks = h.select("competition", "match_week").distinct().groupBy("competition").agg(
        F.sort_array(F.collect_list("match_week")).alias("week_list"))
    teams = st.team_roster(h, ("competition",)).groupBy("competition").agg(F.count("*").alias("teams"))
    return (
        counts.join(seasons, "competition").join(teams, "competition").join(weeks, "competition")
        .select("competition", "matches", "seasons", "teams", "season_list", "week_list")
    )


def approx_dataset_profile(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact match counts and HyperLogLog++ estimates of distinct teams and seasons.

    One pass and one partial aggregate per competition: sketch state, not
    keys, crosses the shuffle. ``rsd`` 0.01 keeps estimates well inside 5%.
    """
    h = load_history(spark, data_dir)
    both = h.select(
        "competition", "season",
        F.inline(F.array(F.struct(F.col("home_team").alias("team"), F.lit(1).alias("n")),
                         F.struct(F.col("away_team").alias("team"), F.lit(0).alias("n")))),
    )
    return both.groupBy("competition").agg(
        F.sum("n").cast("long").alias("matches"),
        F.approx_count_distinct("team", rsd).cast("long").alias("teams_approx"),
        F.approx_count_distinct("season", rsd).cast("long").alias("seasons_approx"),
    )


def season_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each competition's seasons in order, numbered from zero for a season picker."""
    seasons = load_history(spark, data_dir).select("competition", "season").distinct()
    w = Window.partitionBy("competition").orderBy("season")
    return seasons.withColumn("season_index", (F.row_number().over(w) - 1).cast("int"))


WEEK_RESULTS_SQL = """
SELECT match_id, competition, home_team, away_team, result
FROM history
WHERE season = :season AND match_week = :week
"""


def sql_week_results(spark: SparkSession, data_dir: str, season: str = "2024-2025", week: int = 1) -> DataFrame:
    """Teams and result of one season and week, through a parameterised SQL query."""
    load_history(spark, data_dir).createOrReplaceTempView("history")
    return spark.sql(WEEK_RESULTS_SQL, args={"season": season, "week": week})


def month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month label such as 'August, 2025' of every match."""
    h = load_history(spark, data_dir)
    return h.select("match_id", F.date_format("date", "MMMM, yyyy").alias("month_year"))


def month_cyclic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sine and cosine of each match's month on the yearly circle."""
    h = load_history(spark, data_dir)
    angle = 2 * F.pi() * F.month("date") / 12
    return h.select("match_id", F.sin(angle).alias("month_sin"), F.cos(angle).alias("month_cos"))


def season_split(spark: SparkSession, data_dir: str, season: str = "2024-2025", split_week: int = 8) -> DataFrame:
    """One season's matches in every competition, marking rows before ``split_week``.

    Raises when no competition has the season.
    """
    h = load_history(spark, data_dir).filter(F.col("season") == season)
    if h.select("match_id").limit(1).count() == 0:
        raise ValueError(f"season {season!r} is not in the history")
    return h.select(
        "match_id", "competition", "match_week", "home_team", "away_team",
        (F.col("match_week") < split_week).alias("before_split"),
    )


def _months(h: DataFrame) -> DataFrame:
    labelled = h.withColumn("month_year", F.date_format("date", "MMMM, yyyy"))
    first = labelled.groupBy("competition", "season", "month_year").agg(F.min("date").alias("first_date"))
    w = Window.partitionBy("competition", "season").orderBy("first_date", "month_year")
    return first.withColumn("month_index", (F.row_number().over(w) - 1).cast("int"))


def season_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month labels of each competition-season, numbered by first appearance."""
    return _months(load_history(spark, data_dir)).select("competition", "season", "month_year", "month_index")


def month_fixtures(spark: SparkSession, data_dir: str, season: str = "2024-2025", month_idx: int = 0) -> DataFrame:
    """Matches of one month, picked by index, of a chosen season in every competition."""
    h = load_history(spark, data_dir).filter(F.col("season") == season)
    chosen = _months(h).filter(F.col("month_index") == month_idx).select("competition", "season", "month_year")
    labelled = h.withColumn("month_year", F.date_format("date", "MMMM, yyyy"))
    return labelled.join(chosen, ["competition", "season", "month_year"], "left_semi").select(
        "match_id", "competition", "date", "home_team", "away_team", "home_goals", "away_goals"
    )


# SQL (DuckDB dialect) stating what the history jobs return, over the raw
# ``match_results`` table; tests compare the jobs with it.
CLEAN_HISTORY_SQL = r"""
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY ingested_at DESC) AS rn
    FROM match_results) WHERE rn = 1),
norm AS (
  SELECT competition, regexp_replace(season, '^\s+|\s+$', '', 'g') AS s0, match_id, match_week,
         regexp_replace(match_date, '^\s+|\s+$', '', 'g') AS d0,
         regexp_replace(home_team, '^\s+|\s+$', '', 'g') AS home_team,
         regexp_replace(away_team, '^\s+|\s+$', '', 'g') AS away_team,
         full_time_home_goals AS home_goals, full_time_away_goals AS away_goals,
         upper(regexp_replace(full_time_result, '^\s+|\s+$', '', 'g')) AS given
  FROM latest),
typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(s0, '[0-9]{4}-[0-9]{2}')
          AND lpad(CAST((TRY_CAST(substr(s0, 1, 4) AS INTEGER) + 1) % 100 AS VARCHAR), 2, '0') = substr(s0, 6, 2)
         THEN substr(s0, 1, 4) || '-' || CAST(TRY_CAST(substr(s0, 1, 4) AS INTEGER) + 1 AS VARCHAR)
         ELSE s0 END AS season,
    CAST(coalesce(try_strptime(d0, '%Y-%m-%d'), try_strptime(d0, '%d/%m/%Y')) AS DATE) AS date
  FROM norm)
SELECT competition, season, match_id, match_week, date, home_team, away_team, home_goals, away_goals,
  CASE WHEN given IN ('H', 'D', 'A') THEN given
       WHEN home_goals > away_goals THEN 'H' WHEN home_goals < away_goals THEN 'A'
       WHEN home_goals = away_goals THEN 'D' END AS result
FROM typed
WHERE regexp_full_match(season, '[0-9]{4}-[0-9]{4}')
  AND TRY_CAST(substr(season, 6, 4) AS INTEGER) = TRY_CAST(substr(season, 1, 4) AS INTEGER) + 1
  AND match_week IS NOT NULL AND home_goals IS NOT NULL AND away_goals IS NOT NULL AND date IS NOT NULL
"""

TEAM_TOTALS_SQL = f"""
WITH h AS ({CLEAN_HISTORY_SQL}),
s AS (
  SELECT competition, season, home_team AS team, home_goals AS gf, away_goals AS ga,
         CASE result WHEN 'H' THEN 'W' WHEN 'D' THEN 'D' WHEN 'A' THEN 'L' END AS o FROM h
  UNION ALL
  SELECT competition, season, away_team, away_goals, home_goals,
         CASE result WHEN 'A' THEN 'W' WHEN 'D' THEN 'D' WHEN 'H' THEN 'L' END FROM h)
SELECT competition, season, team, CAST(count(*) AS BIGINT) AS played,
       CAST(count(*) FILTER (WHERE o = 'W') AS BIGINT) AS wins,
       CAST(count(*) FILTER (WHERE o = 'D') AS BIGINT) AS draws,
       CAST(count(*) FILTER (WHERE o = 'L') AS BIGINT) AS losses,
       CAST(3 * count(*) FILTER (WHERE o = 'W') + count(*) FILTER (WHERE o = 'D') AS BIGINT) AS points,
       CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against,
       CAST(sum(gf) - sum(ga) AS BIGINT) AS goal_diff
FROM s GROUP BY competition, season, team
"""

SEASON_STANDINGS_SQL = f"""
WITH t AS ({TEAM_TOTALS_SQL})
SELECT competition, season,
       CAST(row_number() OVER (PARTITION BY competition, season
            ORDER BY points DESC, goal_diff DESC, goals_for DESC, team ASC) AS INTEGER) AS rank,
       team, CAST(played AS INTEGER) AS played, CAST(wins AS INTEGER) AS wins,
       CAST(draws AS INTEGER) AS draws, CAST(losses AS INTEGER) AS losses, CAST(points AS INTEGER) AS points,
       CAST(goals_for AS INTEGER) AS goals_for, CAST(goals_against AS INTEGER) AS goals_against,
       CAST(goal_diff AS INTEGER) AS goal_diff
FROM t
"""

CHAMPIONS_SQL = f"""
SELECT competition, season, team, points FROM ({SEASON_STANDINGS_SQL}) WHERE rank = 1
"""

GAMES_PER_WEEK_SQL = f"""
SELECT competition, match_week, CAST(count(*) AS BIGINT) AS matches
FROM ({CLEAN_HISTORY_SQL}) GROUP BY competition, match_week
"""

LATEST_ANCHOR_SQL = f"""
WITH h AS ({CLEAN_HISTORY_SQL}), s AS (SELECT competition, max(season) AS season FROM h GROUP BY competition)
SELECT s.competition, s.season, max(h.match_week) AS match_week
FROM s JOIN h ON h.competition = s.competition AND h.season = s.season
GROUP BY s.competition, s.season
"""

SEASON_CATALOG_SQL = f"""
SELECT competition, season,
       CAST(row_number() OVER (PARTITION BY competition ORDER BY season) - 1 AS INTEGER) AS season_index
FROM (SELECT DISTINCT competition, season FROM ({CLEAN_HISTORY_SQL}))
"""

TEAM_ROSTER_SQL = f"""
WITH h AS ({CLEAN_HISTORY_SQL})
SELECT DISTINCT competition, season, team FROM (
  SELECT competition, season, home_team AS team FROM h UNION ALL SELECT competition, season, away_team FROM h)
"""

TEAM_DICTIONARY_SQL = f"""
WITH h AS ({CLEAN_HISTORY_SQL}),
t AS (SELECT DISTINCT competition, team FROM (
  SELECT competition, home_team AS team FROM h UNION ALL SELECT competition, away_team FROM h))
SELECT competition, team,
       CAST(row_number() OVER (PARTITION BY competition ORDER BY team) - 1 AS INTEGER) AS label
FROM t
"""

NORMALIZE_RESULTS_SQL = """
SELECT match_id, competition, season, match_week, match_date AS date, home_team, away_team,
       full_time_home_goals AS home_goals, full_time_away_goals AS away_goals, full_time_result AS result,
       home_team_points, away_team_points
FROM match_results
"""

MONTH_LABEL_SQL = f"""
SELECT match_id, strftime(date, '%B, %Y') AS month_year FROM ({CLEAN_HISTORY_SQL})
"""

SEASON_FLOOR_SQL = f"""
SELECT * FROM ({CLEAN_HISTORY_SQL}) WHERE season >= '2005-2006'
"""

TEAM_MATCHES_SQL = f"""
WITH h AS ({CLEAN_HISTORY_SQL}),
s AS (
  SELECT match_id, 'home' AS venue, competition, season, match_week, date, home_team AS team,
         away_team AS opponent, home_goals AS goals_for, away_goals AS goals_against,
         CASE result WHEN 'H' THEN 'W' WHEN 'D' THEN 'D' WHEN 'A' THEN 'L' END AS outcome FROM h
  UNION ALL
  SELECT match_id, 'away', competition, season, match_week, date, away_team, home_team, away_goals, home_goals,
         CASE result WHEN 'A' THEN 'W' WHEN 'D' THEN 'D' WHEN 'H' THEN 'L' END FROM h)
SELECT *, CAST(CASE outcome WHEN 'W' THEN 3 WHEN 'D' THEN 1 WHEN 'L' THEN 0 END AS INTEGER) AS points FROM s
"""

LAST_N_SEASONS_SQL = f"""
WITH h AS ({CLEAN_HISTORY_SQL}),
k AS (SELECT competition, season, row_number() OVER (PARTITION BY competition ORDER BY season DESC) AS r
      FROM (SELECT DISTINCT competition, season FROM h))
SELECT h.match_id, h.competition, h.season FROM h JOIN k USING (competition, season) WHERE k.r <= 4
"""

SEASON_TABLE_SQL = f"""
SELECT competition, rank, team, points, wins, draws, losses, goals_for, goals_against, goal_diff
FROM ({SEASON_STANDINGS_SQL}) WHERE season = '2024-2025'
"""

WEEK_RESULTS_ORACLE_SQL = f"""
SELECT match_id, competition, home_team, away_team, result FROM ({CLEAN_HISTORY_SQL})
WHERE season = '2024-2025' AND match_week = 1
"""

SEASON_MONTHS_SQL = f"""
WITH m AS (SELECT competition, season, strftime(date, '%B, %Y') AS month_year, min(date) AS first_date
           FROM ({CLEAN_HISTORY_SQL}) GROUP BY competition, season, month_year)
SELECT competition, season, month_year,
       CAST(row_number() OVER (PARTITION BY competition, season ORDER BY first_date, month_year) - 1 AS INTEGER)
         AS month_index
FROM m
"""

MONTH_FIXTURES_SQL = f"""
WITH h AS ({CLEAN_HISTORY_SQL}),
m AS (SELECT * FROM ({SEASON_MONTHS_SQL}) WHERE season = '2024-2025' AND month_index = 0)
SELECT h.match_id, h.competition, h.date, h.home_team, h.away_team, h.home_goals, h.away_goals
FROM h JOIN m ON h.competition = m.competition AND h.season = m.season
             AND strftime(h.date, '%B, %Y') = m.month_year
"""

DATASET_PROFILE_SQL = f"""
WITH h AS ({CLEAN_HISTORY_SQL}),
t AS (SELECT competition, count(DISTINCT team) AS teams FROM (
        SELECT competition, home_team AS team FROM h UNION ALL SELECT competition, away_team FROM h)
      GROUP BY competition)
SELECT h.competition, CAST(count(*) AS BIGINT) AS matches, CAST(count(DISTINCT season) AS BIGINT) AS seasons,
       CAST(any_value(t.teams) AS BIGINT) AS teams,
       list_sort(list(DISTINCT season)) AS season_list, list_sort(list(DISTINCT match_week)) AS week_list
FROM h JOIN t USING (competition) GROUP BY h.competition
"""

SEASON_SPLIT_SQL = f"""
SELECT match_id, competition, match_week, home_team, away_team, match_week < 8 AS before_split
FROM ({CLEAN_HISTORY_SQL}) WHERE season = '2024-2025'
"""

MONTH_CYCLIC_SQL = f"""
SELECT match_id, sin(2 * pi() * month(date) / 12) AS month_sin, cos(2 * pi() * month(date) / 12) AS month_cos
FROM ({CLEAN_HISTORY_SQL})
"""

HISTORY_QUALITY_SQL = r"""
WITH d AS (SELECT DISTINCT * FROM match_results),
raw AS (SELECT competition, count(*) AS raw_rows FROM match_results GROUP BY competition),
dist AS (SELECT competition, count(*) AS distinct_rows,
                count(DISTINCT match_id) FILTER (WHERE n > 1) AS corrected
         FROM (SELECT *, count(*) OVER (PARTITION BY competition, match_id) AS n FROM d) GROUP BY competition),
latest AS (SELECT * FROM match_results QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY ingested_at DESC) = 1),
n AS (
  SELECT competition, ingested_at, match_week, full_time_home_goals AS hg, full_time_away_goals AS ag,
         regexp_replace(season, '^\s+|\s+$', '', 'g') AS s0,
         CAST(coalesce(try_strptime(regexp_replace(match_date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d'),
                       try_strptime(regexp_replace(match_date, '^\s+|\s+$', '', 'g'), '%d/%m/%Y')) AS DATE) AS date,
         upper(regexp_replace(full_time_result, '^\s+|\s+$', '', 'g')) AS given
  FROM latest),
t AS (
  SELECT *,
    CASE WHEN regexp_full_match(s0, '[0-9]{4}-[0-9]{2}')
          AND lpad(CAST((TRY_CAST(substr(s0, 1, 4) AS INTEGER) + 1) % 100 AS VARCHAR), 2, '0') = substr(s0, 6, 2)
         THEN substr(s0, 1, 4) || '-' || CAST(TRY_CAST(substr(s0, 1, 4) AS INTEGER) + 1 AS VARCHAR)
         ELSE s0 END AS season,
    CASE WHEN hg > ag THEN 'H' WHEN hg < ag THEN 'A' WHEN hg = ag THEN 'D' END AS goal_result
  FROM n),
k AS (
  SELECT *,
    CASE WHEN given IN ('H', 'D', 'A') THEN given ELSE goal_result END AS result,
    NOT coalesce(regexp_full_match(season, '[0-9]{4}-[0-9]{4}')
         AND TRY_CAST(substr(season, 6, 4) AS INTEGER) = TRY_CAST(substr(season, 1, 4) AS INTEGER) + 1, false)
      AS bad_season,
    match_week IS NULL AS null_week, hg IS NULL OR ag IS NULL AS null_goals, date IS NULL AS bad_date
  FROM t),
q AS (SELECT competition,
        count(*) FILTER (WHERE date IS NOT NULL AND epoch(ingested_at) > (epoch(date) + 30 * 86400)) AS late,
        count(*) FILTER (WHERE goal_result IS NOT NULL AND result <> goal_result) AS contradicting,
        count(*) FILTER (WHERE bad_season) AS bad_season, count(*) FILTER (WHERE null_week) AS null_week,
        count(*) FILTER (WHERE null_goals) AS null_goals, count(*) FILTER (WHERE bad_date) AS bad_date,
        count(*) FILTER (WHERE NOT (bad_season OR null_week OR null_goals OR bad_date)) AS written
      FROM k GROUP BY competition)
SELECT raw.competition, CAST(raw_rows AS BIGINT) AS raw_rows, CAST(raw_rows - distinct_rows AS BIGINT) AS exact_repeats,
       CAST(corrected AS BIGINT) AS corrected, CAST(late AS BIGINT) AS late,
       CAST(contradicting AS BIGINT) AS contradicting, CAST(bad_season AS BIGINT) AS bad_season,
       CAST(null_week AS BIGINT) AS null_week, CAST(null_goals AS BIGINT) AS null_goals,
       CAST(bad_date AS BIGINT) AS bad_date, CAST(written AS BIGINT) AS written
FROM raw JOIN dist USING (competition) JOIN q USING (competition)
"""
