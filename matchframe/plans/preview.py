"""Preview of the coming matches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchframe.operators.ledger import latest_run_rows
from matchframe.operators.preview import upcoming
from matchframe.plans.history import CLEAN_HISTORY_SQL, load_history
from matchframe.plans.live import LIVE_FIXTURES_SQL, load_live
from matchframe.sources.storage import materialize
from matchframe.sources.tables import read_table

PREVIEW_COLUMNS = [
    "fixture_id", "competition", "match_week", "home_team", "away_team", "home_position", "away_position",
    "home_form", "away_form", "home_team_wins", "draws", "away_team_wins", "predicted_result",
]


def preview_upcoming_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every match still to be played: the teams' position and form, their past meetings, the latest prediction."""
    matches = upcoming(materialize(load_live(spark, data_dir)), load_history(spark, data_dir))
    latest = latest_run_rows(read_table(spark, data_dir, "model_forecasts")).select("competition", "fixture_id", "predicted_result")
    return matches.join(latest, ["competition", "fixture_id"], "left").select(*PREVIEW_COLUMNS)


# SQL (DuckDB dialect) stating what the preview returns.
UPCOMING_FIXTURES_SQL = f"""
WITH f AS ({LIVE_FIXTURES_SQL}), h AS ({CLEAN_HISTORY_SQL}),
s AS (SELECT competition, home_team AS team, played, match_week, date_value, fixture_id, home_goals AS gf, away_goals AS ga FROM f
      UNION ALL SELECT competition, away_team, played, match_week, date_value, fixture_id, away_goals, home_goals FROM f),
t AS (SELECT competition, team,
             coalesce(sum(CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END) FILTER (WHERE played), 0) AS points,
             coalesce(sum(gf - ga) FILTER (WHERE played), 0) AS gd, coalesce(sum(gf) FILTER (WHERE played), 0) AS goals,
             coalesce(list(CASE WHEN gf > ga THEN 'W' WHEN gf < ga THEN 'L' ELSE 'D' END
                           ORDER BY match_week, date_value NULLS FIRST, fixture_id) FILTER (WHERE played), []) AS outcomes
      FROM s GROUP BY competition, team),
c AS (SELECT competition, team, outcomes[-5:] AS form, CAST(row_number() OVER (
        PARTITION BY competition ORDER BY points DESC, gd DESC, goals DESC, team) AS INTEGER) AS position FROM t),
m AS (SELECT competition, home_team, away_team, result, 0 AS live, 0 AS week, date, match_id AS id FROM h
      UNION ALL SELECT competition, home_team, away_team, result, 1, match_week, date_value, fixture_id FROM f WHERE played),
q AS (SELECT f.fixture_id, CASE m.result WHEN 'H' THEN m.home_team WHEN 'A' THEN m.away_team END AS winner, m.result
      FROM f JOIN m ON m.competition = f.competition AND (m.home_team = f.home_team AND m.away_team = f.away_team
                                                       OR m.home_team = f.away_team AND m.away_team = f.home_team)
      WHERE NOT f.played
      QUALIFY row_number() OVER (PARTITION BY f.fixture_id ORDER BY live DESC, week DESC, m.date DESC NULLS LAST, m.id DESC) <= 5),
w AS (SELECT f.fixture_id, count(*) FILTER (WHERE q.winner = f.home_team) AS hw, count(*) FILTER (WHERE q.result = 'D') AS dr,
             count(*) FILTER (WHERE q.winner = f.away_team) AS aw
      FROM f LEFT JOIN q USING (fixture_id) GROUP BY f.fixture_id),
r AS (SELECT competition, arg_max(run_id, (created_at, run_id)) AS run_id FROM model_forecasts GROUP BY competition),
p AS (SELECT o.competition, o.fixture_id, arg_min(o.predicted_result, o.forecast_id) AS predicted_result
      FROM model_forecasts o JOIN r USING (competition, run_id) GROUP BY ALL)
SELECT f.fixture_id, f.competition, f.match_week, f.home_team, f.away_team, ch.position AS home_position,
       ca.position AS away_position, ch.form AS home_form, ca.form AS away_form, CAST(w.hw AS INTEGER) AS home_team_wins,
       CAST(w.dr AS INTEGER) AS draws, CAST(w.aw AS INTEGER) AS away_team_wins, p.predicted_result
FROM f JOIN w USING (fixture_id)
       LEFT JOIN c ch ON ch.competition = f.competition AND ch.team = f.home_team
       LEFT JOIN c ca ON ca.competition = f.competition AND ca.team = f.away_team
       LEFT JOIN p ON p.competition = f.competition AND p.fixture_id = f.fixture_id
WHERE NOT f.played
"""
