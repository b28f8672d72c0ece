"""A four-team season that separates the match, weekly and forecast regimes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from matchframe.operators import features as feat
from matchframe.operators import live
from matchframe.operators import priors as pr
from matchframe.operators import standings as st

D = dt.date
# match_id, week, date, home, away, home goals, away goals (None = unplayed)
SEASON = [
    (1, 1, D(2024, 8, 10), "A", "B", 2, 0),
    (2, 1, D(2024, 8, 11), "C", "D", 1, 1),
    (3, 2, D(2024, 8, 17), "B", "C", 3, 1),
    (4, 2, D(2024, 8, 17), "D", "A", None, None),
    (5, 3, D(2024, 8, 24), "B", "A", 1, 0),
    (6, 3, D(2024, 8, 25), "D", "C", 0, 0),
]


def _result(h, a):
    if h is None or a is None:
        return None
    return "H" if h > a else "A" if h < a else "D"


@pytest.fixture(scope="module")
def history(spark):
    rows = [("X", "2024-2025", m, w, d, h, a, hg, ag, _result(hg, ag))
            for m, w, d, h, a, hg, ag in SEASON if hg is not None]
    return spark.createDataFrame(
        rows, "competition string, season string, match_id long, match_week int, date date, home_team string, "
              "away_team string, home_goals int, away_goals int, result string")


@pytest.fixture(scope="module")
def fixtures(spark):
    rows = [(m, "X", "2024-2025", w, d.strftime("%Y/%m/%d"), h, a,
             None if hg is None else float(hg), None if ag is None else float(ag), None, None, None)
            for m, w, d, h, a, hg, ag in SEASON]
    fx = spark.createDataFrame(
        rows, "fixture_id long, competition string, season string, match_week int, date string, "
              "home_team string, away_team string, home_goals double, away_goals double, result string, "
              "home_team_label int, away_team_label int")
    aliases = spark.createDataFrame([], "alias_id long, competition string, alias string, team string")
    return live.live_fixtures(fx, aliases)


def test_standings(history):
    table = {r.team: (r.rank, r.points, r.goal_diff) for r in st.season_standings(history).collect()}
    assert table == {"B": (1, 6, 1), "A": (2, 3, 1), "D": (3, 2, 0), "C": (4, 2, -2)}


def test_weekly_positions(fixtures):
    pos = live.attach_positions(fixtures, live.weekly_position(fixtures))
    got = {r.fixture_id: (r.home_position, r.away_position) for r in pos.collect()}
    assert got == {1: (1, 2), 2: (3, 4), 3: (4, 2), 4: (3, 1), 5: (2, 1), 6: (3, 4)}


def test_match_positions(history):
    got = {r.match_id: (r.home_position, r.away_position)
           for r in feat.match_position(history).collect()}
    assert got == {1: (1, 2), 2: (2, 3), 3: (4, 2), 5: (2, 1), 6: (3, 4)}


def test_weekly_form(fixtures):
    got = {r.fixture_id: r for r in live.weekly_state(fixtures).collect()}
    r = got[3]
    assert (r.home_win_form, r.home_draw_form, r.home_loss_form) == (0, 0, 1)
    assert (r.away_win_form, r.away_draw_form, r.away_loss_form) == (0, 1, 0)
    r = got[6]  # D drew week 1 and did not play week 2 (unplayed fixture uses no form slot)
    assert (r.home_win_form, r.home_draw_form, r.home_loss_form) == (0, 1, 0)


def test_head_to_head_regimes(history, fixtures):
    across = {r.match_id: r for r in feat.head_to_head(history).collect()}[5]
    assert (across.h2h_home_wins, across.h2h_draws, across.h2h_away_wins,
            across.home_avg_h2h_goals, across.away_avg_h2h_goals) == (0, 0, 1, 0.0, 2.0)
    weekly = {r.fixture_id: r for r in live.weekly_head_to_head(fixtures).collect()}[5]
    assert (weekly.h2h_home_wins, weekly.h2h_draws, weekly.h2h_away_wins,
            weekly.home_avg_h2h_goals, weekly.away_avg_h2h_goals) == (1, 0, 0, 2.0, 0.0)


def test_pair_prior_uses_first_team_goals(history):
    prior = {(r.team, r.opponent): (r.home_avg_goals, r.away_avg_goals)
             for r in pr.pair_prior(history).collect()}
    assert prior[("B", "C")] == (3.0, 0.0)
    assert prior[("C", "B")] == (0.0, 1.0)


def test_changing_a_result_never_changes_earlier_features(history):
    base = {r.match_id: r for r in feat.running_totals(history).collect()}
    flipped = history.withColumn(
        "result", F.when(F.col("match_id") == 3, F.lit("A")).otherwise(F.col("result")))
    after = {r.match_id: r for r in feat.running_totals(flipped).collect()}
    for m in (1, 2, 3):
        assert base[m] == after[m]
    assert base[5] != after[5]
