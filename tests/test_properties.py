"""Round trips, idempotence, stream-equals-batch and brute-force checks."""

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F
from matchframe.operators import features as feat
from matchframe.operators import ledger as led
from matchframe.plans import history, live, priors
from matchframe.streaming import feed_streams


def _set(df):
    return sorted(tuple(r) for r in df.collect())


def test_goal_curve_json_round_trip(spark, sf001):
    assert _set(priors.goal_curve_json(spark, sf001)) == _set(priors.goal_curve(spark, sf001))


def test_pair_prior_json_round_trip(spark, sf001):
    assert _set(priors.pair_prior_json(spark, sf001)) == _set(priors.pair_prior(spark, sf001))


def test_settling_twice_equals_settling_once(spark, sf001):
    played = live.load_live(spark, sf001).filter(F.col("played"))
    ledger0 = spark.read.parquet(f"{sf001}/prediction_ledger.parquet")
    once = led.settle(ledger0, played)
    twice = led.settle(once, played)
    assert _set(once) == _set(twice)
    settled_before = ledger0.filter(F.col("prediction_status") != "pending")
    assert _set(settled_before) == _set(once.join(settled_before.select("ledger_row"), "ledger_row", "left_semi"))


def test_approx_profile_within_five_percent(spark, sf001):
    exact = {r.competition: r for r in history.dataset_profile(spark, sf001).collect()}
    for r in history.approx_dataset_profile(spark, sf001).collect():
        e = exact[r.competition]
        assert r.matches == e.matches
        assert abs(r.teams_approx - e.teams) <= 0.05 * e.teams
        assert abs(r.seasons_approx - e.seasons) <= 0.05 * e.seasons


def _brute_positions(rows):
    """Positions just before each match by replaying the season match by match."""
    out = {}
    teams = sorted({r[3] for r in rows} | {r[4] for r in rows})
    state = {t: [0, 0, 0] for t in teams}
    for mid, _, _, home, away, hg, ag in sorted(rows, key=lambda r: (r[2], r[0])):
        table = sorted(teams, key=lambda t: (-state[t][0], -state[t][1], -state[t][2], t))
        out[mid] = (table.index(home) + 1, table.index(away) + 1)
        hp, ap = (3, 0) if hg > ag else (0, 3) if hg < ag else (1, 1)
        state[home] = [state[home][0] + hp, state[home][1] + hg - ag, state[home][2] + hg]
        state[away] = [state[away][0] + ap, state[away][1] + ag - hg, state[away][2] + ag]
    return out


def test_match_position_against_brute_force(spark):
    rng = random.Random(7)
    teams = ["Alpha", "Beta", "Gamma", "Delta", "Epsilon", "Zeta"]
    rows = []
    mid = 0
    for week in range(1, 9):
        pairs = rng.sample(teams, 6)
        for i in range(0, 6, 2):
            mid += 1
            # Same dates within a week exercise the match_id tie-break.
            rows.append((mid, week, dt.date(2024, 8, 1) + dt.timedelta(days=7 * week + (i % 4)),
                         pairs[i], pairs[i + 1], rng.randint(0, 3), rng.randint(0, 3)))
    df = spark.createDataFrame(
        [("X", "2024-2025", m, w, d, h, a, hg, ag, "H" if hg > ag else "A" if hg < ag else "D")
         for m, w, d, h, a, hg, ag in rows],
        "competition string, season string, match_id long, match_week int, date date, home_team string, "
        "away_team string, home_goals int, away_goals int, result string")
    got = {r.match_id: (r.home_position, r.away_position) for r in feat.match_position(df).collect()}
    assert got == _brute_positions(rows)


# Made-up pages for the extraction tests.
PAGE_WITH_BODY = (
    "<html><head><title>T</title><style>p{}</style></head><body>"
    "<div class='main article-body'><h2>Match Week 3</h2><p>Saturday, Sept. 13, 2025</p>"
    "<p>Alpha FC v Beta Town (20:00)</p><p>Gamma &amp; Sons vs. Delta*, KO 15:30</p>"
    "<script>var x = 'Zeta vs Eta';</script></div><article>ignored</article></body></html>"
)


def test_stream_restart_resumes_without_repeating(spark, sf001):
    from matchframe.sources.storage import dataset_dir, versions

    first = _set(feed_streams.stream_team_totals(spark, sf001))
    base = f"{dataset_dir(spark, sf001, 'stream_totals')}/counted"
    done = versions(spark, base)
    # A second run finds every feed file already committed in the checkpoint: no new batch, same totals.
    again = _set(feed_streams.stream_team_totals(spark, sf001))
    assert again == first
    assert versions(spark, base) == done


def test_replayed_version_is_kept(spark, tmp_path):
    from matchframe.sources.storage import latest_version, write_new_version

    base = str(tmp_path / "table")
    a = write_new_version(spark.range(3), base, 1)
    b = write_new_version(spark.range(5), base, 1)
    assert a == b and spark.read.parquet(latest_version(spark, base)).count() == 3
    write_new_version(spark.range(7), base)
    assert spark.read.parquet(latest_version(spark, base)).count() == 7


def test_match_position_in_small_and_very_large_seasons(spark):
    rng = random.Random(11)
    frames, expected = [], {}
    for comp, teams, first_id in (("S", ["Ant", "Bee", "Cat", "Dog"], 1000), ("L", [f"Team {i}" for i in range(1100)], 2000)):
        rows, mid = [], first_id
        for week in range(1, 4):
            order = rng.sample(teams, len(teams))
            for i in range(0, len(order), 2):
                mid += 1
                rows.append((mid, week, dt.date(2023, 9, 1) + dt.timedelta(days=13 * week),
                             order[i], order[i + 1], rng.randint(0, 2), rng.randint(0, 2)))
        expected.update(_brute_positions(rows))
        frames += [(comp, "2023-2024", m, w, d, h, a, hg, ag, "H" if hg > ag else "A" if hg < ag else "D")
                   for m, w, d, h, a, hg, ag in rows]
    df = spark.createDataFrame(
        frames, "competition string, season string, match_id long, match_week int, date date, home_team string, "
                "away_team string, home_goals int, away_goals int, result string")
    got = {r.match_id: (r.home_position, r.away_position)
           for r in feat.match_position(df).collect()}
    assert got == expected
    # The large season is too much for one task here, the small one is not.
    spread = feat.match_position(df, most_in_memory=100).collect()
    assert {r.match_id: (r.home_position, r.away_position) for r in spread} == expected
