"""Point-in-time features of historical matches (the training regime).

Every feature of a match is computed only from matches strictly before it in
``(date, match_id)`` order, so changing a result never changes that match's
features or those of earlier matches. Team features come from one window
pass over the two-rows-per-match side view, partitioned by competition,
season and team; pair features from a window per unordered team pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe.functions import outcome_for, points_for_outcome
from matchframe.operators.standings import team_matches

FORM_N = 5

FEATURE_COLUMNS = [
    "home_win_form", "home_draw_form", "home_loss_form",
    "away_win_form", "away_draw_form", "away_loss_form",
    "home_position", "away_position", "home_points", "away_points",
    "position_gap", "points_gap",
    "home_team_label", "away_team_label",
    "h2h_home_wins", "h2h_draws", "h2h_away_wins",
    "home_avg_h2h_goals", "away_avg_h2h_goals",
    "home_team_goals_for", "home_team_goals_against", "home_team_goal_diff",
    "away_team_goals_for", "away_team_goals_against", "away_team_goal_diff",
]

_SEASON_TEAM = ["competition", "season", "team"]
_ORDER = ["date", "match_id"]


def _team_window(lo, hi) -> Window:
    return Window.partitionBy(*_SEASON_TEAM).orderBy(*_ORDER).rowsBetween(lo, hi)


def side_state(history: DataFrame, n: int = FORM_N) -> DataFrame:
    """Per match and side: form over the last ``n`` earlier matches and season totals before it.

    One window specification, so Spark sorts each team-season once and
    evaluates every frame in the same pass.
    """
    sides = team_matches(history)
    last_n = _team_window(-n, -1)
    before = _team_window(Window.unboundedPreceding, -1)
    gd = F.col("goals_for") - F.col("goals_against")
    return sides.select(
        "match_id", "venue", "competition", "season", "date", "team",
        F.count_if(F.col("outcome") == "W").over(last_n).cast("int").alias("win_form"),
        F.count_if(F.col("outcome") == "D").over(last_n).cast("int").alias("draw_form"),
        F.count_if(F.col("outcome") == "L").over(last_n).cast("int").alias("loss_form"),
        F.collect_list("outcome").over(last_n).alias("form"),
        F.coalesce(F.sum("points").over(before), F.lit(0)).cast("int").alias("points"),
        F.coalesce(F.sum("goals_for").over(before), F.lit(0)).cast("int").alias("goals_for"),
        F.coalesce(F.sum("goals_against").over(before), F.lit(0)).cast("int").alias("goals_against"),
        F.coalesce(F.sum(gd).over(before), F.lit(0)).cast("int").alias("goal_diff"),
    )


def fold_sides(state: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Fold per-side rows back to one row per match.

    ``columns`` maps a side column to its output name with ``{side}`` in it,
    e.g. ``{"win_form": "{side}_win_form"}``. The two rows are brought together
    first: half-filled aggregates of every output column would be far wider.
    """
    aggs = []
    for side in ("home", "away"):
        for src, out in columns.items():
            aggs.append(
                F.first(F.when(F.col("venue") == side, F.col(src)), ignorenulls=True).alias(out.format(side=side))
            )
    return state.select("match_id", "venue", *columns).repartition("match_id").groupBy("match_id").agg(*aggs)


def rolling_form(history: DataFrame, n: int = FORM_N) -> DataFrame:
    """Each side's W/D/L counts over its last ``n`` earlier matches of the season."""
    cols = {c: "{side}_" + c for c in ("win_form", "draw_form", "loss_form")}
    return fold_sides(side_state(history, n), cols)


def form_sequence(history: DataFrame, n: int = FORM_N) -> DataFrame:
    """Each side's last ``n`` outcomes before the match, oldest first."""
    return fold_sides(side_state(history, n), {"form": "{side}_form"})


def running_totals(history: DataFrame) -> DataFrame:
    """Each side's season points and goal totals before the match."""
    cols = {
        "points": "{side}_points",
        "goals_for": "{side}_team_goals_for",
        "goals_against": "{side}_team_goals_against",
        "goal_diff": "{side}_team_goal_diff",
    }
    return fold_sides(side_state(history), cols)


def _positions_side_by_side(history: DataFrame) -> DataFrame:
    """Positions in seasons of any size, without holding a season in memory.

    A team's standing changes with each of its matches. All standings of a
    season are ranked once; a position is one more than the number of teams
    whose standing at that time ranks ahead. To count them, ranks are cut into
    digits: at every digit, the standings ahead are those in the same block with
    a smaller digit, and running counts of begun minus ended standings give their
    number. A match costs a few rows for each digit, whatever the size of the
    league, and a season's blocks are counted side by side.
    """
    season = Window.partitionBy("competition", "season")
    matches = history.withColumn("turn", F.row_number().over(season.orderBy(*_ORDER)))
    before = _team_window(Window.unboundedPreceding, -1)
    gained = {"points": F.col("points"), "goal_diff": F.col("goals_for") - F.col("goals_against"), "goals": F.col("goals_for")}
    sides = team_matches(matches).select(
        "match_id", "venue", *_SEASON_TEAM, "turn", F.count("*").over(before).alias("played"),
        *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(c) for c, v in gained.items()], *[v.alias(f"own_{c}") for c, v in gained.items()])

    def standing(turn: F.Column, change: int, asked: bool, after: bool) -> F.Column:
        """A standing that begins (``change`` 1) or ends (-1) with the match; the one it ends is the one asked about."""
        values = [(F.col(c) + F.col(f"own_{c}") if after else F.col(c)).cast("long").alias(c) for c in gained]
        return F.struct(turn.alias("turn"), F.lit(change).alias("change"), F.lit(asked).alias("asked"), *values)

    ended, begun = standing(F.col("turn"), -1, True, False), standing(F.col("turn"), 1, False, True)
    at_start = standing(F.lit(0), 1, False, False)
    changes = sides.select("match_id", "venue", *_SEASON_TEAM, F.inline(
        F.when(F.col("played") == 0, F.array(at_start, ended, begun)).otherwise(F.array(ended, begun))))
    best_first = season.orderBy(F.desc("points"), F.desc("goal_diff"), F.desc("goals"), "team")
    ranked = changes.withColumn("place", F.dense_rank().over(best_first) - 1)
    ranked = ranked.withColumn("digits", F.length(F.hex(F.max("place").over(season))))
    digits = ranked.select("match_id", "venue", "competition", "season", "turn", "change", "asked", "place", F.explode(F.sequence(F.lit(1), "digits")).alias("digit"))
    block = F.floor(F.col("place") / F.pow(F.lit(16), "digit")).cast("long")
    digits = digits.withColumns({"block": block, "value": F.floor(F.col("place") / F.pow(F.lit(16), F.col("digit") - 1)).cast("long") % 16})
    earlier = Window.partitionBy("competition", "season", "digit", "block").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    ahead = [F.when(F.col("value") > v, F.coalesce(F.sum(F.when(F.col("value") == v, F.col("change"))).over(earlier), F.lit(0))).otherwise(0) for v in range(15)]
    counted = digits.select("match_id", "venue", "asked", reduce(Column.__add__, ahead).alias("ahead")).filter("asked")
    return counted.groupBy("match_id").agg(*[
        (F.sum(F.when(F.col("venue") == side, F.col("ahead"))) + 1).cast("int").alias(f"{side}_position") for side in ("home", "away")])


def _positions_in_seasons(matches: pd.DataFrame) -> pd.DataFrame:
    """Both sides' positions before each match of whole seasons, which ``season`` numbers.

    A team's standing lasts from one of its matches to the next. All standings of
    a season are ranked once; a position is one more than the number of
    standings ahead that have begun and not ended. Two standings differ first in
    one binary digit of their places, so those ahead are added up digit by digit.
    """
    matches = matches.sort_values(["season", "day", "match_id"])
    n = len(matches)
    codes, names = pd.factorize(np.concatenate([matches["home_team"], matches["away_team"]]), sort=True)
    team = np.tile(matches["season"].to_numpy(np.int64), 2) * len(names) + codes
    by_team = np.lexsort((np.tile(np.arange(n), 2), team))
    team, turn = team[by_team], by_team % n
    first = np.concatenate([[True], team[1:] != team[:-1]])
    last = np.concatenate([first[1:], [True]])
    begins = np.flatnonzero(first)[np.cumsum(first) - 1]

    def standing(home: str, away: str) -> np.ndarray:
        """A team's total before each of its matches, then every team's final one."""
        own = np.concatenate([matches[home], matches[away]]).astype(np.int64)[by_team]
        total = np.concatenate([[0], np.cumsum(own)])
        before = total[:-1] - total[begins]
        return np.concatenate([before, (before + own)[last]])

    points, goal_diff, goals = standing("home_points", "away_points"), standing("home_diff", "away_diff"), standing("home_goals", "away_goals")
    team = np.concatenate([team, team[last]])
    season = team // len(names)
    best_first = np.lexsort((team, -goals, -goal_diff, -points, season))
    place = np.empty(len(team), np.int64)
    place[best_first] = np.arange(len(team)) - np.searchsorted(season[best_first], season[best_first])

    # Standings end with their match, where they are asked about, and begin with the one before.
    begun = np.concatenate([np.where(first, -1, np.roll(turn, 1)), turn[last]])
    when = np.concatenate([turn, begun])
    by_turn = np.argsort(when, kind="stable")
    when, change = when[by_turn], np.where(by_turn < 2 * n, -1, 1)
    digits = int(place.max()).bit_length()
    place = (season << digits) + place
    place = np.concatenate([place[: 2 * n], place])[by_turn]
    ahead = np.zeros(len(when), np.int64)
    for digit in range(digits):
        order = np.argsort(place >> digit + 1, kind="stable")
        part, at, second = (place >> digit + 1)[order], when[order], (place >> digit & 1)[order] == 1
        total = np.concatenate([[0], np.cumsum(np.where(second, 0, change[order]))])
        new_part = np.concatenate([[True], part[1:] != part[:-1]])
        new_turn = new_part | np.concatenate([[True], at[1:] != at[:-1]])
        part_begins, turn_begins = (np.flatnonzero(new)[np.cumsum(new) - 1] for new in (new_part, new_turn))
        ahead[order] += np.where(second, total[turn_begins] - total[part_begins], 0)
    position = np.empty(2 * n, np.int32)
    asked = by_turn < 2 * n
    position[by_team[by_turn[asked]]] = ahead[asked] + 1
    return pd.DataFrame({"match_id": matches["match_id"].to_numpy(), "home_position": position[:n], "away_position": position[n:]})


def _season_by_season(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``_positions_in_seasons`` over matches that come season by season, many small seasons at a time."""
    held, n_held, enough = [], 0, 50_000
    for batch in chain(batches, [None]):
        if batch is not None:
            held.append(batch)
            n_held += len(batch)
        if held and (batch is None or n_held >= enough):
            rows = pd.concat(held, ignore_index=True)
            new = (rows["competition"] != rows["competition"].shift()) | (rows["name"] != rows["name"].shift())
            rows["season"] = np.cumsum(new.to_numpy())
            whole = len(rows) if batch is None else int(np.flatnonzero(new)[-1])
            if whole:
                yield _positions_in_seasons(rows[:whole])
            held, n_held = [rows[whole:]], len(rows) - whole
            enough = max(50_000, 2 * n_held)


def match_position(history: DataFrame, most_in_memory: int = 500_000) -> DataFrame:
    """Each side's league position just before the match, among all the season's teams.

    Seasons of up to ``most_in_memory`` matches are replayed whole, many in a task.
    Larger ones are spread over tasks.
    """
    keys = ["competition", "season"]
    large = history.groupBy(*keys).count().filter(F.col("count") > most_in_memory).select(*keys)
    home_points, away_points = (points_for_outcome(outcome_for("result", home)) for home in (True, False))
    goal_diff = F.col("home_goals") - F.col("away_goals")
    usual = history.join(large, keys, "left_anti").repartition(*keys).sortWithinPartitions(*keys).select(
        "competition", F.col("season").alias("name"), "match_id", F.unix_date("date").alias("day"), "home_team", "away_team",
        "home_goals", "away_goals", goal_diff.alias("home_diff"), (-goal_diff).alias("away_diff"),
        *[F.coalesce(p, F.lit(0)).alias(c) for p, c in ((home_points, "home_points"), (away_points, "away_points"))])
    replayed = usual.mapInPandas(_season_by_season, "match_id long, home_position int, away_position int")
    return replayed.unionByName(_positions_side_by_side(history.join(large, keys, "left_semi")))


def head_to_head(history: DataFrame, n: int = FORM_N, seasons: DataFrame | None = None) -> DataFrame:
    """Last ``n`` meetings of today's two teams in any season, seen from today's home team.

    Meetings are windowed per unordered pair (``least``/``greatest`` of the
    names) across seasons. Each meeting is first expressed from the pair's
    first team, summed over the frame, then turned towards today's sides. With
    ``seasons`` only the matches of those (competition, season) pairs are
    returned; meetings of all seasons still count.
    """
    first = F.least("home_team", "away_team")
    home_is_first = F.col("home_team") == first
    first_won = (F.col("result") == "H") & home_is_first | (F.col("result") == "A") & ~home_is_first
    second_won = (F.col("result") == "H") & ~home_is_first | (F.col("result") == "A") & home_is_first
    meetings = history.select(
        "match_id", "competition", "season", "date", first.alias("first"), F.greatest("home_team", "away_team").alias("second"),
        home_is_first.alias("home_first"), first_won.alias("first_won"), (F.col("result") == "D").alias("drawn"), second_won.alias("second_won"),
        F.when(home_is_first, F.col("home_goals")).otherwise(F.col("away_goals")).alias("first_goals"),
        F.when(home_is_first, F.col("away_goals")).otherwise(F.col("home_goals")).alias("second_goals"),
    )
    w = (
        Window.partitionBy("competition", "first", "second")
        .orderBy("date", "match_id")
        .rowsBetween(-n, -1)
    )
    framed = meetings.select(
        "match_id", "competition", "season", "home_first",
        F.count("*").over(w).alias("k"),
        F.count_if("first_won").over(w).alias("fw"),
        F.count_if("drawn").over(w).alias("dr"),
        F.count_if("second_won").over(w).alias("sw"),
        F.sum("first_goals").over(w).alias("fg"),
        F.sum("second_goals").over(w).alias("sg"),
    )
    if seasons is not None:
        framed = framed.join(seasons, ["competition", "season"], "left_semi")
    hf = F.col("home_first")

    def mean(c: str) -> F.Column:
        return F.coalesce(F.col(c) / F.when(F.col("k") > 0, F.col("k")), F.lit(0.0))

    return framed.select(
        "match_id",
        F.when(hf, F.col("fw")).otherwise(F.col("sw")).cast("int").alias("h2h_home_wins"),
        F.col("dr").cast("int").alias("h2h_draws"),
        F.when(hf, F.col("sw")).otherwise(F.col("fw")).cast("int").alias("h2h_away_wins"),
        F.when(hf, mean("fg")).otherwise(mean("sg")).cast("double").alias("home_avg_h2h_goals"),
        F.when(hf, mean("sg")).otherwise(mean("fg")).cast("double").alias("away_avg_h2h_goals"),
    )


def attach_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Integer label of each side by exact team name within the competition; null when missing."""
    lab = labels.select("competition", "team", "label")
    return (
        df.join(lab.withColumnsRenamed({"team": "home_team", "label": "home_team_label"}),
                ["competition", "home_team"], "left")
        .join(lab.withColumnsRenamed({"team": "away_team", "label": "away_team_label"}),
              ["competition", "away_team"], "left")
    )


def match_features(history: DataFrame, labels: DataFrame, seasons: DataFrame | None = None) -> DataFrame:
    """The 25-feature training table, one row per historical match.

    ``seasons`` asks for the matches of some (competition, season) pairs only. All
    features but the past meetings rest on the match's own season, so the other
    seasons are read for those alone.
    """
    asked = history if seasons is None else history.join(seasons, ["competition", "season"], "left_semi")
    totals_cols = {
        "win_form": "{side}_win_form", "draw_form": "{side}_draw_form", "loss_form": "{side}_loss_form",
        "points": "{side}_points", "goals_for": "{side}_team_goals_for",
        "goals_against": "{side}_team_goals_against", "goal_diff": "{side}_team_goal_diff",
    }
    team_part = fold_sides(side_state(asked), totals_cols)
    base = asked.select("match_id", "competition", "season", "match_week", "home_team", "away_team", "result")
    joined = (
        attach_labels(base, labels)
        .join(team_part, "match_id")
        .join(match_position(asked), "match_id")
        .join(head_to_head(history, seasons=seasons), "match_id")
    )
    return joined.select(
        "match_id", "competition", "season", "match_week", "home_team", "away_team", "result",
        *[
            (F.abs(F.col("home_position") - F.col("away_position")).cast("int").alias(c) if c == "position_gap"
             else F.abs(F.col("home_points") - F.col("away_points")).cast("int").alias(c) if c == "points_gap"
             else F.col(c))
            for c in FEATURE_COLUMNS
        ],
    )
