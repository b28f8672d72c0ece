"""The live season: canonical fixtures and the weekly feature regime.

The weekly regime sees, for a fixture of week ``w``, only played fixtures of
strictly lower weeks of the same competition and season, whatever their
dates. Team state is therefore a ``rangeBetween(unboundedPreceding, -1)``
frame over ``match_week`` per team-season; recent form keeps the last five
played matches by sorting a bounded per-team list (a season's matches).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchframe.functions import parse_fixture_date, render_date, result_from_goals, strip_ws

KEY = ["competition", "season", "match_week", "home_team", "away_team"]
FORM_N = 5
# Stands in for a missing date so that undated fixtures sort first within a week.
def _earliest() -> F.Column:
    return F.lit("0001-01-01").cast("date")


def alias_map(aliases: DataFrame) -> DataFrame:
    """``(competition, alias) -> team``; an alias naming several teams maps to the smallest."""
    return aliases.groupBy("competition", "alias").agg(F.min("team").alias("canonical"))


def canonical_names(fixtures: DataFrame, aliases: DataFrame) -> DataFrame:
    """Trim both team names and replace exact aliases of the same competition.

    Adds ``home_mapped`` / ``away_mapped``. The alias map is one row per
    alias, joined twice on ``(competition, name)``; adaptive execution
    broadcasts it when its measured size allows.
    """
    amap = alias_map(aliases)
    df = fixtures.withColumns({"home_team": strip_ws("home_team"), "away_team": strip_ws("away_team")})
    for side in ("home", "away"):
        m = amap.select(
            "competition", F.col("alias").alias(f"{side}_team"), F.col("canonical").alias(f"_{side}_canon")
        )
        df = df.join(m, ["competition", f"{side}_team"], "left")
        df = df.withColumns({
            f"{side}_mapped": F.col(f"_{side}_canon").isNotNull(),
            f"{side}_team": F.coalesce(F.col(f"_{side}_canon"), F.col(f"{side}_team")),
        }).drop(f"_{side}_canon")
    return df


def live_fixtures(fixtures: DataFrame, aliases: DataFrame) -> DataFrame:
    """The canonical live fixture list ``F``.

    Names canonicalised; one row per key (the lowest ``fixture_id``); rows
    without a week dropped. Adds ``played`` (both goals present), ``result``
    refreshed from the goals when played, and the parsed ``date_value``.
    """
    named = canonical_names(fixtures, aliases).drop("home_mapped", "away_mapped")
    named = named.filter(F.col("match_week").isNotNull())
    first = named.groupBy(*KEY).agg(F.min("fixture_id").alias("fixture_id"))
    f = named.join(first, KEY + ["fixture_id"], "left_semi")
    played = F.col("home_goals").isNotNull() & F.col("away_goals").isNotNull()
    return f.withColumns({
        "played": played,
        "result": F.when(played, result_from_goals("home_goals", "away_goals")).otherwise(F.col("result")),
        "date_value": parse_fixture_date("date"),
    })


def fixture_sides(f: DataFrame, result_col: str = "result", use_goals: bool = True) -> DataFrame:
    """Two rows per fixture with the side's team, goals and (when counted) outcome.

    ``counted`` marks rows that enter team state: played fixtures when
    ``use_goals`` (weekly regime), else rows with a non-null ``result_col``
    (forecast regime, where predictions count like results).
    """
    def side(venue: str, team: str, gf: str, ga: str, win: str, loss: str) -> F.Column:
        r = F.col(result_col)
        outcome = F.when(r == win, "W").when(r == "D", "D").when(r == loss, "L")
        return F.struct(
            F.lit(venue).alias("venue"), F.col(team).alias("team"),
            F.col(gf).cast("int").alias("goals_for"), F.col(ga).cast("int").alias("goals_against"),
            outcome.alias("outcome"),
        )

    counted = F.col("played") if use_goals else F.col(result_col).isNotNull()
    rows = f.select(
        "fixture_id", "competition", "season", "match_week", "date_value", counted.alias("counted"),
        F.inline(F.array(
            side("home", "home_team", "home_goals", "away_goals", "H", "A"),
            side("away", "away_team", "away_goals", "home_goals", "A", "H"),
        )),
    )
    pts = F.when(F.col("outcome") == "W", 3).when(F.col("outcome") == "D", 1).when(F.col("outcome") == "L", 0)
    return rows.withColumn("points", F.when(F.col("counted"), pts))


def _week_frame(keys: list) -> Window:
    return Window.partitionBy(*keys).orderBy("match_week").rangeBetween(Window.unboundedPreceding, -1)


def _last_n(items: F.Column, n: int) -> F.Column:
    """Latest ``n`` elements of a list of ``(match_week, date, fixture_id, ...)`` structs."""
    return F.slice(F.sort_array(items, asc=False), 1, n)


def team_week_state(sides: DataFrame, n: int = FORM_N, goals_in_state: bool = True) -> DataFrame:
    """Per fixture side: form over its last ``n`` counted matches of lower weeks, and totals.

    Unplayed (uncounted) rows get state but never enter anyone's state.
    """
    w = _week_frame(["competition", "season", "team"])
    counted = F.col("counted")
    item = F.when(counted, F.struct(
        "match_week", F.coalesce("date_value", _earliest()).alias("d"), "fixture_id", "outcome"))
    recent = _last_n(F.collect_list(item).over(w), n)
    cols = {
        "win_form": F.size(F.filter(recent, lambda x: x.outcome == "W")),
        "draw_form": F.size(F.filter(recent, lambda x: x.outcome == "D")),
        "loss_form": F.size(F.filter(recent, lambda x: x.outcome == "L")),
        "points": F.coalesce(F.sum(F.when(counted, F.col("points"))).over(w), F.lit(0)),
    }
    if goals_in_state:
        gf = F.coalesce(F.sum(F.when(counted, F.col("goals_for"))).over(w), F.lit(0))
        ga = F.coalesce(F.sum(F.when(counted, F.col("goals_against"))).over(w), F.lit(0))
        cols.update({"goals_for": gf, "goals_against": ga, "goal_diff": gf - ga})
    return sides.select(
        "fixture_id", "venue", "competition", "season", "match_week", "team",
        *[c.cast("int").alias(k) for k, c in cols.items()],
    )


def fold_fixture_sides(state: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Fold per-side rows back to one row per fixture, naming columns per side."""
    aggs = [
        F.first(F.when(F.col("venue") == side, F.col(src)), ignorenulls=True).alias(out.format(side=side))
        for side in ("home", "away")
        for src, out in columns.items()
    ]
    return state.groupBy("fixture_id").agg(*aggs)


STATE_COLUMNS = {
    "win_form": "{side}_win_form", "draw_form": "{side}_draw_form", "loss_form": "{side}_loss_form",
    "points": "{side}_points", "goals_for": "{side}_team_goals_for",
    "goals_against": "{side}_team_goals_against", "goal_diff": "{side}_team_goal_diff",
}


def weekly_state(f: DataFrame, n: int = FORM_N) -> DataFrame:
    """Each fixture's form, points and goal totals of both teams at the start of its week."""
    state = team_week_state(fixture_sides(f), n)
    return fold_fixture_sides(state, STATE_COLUMNS)


def weekly_position(f: DataFrame, result_col: str = "result", use_goals: bool = True) -> DataFrame:
    """Position of every team at the start of every week of its competition, idle teams included.

    The grid is teams x distinct weeks per competition; team-week sums are
    pre-aggregated before the grid join, and a running sum per team over
    earlier weeks gives each week's table.
    """
    sides = fixture_sides(f, result_col, use_goals)
    teams = sides.select("competition", "team").distinct()
    weeks = f.select("competition", "match_week").distinct()
    per_week = sides.filter(F.col("counted")).groupBy("competition", "team", "match_week").agg(
        F.sum("points").alias("p"),
        F.sum(F.col("goals_for") - F.col("goals_against")).alias("gd"),
        F.sum("goals_for").alias("gf"),
    )
    grid = teams.join(weeks, "competition").join(per_week, ["competition", "team", "match_week"], "left")
    before = Window.partitionBy("competition", "team").orderBy("match_week").rowsBetween(
        Window.unboundedPreceding, -1)
    totals = grid.select(
        "competition", "team", "match_week",
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).cast("int").alias(o)
          for c, o in (("p", "points"), ("gd", "goal_diff"), ("gf", "goals_for"))],
    )
    rank = Window.partitionBy("competition", "match_week").orderBy(
        F.col("points").desc(), F.col("goal_diff").desc(), F.col("goals_for").desc(), F.col("team").asc())
    return totals.select(
        "competition", "match_week", "team", F.row_number().over(rank).cast("int").alias("position"),
        "points", "goal_diff", "goals_for",
    )


def attach_positions(f: DataFrame, positions: DataFrame) -> DataFrame:
    """Each side's position at the start of the fixture's week."""
    pos = positions.select("competition", "match_week", "team", "position")
    return (
        f.join(pos.withColumnsRenamed({"team": "home_team", "position": "home_position"}),
               ["competition", "match_week", "home_team"], "left")
        .join(pos.withColumnsRenamed({"team": "away_team", "position": "away_position"}),
              ["competition", "match_week", "away_team"], "left")
    )


def weekly_head_to_head(f: DataFrame, n: int = FORM_N, result_col: str = "result",
                        use_goals: bool = True) -> DataFrame:
    """Last ``n`` counted meetings of the fixture's pair in lower weeks of the season, by venue.

    Counts follow the venue of each meeting, not today's teams: a meeting won
    by its home side counts as a home win whoever hosts today.
    """
    first = F.least("home_team", "away_team")
    second = F.greatest("home_team", "away_team")
    w = Window.partitionBy("competition", "season", first, second).orderBy("match_week").rangeBetween(
        Window.unboundedPreceding, -1)
    counted = F.col("played") if use_goals else F.col(result_col).isNotNull()
    item = F.when(counted, F.struct(
        "match_week", F.coalesce("date_value", _earliest()).alias("d"), "fixture_id",
        F.col(result_col).alias("r"),
        F.col("home_goals").cast("double").alias("hg"), F.col("away_goals").cast("double").alias("ag")))
    recent = _last_n(F.collect_list(item).over(w), n)
    framed = f.select("fixture_id", recent.alias("m"))
    k = F.size("m")

    def mean(field: str) -> F.Column:
        total = F.aggregate("m", F.lit(0.0), lambda acc, x: acc + F.coalesce(x[field], F.lit(0.0)))
        return F.when(k > 0, total / k).otherwise(F.lit(0.0))

    return framed.select(
        "fixture_id",
        F.size(F.filter("m", lambda x: x.r == "H")).cast("int").alias("h2h_home_wins"),
        F.size(F.filter("m", lambda x: x.r == "D")).cast("int").alias("h2h_draws"),
        F.size(F.filter("m", lambda x: x.r == "A")).cast("int").alias("h2h_away_wins"),
        mean("hg").alias("home_avg_h2h_goals"),
        mean("ag").alias("away_avg_h2h_goals"),
    )


WEEKLY_FEATURE_COLUMNS = [
    "home_win_form", "home_draw_form", "home_loss_form", "away_win_form", "away_draw_form", "away_loss_form",
    "home_position", "away_position", "home_points", "away_points", "position_gap", "points_gap",
    "home_team_label", "away_team_label", "h2h_home_wins", "h2h_draws", "h2h_away_wins",
    "home_avg_h2h_goals", "away_avg_h2h_goals",
    "home_team_goals_for", "home_team_goals_against", "home_team_goal_diff",
    "away_team_goals_for", "away_team_goals_against", "away_team_goal_diff",
]


def weekly_features(f: DataFrame) -> DataFrame:
    """The live-season table with refreshed results and the 25 weekly features."""
    with_pos = attach_positions(f, weekly_position(f))
    joined = (
        with_pos.join(weekly_state(f), "fixture_id", "left")
        .join(weekly_head_to_head(f), "fixture_id", "left")
    )
    return joined.withColumns({
        "position_gap": F.abs(F.col("home_position") - F.col("away_position")).cast("int"),
        "points_gap": F.abs(F.col("home_points") - F.col("away_points")).cast("int"),
    })


def render_fixture_dates(f: DataFrame) -> DataFrame:
    """Replace the date text by its ``yyyy/MM/dd`` rendering (null when unreadable)."""
    return f.withColumn("date", render_date(parse_fixture_date("date")))
