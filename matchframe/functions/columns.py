"""Reusable column expressions.

They are plain ``pyspark.sql.functions`` compositions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

__all__ = [
    "strip_ws",
    "result_from_goals",
    "outcome_for",
    "points_for_outcome",
    "normalize_season",
    "is_valid_season",
    "parse_match_date",
    "parse_fixture_date",
    "render_date",
    "whole_goals",
    "TABLE_ORDER",
]


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs, newlines)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(" \t\n\x0b\f\r"))


def result_from_goals(home: Column | str, away: Column | str) -> Column:
    """``H``/``D``/``A`` from the two goal counts; null when either is missing."""
    h = F.col(home) if isinstance(home, str) else home
    a = F.col(away) if isinstance(away, str) else away
    return F.when(h > a, F.lit("H")).when(h < a, F.lit("A")).when(h == a, F.lit("D"))


def outcome_for(result: Column | str, venue_is_home: Column | bool) -> Column:
    """``W``/``D``/``L`` of a match result seen from one side."""
    r = F.col(result) if isinstance(result, str) else result
    home = F.lit(venue_is_home) if isinstance(venue_is_home, bool) else venue_is_home
    won = F.when(home, F.lit("H")).otherwise(F.lit("A"))
    lost = F.when(home, F.lit("A")).otherwise(F.lit("H"))
    return F.when(r == won, F.lit("W")).when(r == F.lit("D"), F.lit("D")).when(r == lost, F.lit("L"))


def points_for_outcome(outcome: Column | str) -> Column:
    """League points of an outcome: 3 for a win, 1 for a draw, 0 for a loss."""
    o = F.col(outcome) if isinstance(outcome, str) else outcome
    return F.when(o == "W", F.lit(3)).when(o == "D", F.lit(1)).when(o == "L", F.lit(0))


def normalize_season(col: Column | str) -> Column:
    """Trim a season label and widen ``YYYY-YY`` to ``YYYY-YYYY``.

    The short form is widened only when its two digits are the last two digits
    of the first year plus one (``1999-00`` becomes ``1999-2000``); anything else
    is returned trimmed and unchanged, to be judged by :func:`is_valid_season`.
    """
    s = strip_ws(col)
    first = F.substring(s, 1, 4)
    nxt = first.try_cast("int") + 1
    widened = F.concat(first, F.lit("-"), nxt.cast("string"))
    ok = F.lpad((nxt % 100).cast("string"), 2, "0") == F.substring(s, 6, 2)
    # Full labels are told apart by their length, which is quicker than a pattern.
    return F.when((F.length(s) == 7) & s.rlike(r"^\d{4}-\d{2}$") & ok, widened).otherwise(s)


def is_valid_season(col: Column | str) -> Column:
    """True for ``YYYY-YYYY`` labels whose years are consecutive."""
    s = F.col(col) if isinstance(col, str) else col
    y1 = F.substring(s, 1, 4).cast("int")
    y2 = F.substring(s, 6, 4).cast("int")
    return F.coalesce(s.rlike(r"^\d{4}-\d{4}$") & (y2 == y1 + 1), F.lit(False))


def _try_date(text: Column, fmt: str, shape: Column) -> Column:
    """The date, read only where the text has the ``shape`` of the format: failed attempts are slow."""
    return F.when(shape, F.try_to_date(text, fmt))


def parse_match_date(col: Column | str) -> Column:
    """Results dates: ``yyyy-MM-dd`` or ``dd/MM/yyyy``; impossible dates give null."""
    s = strip_ws(col)
    slashes = F.contains(s, F.lit("/"))
    return F.coalesce(_try_date(s, "yyyy-MM-dd", ~slashes), _try_date(s, "dd/MM/yyyy", slashes))


def parse_fixture_date(col: Column | str) -> Column:
    """Fixture dates: ``yyyy/MM/dd``, ``yyyy-MM-dd`` or ``dd/MM/yyyy``; impossible dates give null."""
    s = strip_ws(col)
    slashes, day_first = F.contains(s, F.lit("/")), F.substring(s, 3, 1) == "/"
    return F.coalesce(
        _try_date(s, "yyyy/MM/dd", slashes & ~day_first), _try_date(s, "yyyy-MM-dd", ~slashes), _try_date(s, "dd/MM/yyyy", day_first)
    )


def render_date(col: Column | str) -> Column:
    """Render a date as ``yyyy/MM/dd`` text, the format fixture files use."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyy/MM/dd")


def whole_goals(text: Column | str) -> Column:
    """Goal count from reported text: a trimmed non-negative whole number, optionally ``.0``."""
    s = strip_ws(text)
    digits = F.regexp_extract(s, r"^(\d+)(\.0)?$", 1)
    return F.when(digits != "", digits.try_cast("int"))


# League table order: points, goal difference, goals scored (all descending), then name.
TABLE_ORDER = ("points", "goal_diff", "goals_for", "team")
