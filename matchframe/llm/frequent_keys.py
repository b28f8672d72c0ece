"""Joins whose rows may nearly all carry the same few keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys that are broadcast at most.
MOST_FREQUENT = 100_000


def join_counted(rows: DataFrame, table: DataFrame, key: str, times: str, most: int = MOST_FREQUENT) -> DataFrame:
    """Inner join of ``rows`` with ``table``, which has one row per ``key`` and, as ``times``, how often it occurs.

    Keys that make up at least one ``most``-th of all occurrences are broadcast:
    there are at most ``most`` of them, whatever the size of the data. The
    others are shuffled, and none of them can fill a task. ``table`` is read
    several times and should be stored.
    """
    total = table.agg(F.sum(times)).first()[0] or 0
    is_frequent = F.col(times) * F.lit(most).cast("decimal(20,0)") >= F.lit(total)
    frequent = F.broadcast(table.where(is_frequent))
    rest = rows.join(frequent.select(key), key, "left_anti").join(table.where(~is_frequent), key)
    return rows.join(frequent, key).unionByName(rest)
