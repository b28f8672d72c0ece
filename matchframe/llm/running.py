"""Running totals over a whole table without sending it through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchframe.sources.storage import materialize


def with_running_totals(rows: DataFrame, order: list[str], totals: dict[str, str], within: list[str] | None = None) -> DataFrame:
    """Add, for each ``new: value`` in ``totals``, the sum of ``value`` over all earlier rows.

    Rows are ordered by ``order``, separately for each combination of the
    ``within`` columns (which must not be null). The table is range-partitioned
    and written once, so its parts are fixed; the parts' own totals (one row
    per part and group) are summed up, and each row adds what precedes it in
    its part. A group larger than a part simply spans several parts. Rows that
    tie in every order column may take each other's place.
    """
    within = within or []
    parts = materialize(rows.repartitionByRange(*within, *order).withColumn("_part", F.spark_partition_id()))
    group = Window.partitionBy(*within) if within else Window.partitionBy(F.lit(0))
    before = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = (
        parts.groupBy("_part", *within)
        .agg(*(F.sum(value).alias(f"_sum_{new}") for new, value in totals.items()))
        .select("_part", *within, *(F.coalesce(F.sum(f"_sum_{new}").over(before), F.lit(0)).alias(f"_base_{new}") for new in totals))
    )
    inside = Window.partitionBy("_part", *within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    placed = parts.select("*", *(F.coalesce(F.sum(value).over(inside), F.lit(0)).alias(f"_own_{new}") for new, value in totals.items()))
    return (
        placed.join(bases, ["_part", *within])
        .withColumns({new: F.col(f"_own_{new}") + F.col(f"_base_{new}") for new in totals})
        .drop("_part", *(f"_own_{new}" for new in totals), *(f"_base_{new}" for new in totals))
    )
