"""Running totals and look-ahead within groups, also for a group that fills many tasks.

A window function reads each group in one task. Here rows are sorted into ranges
first, and a large group spans several. Each range is worked on alone; what the
ranges before or after it contribute is one row for each range and group that
crosses its border, so every task can hold all of those.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remitmatch.session import materialize


def in_ranges(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """``rows`` sorted into ranges by ``group`` and ``order``, whose number is ``part``. Written once, so that it stays."""
    ranged = rows.repartitionByRange(*group, *order).withColumn("part", F.spark_partition_id())
    return materialize(ranged, rows.sparkSession, "ranges")[0]


def _with_other_ranges(ranged: DataFrame, group: list[str], inside: Column, carried: Column, parts: Column) -> DataFrame:
    """``ranged`` with ``carried``, an aggregate over the ``inside`` of the group's ranges that come earlier in the order ``parts``."""
    of_group = Window.partitionBy(*group)
    crossing = (
        ranged.groupBy("part", *group).agg(inside.alias("inside"))
        .withColumns({"ranges": F.count(F.lit(1)).over(of_group), "carried": carried.over(of_group.orderBy(parts).rowsBetween(Window.unboundedPreceding, -1))})
        .where("ranges > 1").select(F.col("part").alias("at_part"), *[F.col(g).alias(f"at_{g}") for g in group], "carried")
    )
    same = reduce(and_, [F.col(g).eqNullSafe(F.col(f"at_{g}")) for g in group], F.col("part") == F.col("at_part"))
    return ranged.join(F.broadcast(crossing), same, "left").drop("at_part", *[f"at_{g}" for g in group])


def running_total(ranged: DataFrame, group: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """Add the exact sum of ``value`` over the group's rows up to each row.

    ``order`` must tell the rows of a group apart. ``ranged`` comes from :func:`in_ranges`.
    """
    rows = _with_other_ranges(ranged, group, F.sum(value), F.sum("inside"), F.asc("part"))
    here = F.sum(value).over(Window.partitionBy("part", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return rows.withColumn(name, here + F.coalesce("carried", F.lit(0))).drop("carried")


def next_value(ranged: DataFrame, group: list[str], order: list[str], value: str, name: str) -> DataFrame:
    """Add the first non-null ``value`` of the group's rows from each row on.

    Rows are read backwards, since a window that reaches to the end of its group is computed anew for every row.
    """
    first = F.min_by(value, F.when(F.col(value).isNotNull(), F.struct(*order)))
    rows = _with_other_ranges(ranged, group, first, F.last("inside", ignorenulls=True), F.desc("part"))
    backwards = Window.partitionBy("part", *group).orderBy(*[F.desc(c) for c in order])
    here = F.last(value, ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, 0))
    return rows.withColumn(name, F.coalesce(here, "carried")).drop("carried")
