"""Positions and neighbours of rows within groups of any size.

A plain window sorts each group in one task. These operators first deal rows
over tasks by ranges of group and order, so a group that holds a large share of
all rows spans many tasks, and then connect the ranges through one small row
per range and group. Group columns must not be NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmfold.session import shared_dir

_RANGE = "__range"


def _dealt(df: DataFrame, group: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Deal rows by ranges, numbered in order; stored, so that the numbers stay true."""
    shared_dir(df.sparkSession)
    return (df.repartitionByRange(*[F.col(g) for g in group], *order)
            .withColumn(_RANGE, F.spark_partition_id()).checkpoint(eager=True))


def with_positions(df: DataFrame, group: Sequence[str], order: Sequence[Column], into: str = "position") -> DataFrame:
    """Add each row's position in its group, from 1; ``order`` should leave no ties."""
    dealt = _dealt(df, group, order)
    earlier = Window.partitionBy(*group).orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    before = (dealt.groupBy(_RANGE, *group).agg(F.count(F.lit(1)).alias("__n"))
              .select(_RANGE, *group, F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__before")))
    inside = Window.partitionBy(_RANGE, *group).orderBy(*order)
    return (dealt.withColumn(into, F.row_number().over(inside)).join(before, [_RANGE, *group])
            .withColumn(into, F.col(into) + F.col("__before")).drop(_RANGE, "__before"))


def with_previous(df: DataFrame, group: Sequence[str], order: str, into: str = "previous") -> DataFrame:
    """Add the value of ``order`` in the row before, within the group; NULL in its first row."""
    dealt = _dealt(df, group, [F.col(order)])
    last = (dealt.groupBy(_RANGE, *group).agg(F.max(order).alias("__last"))
            .select(_RANGE, *group, F.lag("__last").over(Window.partitionBy(*group).orderBy(_RANGE)).alias("__last")))
    inside = F.lag(order).over(Window.partitionBy(_RANGE, *group).orderBy(order))
    return (dealt.withColumn(into, inside).join(last, [_RANGE, *group])
            .withColumn(into, F.coalesce(into, "__last")).drop(_RANGE, "__last"))
