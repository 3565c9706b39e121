"""Counts and exact distinct members at every combination of levels of several hierarchies."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cube(rows: DataFrame, axes: list[list[str]], member: str, sums: list[str],
         count_name: str, member_name: str, partitions: int) -> DataFrame:
    """One row for each choice of a level on every axis and each combination of its values.

    An axis lists its columns from the top down; its levels are none of them (all), the first, the
    first two and so on. Columns below the chosen level are null. ``sums`` are added up,
    ``count_name`` counts the rows and ``member_name`` the distinct values of ``member``.

    Rows are first added up for each member at the lowest level and dealt to ``partitions`` by
    member. A member is then whole in one of them, so that its rows for all levels are made and
    added up there and never travel. What is left to count has each member once, however often
    it occurs, and the top level is spread over all tasks.
    """
    columns = [c for axis in axes for c in axis]
    totals = [F.sum(c).alias(c) for c in [count_name, *sums]]
    lowest = rows.groupBy(*columns, member).agg(
        F.count(F.lit(1)).alias(count_name), *[F.sum(c).alias(c) for c in sums])
    levels = [{c for part in choice for c in part}
              for choice in product(*[[axis[:i] for i in range(len(axis) + 1)] for axis in axes])]
    types = dict(rows.dtypes)
    cells = F.array(*[F.struct(F.lit(i).alias("level"), *[
        (F.col(c) if c in level else F.lit(None).cast(types[c])).alias(c) for c in columns])
        for i, level in enumerate(levels)])
    by_member = lowest.repartition(partitions, member).select(
        member, count_name, *sums, F.explode(cells).alias("cell")).select(
        member, count_name, *sums, "cell.*").groupBy("level", *columns, member).agg(*totals)
    return by_member.groupBy("level", *columns).agg(
        *totals, F.count(F.lit(1)).alias(member_name)).select(
        *columns, count_name, member_name, *sums)
