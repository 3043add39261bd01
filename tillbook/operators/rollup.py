"""Rollups with an exact distinct count at every level.

`rollup` with a distinct count copies every row once per level and shuffles all the copies. This
module flags each member's first row in a group instead. The flags are additive, so every level
can be derived from a small aggregate at the finest grain.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.keys import with_hash_prefix


def rollup_distinct(
    df: DataFrame,
    hierarchies: Sequence[Sequence[str]],
    member_col: str,
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Group by every prefix of each hierarchy, including the grand total.

    Returns `grouped_by`, the array of a row's grouping columns; the hierarchy columns, null where
    rolled up; the totals of `sum_cols` under their original names; and `members`, the distinct
    non-null count of `member_col`. A member's window has at most one row per finest-grain group.
    """
    group_cols = list(
        dict.fromkeys(name for hierarchy in hierarchies for name in hierarchy)
    )
    sum_exprs = [F.sum(name).alias(name) for name in sum_cols]
    flags: dict[tuple[str, ...], Column] = {}
    for hierarchy in hierarchies:
        flags |= _flag_first_in_group(member_col, tuple(hierarchy))
    flag_names = {level: f"_first_{i}" for i, level in enumerate(flags)}

    member_totals = df.groupBy(*group_cols, member_col).agg(F.count("*"), *sum_exprs)
    flag_exprs = {
        flag_names[level]: flag & F.isnotnull(member_col)
        for level, flag in flags.items()
    }
    finest_grain = (
        member_totals.withColumns(flag_exprs)
        .groupBy(*group_cols)
        .agg(
            *sum_exprs, *(F.count_if(name).alias(name) for name in flag_names.values())
        )
    )
    levels = [
        F.struct(
            F.lit(list(level)).cast("array<string>").alias("grouped_by"),
            *(
                F.when(F.lit(column in level), F.col(column)).alias(column)
                for column in group_cols
            ),
            F.col(name).alias("members"),
        )
        for level, name in flag_names.items()
    ]
    return (
        finest_grain.select(F.inline(F.array(*levels)), *sum_cols)
        .groupBy("grouped_by", *group_cols)
        .agg(*sum_exprs, F.sum("members").alias("members"))
    )


def _flag_first_in_group(
    member_col: str, hierarchy: tuple[str, ...]
) -> dict[tuple[str, ...], Column]:
    window = Window.partitionBy(with_hash_prefix(member_col)).orderBy(*hierarchy)
    is_first = F.row_number().over(window) == 1
    flags = {(): is_first}
    for depth, column in enumerate(hierarchy, start=1):
        is_first = is_first | ~F.col(column).eqNullSafe(F.lag(column).over(window))
        flags[hierarchy[:depth]] = is_first
    return flags
