"""Deduplication, ranking and row numbering that avoid processing a large group in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockline.functions.expressions import comma_separated, named_columns
from dockline.operators.joins import MAX_HOT_KEYS
from dockline.session import materialize

# monotonically_increasing_id() stores the partition ID in its upper bits and the row index in the lower 33.
_PARTITION_ID = "int(shiftright(_sorted_id, 33))"
_INDEX_IN_PARTITION = f"(_sorted_id & {2**33 - 1})"


def first_per_key(df: DataFrame, key_cols: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the lowest ``order_by`` value for each key. Null keys are treated as equal."""
    return _deduplicate_by_key(df, key_cols, "min_by", order_by)


def last_per_key(df: DataFrame, key_cols: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the highest ``order_by`` value for each key. Null keys are treated as equal."""
    return _deduplicate_by_key(df, key_cols, "max_by", order_by)


def first_per_key_sorted(
    df: DataFrame, key_col: str, order_by: str, keys_df: DataFrame
) -> DataFrame:
    """Deduplicate like ``first_per_key`` on an integer key and sort by that key, in a single shuffle.

    Range partitioning can't split a key, so hot keys are deduplicated before the shuffle.
    They are detected in ``keys_df``, a cheaper source of the same ``key_col`` and ``order_by`` columns.
    """
    row_count, top_keys = keys_df.selectExpr(
        "count(*)", f"approx_top_k({key_col}, {MAX_HOT_KEYS})"
    ).first()
    if hot_keys := [
        value
        for value, count in top_keys
        if count > max(row_count / MAX_HOT_KEYS, MAX_HOT_KEYS)
    ]:
        min_values = [
            value
            for _, value in keys_df.filter(F.col(key_col).isin(hot_keys))
            .groupBy(key_col)
            .agg(F.min(order_by))
            .collect()
        ]
        df = df.filter(
            ~F.col(key_col).isin(hot_keys) | F.col(order_by).isin(min_values)
        )
    row_number = F.row_number().over(Window.partitionBy(key_col).orderBy(order_by))
    return (
        df.repartitionByRange(key_col)
        .withColumn("_place", row_number)
        .filter("_place = 1")
        .drop("_place")
    )


def _deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], agg_func: str, order_by: str
) -> DataFrame:
    """Keep one row per key. Uses an aggregate so each task reduces a hot key to one row before the shuffle."""
    value_cols = comma_separated(name for name in df.columns if name not in key_cols)
    deduplicated_df = df.groupBy(*key_cols).agg(
        *named_columns(_row=f"{agg_func}(struct({value_cols}), {order_by})")
    )
    return deduplicated_df.select(*key_cols, "_row.*")


def with_rank(
    df: DataFrame, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Prepend a 1-based ``position`` column to a small report, such as one with a row per market.

    For results that grow with the data, use ``with_row_number``.
    """
    position = F.row_number().over(Window.partitionBy(*within).orderBy(*order_by))
    return df.select(position.alias("position"), "*")


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    top_n: int,
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, with ``position``.

    Groups can be of any size, because each task applies the limit before the shuffle.
    """
    return with_rank(df, order_by, within=group_cols).filter(f"position <= {top_n}")


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers from ``after + 1``, sorted by ``order_by``. Scales to any number of rows."""
    sorted_df = _materialize_sorted_partitions(df, order_by)
    (offset,) = _partition_offset_exprs(sorted_df, ["1"])
    return sorted_df.select(
        *df.columns,
        *named_columns(
            **{output_col: f"{after + 1}L + {offset} + {_INDEX_IN_PARTITION}"}
        ),
    )


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **exprs: str
) -> DataFrame:
    """Add one column per keyword with the inclusive running total of its integer expression, sorted by ``order_by``."""
    sorted_df = _materialize_sorted_partitions(df, order_by)
    window_spec = (
        f"PARTITION BY {_PARTITION_ID} ORDER BY _sorted_id ROWS UNBOUNDED PRECEDING"
    )
    running_totals = {
        name: f"{offset} + sum({expr}) OVER ({window_spec})"
        for (name, expr), offset in zip(
            exprs.items(), _partition_offset_exprs(sorted_df, list(exprs.values()))
        )
    }
    return sorted_df.select(*df.columns, *named_columns(**running_totals))


def _materialize_sorted_partitions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Sort into balanced range partitions and materialize them, since recomputing could sample different bounds."""
    return materialize(
        df.orderBy(*order_by).selectExpr(
            "*", "monotonically_increasing_id() AS _sorted_id"
        )
    )


def _partition_offset_exprs(sorted_df: DataFrame, exprs: Sequence[str]) -> list[str]:
    """Build SQL for each expression's sum over all preceding partitions. Collects one row per partition."""
    if len(sorted_df.inputFiles()) == 1:
        return ["0L"] * len(exprs)
    sums = F.expr(
        f"array({comma_separated(f'coalesce(sum({expr}), 0)' for expr in exprs)})"
    )
    totals_by_id = dict(sorted_df.groupBy(F.expr(_PARTITION_ID)).agg(sums).collect())
    partition_totals = [
        totals_by_id.get(index, [0] * len(exprs))
        for index in range(max(totals_by_id, default=0) + 1)
    ]
    return [
        f"array({comma_separated(f'{offset}L' for offset in accumulate(expr_totals, initial=0))})[{_PARTITION_ID}]"
        for expr_totals in zip(*partition_totals)
    ]
