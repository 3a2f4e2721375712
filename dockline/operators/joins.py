"""Many-to-one joins that keep partitions balanced when the join keys are skewed."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline.functions.expressions import comma_separated, named_columns
from dockline.session import materialize

# Only the most frequent keys are salted. No other key can hold more than 0.2% of the rows, and
# adaptive query execution handles the remaining skew.
MAX_HOT_KEYS = 500
# Salting splits a hot key into buckets this many times smaller than an average partition.
SALT_BUCKETS_PER_PARTITION = 256
# A batch's key span is split into up to about KEY_STEPS buckets and pushed down to the scan as at most KEY_RANGES ranges.
KEY_STEPS = 4096
KEY_RANGES = 32


@dataclass(frozen=True, eq=False)
class Lookup:
    """A lookup ``table`` with at most one row per join key. The ``on`` columns must exist on both sides."""

    table: DataFrame
    on: Sequence[str]
    how: str = "left"
    nulls_match: bool = False

    @property
    def key_hash(self) -> str:
        """SQL expression that hashes the join key, including null and composite keys."""
        return f"xxhash64({comma_separated(self.on)})"


def join_lookups(df: DataFrame, lookups: Sequence[Lookup], row_id: str) -> DataFrame:
    """Join each lookup table to ``df`` in the order given, adding its non-key columns.

    Tables within the session's broadcast threshold are broadcast. Larger ones use a shuffle join,
    with hot keys salted by ``row_id`` to spread their rows across partitions.
    """
    large_lookups = [lookup for lookup in lookups if not fits_broadcast(lookup.table)]
    salt_buckets = dict(zip(large_lookups, _estimate_salt_buckets(df, large_lookups)))
    for lookup in lookups:
        if lookup in salt_buckets:
            df = _salted_join(df, lookup, salt_buckets[lookup], row_id)
        else:
            df = join_on(
                df,
                F.broadcast(lookup.table),
                lookup.on,
                lookup.how,
                nulls_match=lookup.nulls_match,
            )
    return df


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the planner's size for ``table`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )


def join_on(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join on columns of the same name, keeping only the left side's join keys."""
    right_aliases = {name: f"_right_{name}" for name in on}
    equality_op = "<=>" if nulls_match else "="
    condition = " AND ".join(
        f"{name} {equality_op} {alias}" for name, alias in right_aliases.items()
    )
    return left_df.join(
        right_df.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())


def semi_join_batch(table_df: DataFrame, batch_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of a large stored table whose integer ``key`` occurs in ``batch_df``.

    The batch's key ranges are pushed down to the scan for file skipping, so an outlying old key adds only
    one range. A small batch's keys are broadcast to avoid shuffling the table.
    """
    keys_df = materialize(batch_df.select(key).dropna().distinct())
    range_predicate = " OR ".join(
        f"{key} BETWEEN {low}L AND {high}L"
        for low, high in _compute_key_ranges(keys_df, key)
    )
    return table_df.filter(range_predicate or "false").join(keys_df, key, "left_semi")


def anti_join_table(batch_df: DataFrame, table_df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``batch_df`` whose integer ``key`` is not in a stored table, without shuffling the table."""
    keys_df = table_df.select(key)
    return batch_df.join(
        keys_df if fits_broadcast(keys_df) else semi_join_batch(keys_df, batch_df, key),
        key,
        "left_anti",
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def combine_single_rows(dfs: Iterable[DataFrame]) -> DataFrame:
    """Combine DataFrames of at most one row each into a single row with all their columns."""
    union_df = union_all(dfs)
    return union_df.agg(
        *named_columns(**{name: f"max({name})" for name in union_df.columns})
    )


def _compute_key_ranges(keys_df: DataFrame, key: str) -> list[tuple[int, int]]:
    """Return at most ``KEY_RANGES`` inclusive ranges that cover all keys, split at the widest gaps."""
    min_key, max_key = keys_df.selectExpr(f"min({key})", f"max({key})").first()
    if min_key is None:
        return []
    bucket_col = F.shiftright(key, ((max_key - min_key) // KEY_STEPS).bit_length())
    _, lower_bounds, upper_bounds = zip(
        *sorted(keys_df.groupBy(bucket_col).agg(F.min(key), F.max(key)).collect())
    )
    indices_by_gap = sorted(
        range(1, len(lower_bounds)), key=lambda i: upper_bounds[i - 1] - lower_bounds[i]
    )
    split_points = [0, *sorted(indices_by_gap[: KEY_RANGES - 1]), len(lower_bounds)]
    return [
        (lower_bounds[start], upper_bounds[end - 1])
        for start, end in pairwise(split_points)
    ]


def _estimate_salt_buckets(
    df: DataFrame, lookups: Sequence[Lookup]
) -> list[dict[int, int]]:
    """For each lookup, map hot key hashes to salt bucket counts. All key frequencies are estimated in one scan."""
    if not lookups:
        return []
    total_buckets = SALT_BUCKETS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    top_k_exprs = (
        f"approx_top_k({lookup.key_hash}, {MAX_HOT_KEYS})" for lookup in lookups
    )
    row_count, *top_keys = df.selectExpr("count(*)", *top_k_exprs).first()
    bucket_size = max(row_count / total_buckets, 1)
    return [
        {
            key: math.ceil(count / bucket_size)
            for key, count in keys
            if count > bucket_size
        }
        for keys in top_keys
    ]


def _salted_join(
    df: DataFrame, lookup: Lookup, salt_buckets: dict[int, int], row_id: str
) -> DataFrame:
    """Join by spreading each hot key's rows across salt buckets and replicating its lookup row to every bucket."""
    if not salt_buckets:
        return join_on(
            df, lookup.table, lookup.on, lookup.how, nulls_match=lookup.nulls_match
        )
    hot_keys = comma_separated(f"{key}L" for key in salt_buckets)
    buckets_by_key = f"map_from_arrays(array({hot_keys}), array({comma_separated(salt_buckets.values())}))"
    bucket_count_expr = (
        f"if({lookup.key_hash} IN ({hot_keys}), {buckets_by_key}[{lookup.key_hash}], 1)"
    )
    salted_df = df.select(
        "*", *named_columns(_salt=f"pmod(hash({row_id}), {bucket_count_expr})")
    )
    replicated_df = lookup.table.select(
        "*", *named_columns(_salt=f"explode(sequence(0, {bucket_count_expr} - 1))")
    )
    return join_on(
        salted_df,
        replicated_df,
        [*lookup.on, "_salt"],
        lookup.how,
        nulls_match=lookup.nulls_match,
    ).drop("_salt")
