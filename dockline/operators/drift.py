"""Measure feature drift between the classifier's training data and new order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dockline.functions.expressions import comma_separated, named_columns
from dockline.operators.features import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES
from dockline.operators.joins import union_all
from dockline.operators.ordering import with_running_totals
from dockline.session import materialize

# Lower bound on each bin's share, so that an empty bin doesn't make the PSI infinite.
MIN_BIN_SHARE = 0.0001


def feature_drift(
    baseline_df: DataFrame, current_df: DataFrame, num_quantiles: int = 10
) -> DataFrame:
    """Compute each feature's population stability index (PSI) against the baseline, or null if either input is empty.

    Categorical features get one bin per value. Numeric features are binned at the baseline's exact quantiles, and
    nulls get a separate bin. Each input is scanned once and aggregated into counts per distinct value.
    """
    values_df = union_all(
        [
            _unpivot_features(baseline_df, "in_base"),
            _unpivot_features(current_df, "in_new"),
        ]
    )
    count_cols = named_columns(in_base="count(in_base)", in_new="count(in_new)")
    counts_df = materialize(
        values_df.groupBy("feature", "level", "number").agg(*count_cols)
    )
    when_clauses = " ".join(
        f"WHEN '{feature}' THEN {' + '.join(['0', *(f'int(number > {edge!r}D)' for edge in bin_edges)])}"
        for feature, bin_edges in _quantile_cuts(counts_df, num_quantiles).items()
    )
    bin_expr = f"if(number IS NULL, NULL, CASE feature {when_clauses} END)"
    bins_df = counts_df.groupBy("feature", "level", *named_columns(bin=bin_expr)).agg(
        *named_columns(in_base="sum(in_base)", in_new="sum(in_new)")
    )
    share_exprs = {
        f"share_{source}": f"greatest(try_divide({source}, sum({source}) OVER (PARTITION BY feature)), {MIN_BIN_SHARE}D)"
        for source in ("in_base", "in_new")
    }
    all_features_df = baseline_df.sparkSession.sql(
        f"SELECT explode(array({comma_separated(map(repr, FEATURES))})) AS feature"
    )
    psi_expr = "sum((share_in_new - share_in_base) * ln(share_in_new / share_in_base))"
    return (
        union_all([bins_df.select("*", *named_columns(**share_exprs)), all_features_df])
        .groupBy("feature")
        .agg(
            *named_columns(
                base_rows="coalesce(sum(in_base), 0)",
                new_rows="coalesce(sum(in_new), 0)",
                bins="count(in_base)",
                unseen_rows="coalesce(sum(in_new) FILTER (WHERE in_base = 0), 0)",
                psi=f"if(sum(in_base) > 0 AND sum(in_new) > 0, {psi_expr}, NULL)",
            )
        )
    )


def _unpivot_features(df: DataFrame, source_col: str) -> DataFrame:
    entries = [f"'{name}', {name}, double(NULL)" for name in CATEGORICAL_FEATURES]
    entries += [f"'{name}', string(NULL), double({name})" for name in NUMERIC_FEATURES]
    return df.selectExpr(
        f"stack({len(entries)}, {comma_separated(entries)}) AS (feature, level, number)",
        f"true AS {source_col}",
    )


def _quantile_cuts(counts_df: DataFrame, num_quantiles: int) -> dict[str, list[float]]:
    """Return each numeric feature's bin edges: the distinct nearest-rank quantiles of the baseline."""
    baseline_counts_df = counts_df.filter("number IS NOT NULL AND in_base > 0").select(
        "feature", "number", "in_base"
    )
    cumulative_df = with_running_totals(
        baseline_counts_df, ["feature", "number"], so_far="in_base"
    )
    ranks, offset = [], 0
    for _, total in sorted(
        baseline_counts_df.groupBy("feature").sum("in_base").collect()
    ):
        ranks += [
            offset + (total * step + num_quantiles - 1) // num_quantiles
            for step in range(1, num_quantiles)
        ]
        offset += total
    rank_filter = " OR ".join(
        f"so_far - in_base < {rank}L AND {rank}L <= so_far" for rank in ranks
    )
    edge_rows = cumulative_df.filter(rank_filter or "false").collect()
    return {
        feature: [row.number for row in edge_rows if row.feature == feature]
        for feature in NUMERIC_FEATURES
    }
