"""Change detection and incremental updates of stored tables from incoming order lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from dockline import schemas
from dockline.functions.expressions import comma_separated, named_columns, quoted
from dockline.operators import dimensions, facts
from dockline.operators.joins import Lookup, join_lookups, semi_join_batch, union_all
from dockline.operators.kpis import MONTH_COLUMNS, aggregate_demand
from dockline.operators.ordering import first_per_key, last_per_key
from dockline.operators.star import Star
from dockline.session import materialize


def detect_customer_changes(lines: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Return the ``dim_customer`` upserts from each customer's latest order line, with an ``action`` column."""
    latest = (
        lines.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            *named_columns(
                first_seen="min(feed_pos)",
                latest=f"max_by(struct({comma_separated(schemas.CUSTOMER_ATTRIBUTES)}), feed_pos)",
            )
        )
        .select("customer_id", "first_seen", "latest.*")
    )
    existing = dimensions.CUSTOMER.named_by(dim_customer, lines)
    changes = materialize(
        _detect_upserts(latest, existing, "customer_id", schemas.CUSTOMER_ATTRIBUTES)
    )
    updates = changes.filter("action = 'updated'").select("*", "stored.customer_key")
    inserts = dimensions.CUSTOMER.keyed(
        changes.filter("action = 'inserted'"), dim_customer
    )
    return updates.unionByName(inserts).select(
        *schemas.TABLES["dim_customer"], "action"
    )


def detect_line_changes(lines: DataFrame, star: Star) -> DataFrame:
    """Return the ``fact_orders`` upserts from each order line's latest version, with an ``action`` column.

    Updates overwrite the 16 line attributes but preserve the existing ``order_id`` and dimension foreign keys.
    """
    versions = facts.fact_versions(lines, dimensions.prune_dimensions(star, lines))
    latest = last_per_key(versions, ["order_item_id"], "feed_pos")
    preserved_keys = {
        name: f"if(stored IS NULL, {name}, stored.{name})"
        for name in ("order_id", *schemas.FOREIGN_KEYS)
    }
    existing = semi_join_batch(star["fact_orders"], lines, "order_item_id")
    return _detect_upserts(
        latest, existing, "order_item_id", schemas.LINE_ATTRIBUTES
    ).select(
        "order_item_id",
        *named_columns(**preserved_keys),
        *schemas.LINE_ATTRIBUTES,
        "action",
    )


def _detect_upserts(
    incoming: DataFrame,
    existing: DataFrame,
    join_key: str,
    compare_columns: Sequence[str],
) -> DataFrame:
    """Return new or changed ``incoming`` rows, with ``action`` and the existing row as a ``stored`` struct."""
    is_unchanged = " AND ".join(f"{name} <=> stored.{name}" for name in compare_columns)
    return (
        incoming.join(
            existing.selectExpr(join_key, "struct(*) AS stored"), join_key, "left"
        )
        .filter(f"stored IS NULL OR NOT ({is_unchanged})")
        .select("*", *named_columns(action="if(stored IS NULL, 'inserted', 'updated')"))
    )


def with_actions(merged: DataFrame, changes: DataFrame, join_key: str) -> DataFrame:
    """Mark every row of a merged table as inserted, updated or unchanged."""
    return merged.join(changes.select(join_key, "action"), join_key, "left").select(
        *merged.columns, *named_columns(action="coalesce(action, 'unchanged')")
    )


def uncounted_lines(lines: DataFrame, counted_lines: DataFrame) -> DataFrame:
    """Select the monthly demand inputs from the first version of each line whose id is not in ``counted_lines``."""
    versions = lines.filter(facts.HAS_LINE_IDS).selectExpr(
        "order_item_id",
        "feed_pos",
        "trunc(date(order_date), 'month') AS month",
        "product_card_id",
        "order_item_quantity",
        "sales",
        "order_profit_per_order",
    )
    return first_per_key(
        facts.filter_new_lines(versions, counted_lines), ["order_item_id"], "feed_pos"
    )


def product_categories(lines: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Look up each incoming product's category in ``dim_product``. New products use their first order line."""
    products = dim_product.selectExpr(
        "product_card_id", "category_name", "false AS is_new", "product_key AS place"
    )
    existing = dimensions.PRODUCT.named_by(products, lines)
    incoming = lines.filter("product_card_id IS NOT NULL").selectExpr(
        "product_card_id", "category_name", "true AS is_new", "feed_pos AS place"
    )
    return first_per_key(
        existing.unionByName(incoming), ["product_card_id"], "struct(is_new, place)"
    ).drop("is_new", "place")


def aggregate_new_demand(new_lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Aggregate monthly demand from the ``uncounted_lines`` rows that have a product and an order date."""
    dated_lines = new_lines.filter("month IS NOT NULL").select(
        "*",
        *named_columns(
            year="smallint(year(month))",
            month_number="smallint(month(month))",
            month_name="date_format(month, 'MMMM')",
        ),
    )
    categorised_lines = join_lookups(
        dated_lines,
        [Lookup(categories, ["product_card_id"], "inner")],
        row_id="order_item_id",
    )
    return aggregate_demand(categorised_lines).selectExpr(
        "*", "order_lines AS added_lines"
    )


def merge_monthly_demand(demand: DataFrame, new_demand: DataFrame) -> DataFrame:
    """Add ``new_demand`` to the existing totals and return all rows for the affected months."""
    affected_demand = demand.join(new_demand, ["year", "month_number"], "left_semi")
    return (
        union_all([affected_demand, new_demand])
        .groupBy(*MONTH_COLUMNS, "category_name")
        .agg(
            *named_columns(
                **{
                    name: f"sum({name})"
                    for name in ("order_lines", "added_lines", "units_sold")
                }
            ),
            *named_columns(
                **{
                    name: f"CAST(sum({name}) AS decimal(22,2))"
                    for name in ("sales", "profit")
                }
            ),
        )
    )


def to_comparable_rows(
    artifact: str, df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Convert rows of any schema to ``artifact``, ``key`` and ``content``, plus a null-key row marking the artifact."""
    key_expr = (
        f"to_json(struct({comma_separated(key_columns)}))" if key_columns else "''"
    )
    json_rows = df.select(
        *named_columns(
            artifact=quoted(artifact), key=key_expr, content="to_json(struct(*))"
        )
    )
    return union_all(
        [json_rows, df.sparkSession.sql(f"SELECT {quoted(artifact)} AS artifact")]
    )


def diff_artifacts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two ``to_comparable_rows`` outputs, counting rows before, after, added, removed and changed per artifact."""
    combined = union_all(
        [
            before.withColumnRenamed("content", "old"),
            after.withColumnRenamed("content", "new"),
        ]
    )
    pairs = combined.groupBy("artifact", "key").agg(
        *named_columns(old="max(old)", new="max(new)")
    )
    return pairs.groupBy("artifact").agg(
        *named_columns(
            rows_before="count(old)",
            rows_after="count(new)",
            rows_added="count_if(old IS NULL AND new IS NOT NULL)",
            rows_removed="count_if(old IS NOT NULL AND new IS NULL)",
            rows_changed="count_if(old <> new)",
        )
    )
