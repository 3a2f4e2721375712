"""Build the five dimension tables from typed order lines.

Lines are ordered by ``feed_pos``. Each dimension member takes all its attributes from its first
line, and surrogate keys are assigned in order of first appearance, so the output is deterministic
regardless of how the input is partitioned.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from dockline import schemas
from dockline.functions.dates import day_key, iso_weekday
from dockline.functions.expressions import comma_separated, named_columns
from dockline.operators.joins import fits_broadcast, join_on, semi_join_batch
from dockline.operators.ordering import first_per_key, with_row_number
from dockline.operators.star import Star
from dockline.session import materialize

CITY_KEY = ("city", "country")


def days(lines: DataFrame) -> DataFrame:
    """Return one row per distinct order or shipping date, using ISO weeks and calendar years."""
    return (
        lines.selectExpr("stack(2, date(order_date), date(shipping_date)) AS full_date")
        .filter("full_date IS NOT NULL")
        .distinct()
        .select(
            named_columns(
                date_key=day_key("full_date"),
                full_date="full_date",
                day_of_month="smallint(day(full_date))",
                day_of_week=iso_weekday("full_date"),
                day_name="date_format(full_date, 'EEEE')",
                week_of_year="smallint(weekofyear(full_date))",
                month_number="smallint(month(full_date))",
                month_name="date_format(full_date, 'MMMM')",
                quarter="smallint(quarter(full_date))",
                year="smallint(year(full_date))",
                is_weekend=f"tinyint({iso_weekday('full_date')} >= 6)",
            )
        )
    )


def customers(lines: DataFrame) -> DataFrame:
    """Return one row per customer, with attributes from their first order line."""
    return _first_seen_attributes(lines, "customer_id", schemas.CUSTOMER_ATTRIBUTES)


def products(lines: DataFrame) -> DataFrame:
    """Return one row per product, with attributes (including category and department) from its first order line."""
    return _first_seen_attributes(lines, "product_card_id", schemas.PRODUCT_ATTRIBUTES)


def _first_seen_attributes(
    lines: DataFrame, natural_key: str, attributes: Sequence[str]
) -> DataFrame:
    candidates_df = lines.filter(f"{natural_key} IS NOT NULL").selectExpr(
        natural_key, *attributes, "feed_pos AS first_seen"
    )
    return first_per_key(candidates_df, [natural_key], "first_seen")


def shipping_modes(lines: DataFrame) -> DataFrame:
    """Return one row per distinct shipping mode."""
    return (
        lines.filter("shipping_mode_name IS NOT NULL")
        .groupBy("shipping_mode_name")
        .agg(*named_columns(first_seen="min(feed_pos)"))
    )


def extract_places(lines: DataFrame) -> DataFrame:
    """Return the distinct order and customer locations, both assigned to the line's market.

    Only order locations have a region, so they take precedence over customer locations during
    deduplication.
    """
    locations_df = lines.selectExpr(
        "feed_pos",
        f"""stack(2,
            false, {comma_separated(schemas.ORDER_LOCATION_COLUMNS)}, order_region,
            true, {comma_separated(schemas.CUSTOMER_LOCATION_COLUMNS)}, NULL
        ) AS (of_customer, {comma_separated(schemas.LOCATION_COLUMNS)}, region)""",
    )
    candidates_df = (
        locations_df.groupBy(*schemas.LOCATION_COLUMNS, "region", "of_customer")
        .agg(*named_columns(feed_pos="min(feed_pos)"))
        .select(
            *schemas.LOCATION_COLUMNS,
            "region",
            *named_columns(first_seen="struct(of_customer, feed_pos)"),
        )
    )
    return first_per_key(candidates_df, schemas.LOCATION_COLUMNS, "first_seen")


def extract_coordinates(lines: DataFrame) -> DataFrame:
    """Return the first complete latitude/longitude pair for each order city and country."""
    return (
        lines.filter("latitude IS NOT NULL AND longitude IS NOT NULL")
        .groupBy(*named_columns(city="order_city", country="order_country"))
        .agg(
            *named_columns(
                latitude="min_by(latitude, feed_pos)",
                longitude="min_by(longitude, feed_pos)",
                located_at="min(feed_pos)",
            )
        )
    )


def with_coordinates(locations_df: DataFrame, coordinates_df: DataFrame) -> DataFrame:
    """Left join coordinates to locations on city and country, ignoring state and market."""
    return join_on(
        locations_df,
        coordinates_df.drop("located_at"),
        CITY_KEY,
        "left",
        nulls_match=True,
    )


def located_places(lines: DataFrame) -> DataFrame:
    """Return the distinct locations in ``lines`` with their coordinates."""
    return with_coordinates(extract_places(lines), extract_coordinates(lines))


@dataclass(frozen=True)
class Dimension:
    """A dimension's table name, natural key and function for extracting its members from order lines.

    ``grows`` marks a dimension that scales with business volume. Its natural key must be a single integer column.
    """

    table: str
    natural_key: tuple[str, ...]
    members: Callable[[DataFrame], DataFrame]
    grows: bool = False

    @property
    def key(self) -> str:
        """The primary key column."""
        return schemas.primary_key(self.table)

    def build(self, lines: DataFrame) -> DataFrame:
        """Build the full dimension table from ``lines`` only."""
        return self.keyed(self.members(lines)).select(*schemas.TABLES[self.table])

    def additions(self, lines: DataFrame, existing_df: DataFrame) -> DataFrame:
        """Return the rows to append for members that appear in ``lines`` but not in ``existing_df``."""
        existing_keys_df = self.named_by(existing_df.select(*self.natural_key), lines)
        new_members_df = join_on(
            self.members(lines),
            existing_keys_df,
            self.natural_key,
            "left_anti",
            nulls_match=True,
        )
        return self.keyed(new_members_df, existing_df).select(
            *schemas.TABLES[self.table]
        )

    def named_by(self, existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        """Return at least the rows that ``batch_df`` references, pruning large tables to avoid shuffling them."""
        if not self.grows or fits_broadcast(existing_df):
            return existing_df
        return materialize(semi_join_batch(existing_df, batch_df, *self.natural_key))

    def keyed(
        self, members_df: DataFrame, existing_df: DataFrame | None = None
    ) -> DataFrame:
        """Assign surrogate keys to new members, continuing from the maximum existing key."""
        if self.key in self.natural_key:
            return members_df
        max_key = (
            0
            if existing_df is None
            else existing_df.selectExpr(f"coalesce(max({self.key}), 0)").first()[0]
        )
        return with_row_number(members_df, ["first_seen"], self.key, after=max_key)


DATE = Dimension("dim_date", ("date_key",), days)
CUSTOMER = Dimension("dim_customer", ("customer_id",), customers, grows=True)
PRODUCT = Dimension("dim_product", ("product_card_id",), products, grows=True)
GEOGRAPHY = Dimension("dim_geography", schemas.LOCATION_COLUMNS, located_places)
SHIPPING_MODE = Dimension("dim_shipping_mode", ("shipping_mode_name",), shipping_modes)

SURROGATE_KEYED = (CUSTOMER, PRODUCT, GEOGRAPHY, SHIPPING_MODE)
DIMENSIONS = (DATE, *SURROGATE_KEYED)


def prune_dimensions(star: Star, lines: DataFrame) -> Star:
    """Replace each surrogate-keyed dimension with a key lookup table sufficient for this batch of ``lines``."""
    key_lookups = {
        dimension.table: dimension.named_by(
            star[dimension.table].select(dimension.key, *dimension.natural_key), lines
        )
        for dimension in SURROGATE_KEYED
    }
    return ChainMap(key_lookups, star)
