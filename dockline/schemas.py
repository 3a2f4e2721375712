"""Schema definitions for the order lines, the star schema and the other input tables."""

from __future__ import annotations

from typing import NamedTuple


class LineColumn(NamedTuple):
    """A column of a raw order line. ``width`` is its maximum length in the warehouse, in characters."""

    name: str
    header: str
    type: str
    width: int | None = None
    stored: bool = True


# The order system's CSV headers, with the warehouse name and type of each.
LINE_COLUMNS = (
    LineColumn("order_item_id", "Order Item Id", "bigint"),
    LineColumn("order_id", "Order Id", "bigint"),
    LineColumn("order_date", "order date (DateOrders)", "timestamp_ntz"),
    LineColumn("shipping_date", "shipping date (DateOrders)", "timestamp_ntz"),
    LineColumn("shipping_mode_name", "Shipping Mode", "string", 50),
    LineColumn("customer_id", "Customer Id", "bigint"),
    LineColumn("customer_segment", "Customer Segment", "string", 50),
    LineColumn("customer_city", "Customer City", "string", 100),
    LineColumn("customer_state", "Customer State", "string", 50),
    LineColumn("customer_country", "Customer Country", "string", 50),
    LineColumn("customer_zipcode", "Customer Zipcode", "string", 20),
    LineColumn("market", "Market", "string", 50),
    LineColumn("order_region", "Order Region", "string", 100),
    LineColumn("order_country", "Order Country", "string", 100),
    LineColumn("order_state", "Order State", "string", 100),
    LineColumn("order_city", "Order City", "string", 100),
    LineColumn("order_zipcode", "Order Zipcode", "string", stored=False),
    LineColumn("latitude", "Latitude", "decimal(10,6)"),
    LineColumn("longitude", "Longitude", "decimal(10,6)"),
    LineColumn("product_card_id", "Product Card Id", "bigint"),
    LineColumn("product_name", "Product Name", "string", 255),
    LineColumn("product_price", "Product Price", "decimal(10,2)"),
    LineColumn("product_status", "Product Status", "smallint"),
    LineColumn("category_id", "Category Id", "bigint"),
    LineColumn("category_name", "Category Name", "string", 100),
    LineColumn("department_id", "Department Id", "bigint"),
    LineColumn("department_name", "Department Name", "string", 100),
    LineColumn("product_category_id", "Product Category Id", "bigint", stored=False),
    LineColumn("order_status", "Order Status", "string", 50),
    LineColumn("delivery_status", "Delivery Status", "string", 50),
    LineColumn("payment_type", "Type", "string", 50),
    LineColumn("days_for_shipping_real", "Days for shipping (real)", "smallint"),
    LineColumn(
        "days_for_shipping_scheduled", "Days for shipment (scheduled)", "smallint"
    ),
    LineColumn("late_delivery_risk", "Late_delivery_risk", "tinyint"),
    LineColumn("order_item_quantity", "Order Item Quantity", "smallint"),
    LineColumn("order_item_product_price", "Order Item Product Price", "decimal(10,2)"),
    LineColumn("order_item_discount", "Order Item Discount", "decimal(10,2)"),
    LineColumn("order_item_discount_rate", "Order Item Discount Rate", "decimal(6,4)"),
    LineColumn("order_item_total", "Order Item Total", "decimal(12,2)"),
    LineColumn("sales", "Sales", "decimal(12,2)"),
    LineColumn("order_profit_per_order", "Order Profit Per Order", "decimal(12,2)"),
    LineColumn("order_item_profit_ratio", "Order Item Profit Ratio", "decimal(6,4)"),
    LineColumn("benefit_per_order", "Benefit per order", "decimal(12,2)"),
    LineColumn("sales_per_customer", "Sales per customer", "decimal(12,2)"),
)
STORED_COLUMNS = tuple(column for column in LINE_COLUMNS if column.stored)
LINE_TYPES = {column.name: column.type for column in LINE_COLUMNS}
MAX_LENGTHS = {column.name: column.width for column in LINE_COLUMNS if column.width}

LINE_IDS = ("order_item_id", "order_id")
LINE_DATES = ("order_date", "shipping_date")
LINE_ATTRIBUTES = (
    "order_status",
    "delivery_status",
    "payment_type",
    "days_for_shipping_real",
    "days_for_shipping_scheduled",
    "late_delivery_risk",
    "order_item_quantity",
    "order_item_product_price",
    "order_item_discount",
    "order_item_discount_rate",
    "order_item_total",
    "sales",
    "order_profit_per_order",
    "order_item_profit_ratio",
    "benefit_per_order",
    "sales_per_customer",
)
CUSTOMER_ATTRIBUTES = (
    "customer_segment",
    "customer_city",
    "customer_state",
    "customer_country",
    "customer_zipcode",
)
PRODUCT_ATTRIBUTES = (
    "product_name",
    "product_price",
    "product_status",
    "category_id",
    "category_name",
    "department_id",
    "department_name",
)

# A location's natural key, and the matching line columns for the order and customer locations.
LOCATION_COLUMNS = ("city", "state", "country", "market")
ORDER_LOCATION_COLUMNS = ("order_city", "order_state", "order_country", "market")
CUSTOMER_LOCATION_COLUMNS = (
    "customer_city",
    "customer_state",
    "customer_country",
    "market",
)

FOREIGN_KEYS = {
    "order_date_key": "dim_date",
    "shipping_date_key": "dim_date",
    "customer_key": "dim_customer",
    "product_key": "dim_product",
    "order_geography_key": "dim_geography",
    "customer_geography_key": "dim_geography",
    "shipping_mode_key": "dim_shipping_mode",
}


def _line_types(*names: str) -> dict[str, str]:
    return {name: LINE_TYPES[name] for name in names}


# Dimensions come before the fact table, and each table's first column is its primary key.
WAREHOUSE_TABLES = {
    "dim_date": {
        "date_key": "bigint",
        "full_date": "date",
        "day_of_month": "smallint",
        "day_of_week": "smallint",
        "day_name": "string",
        "week_of_year": "smallint",
        "month_number": "smallint",
        "month_name": "string",
        "quarter": "smallint",
        "year": "smallint",
        "is_weekend": "tinyint",
    },
    "dim_customer": {
        "customer_key": "bigint",
        **_line_types("customer_id", *CUSTOMER_ATTRIBUTES),
    },
    "dim_product": {
        "product_key": "bigint",
        **_line_types("product_card_id", *PRODUCT_ATTRIBUTES),
    },
    "dim_geography": {
        "geography_key": "bigint",
        **dict.fromkeys((*LOCATION_COLUMNS, "region"), "string"),
        **_line_types("latitude", "longitude"),
    },
    "dim_shipping_mode": {
        "shipping_mode_key": "bigint",
        "shipping_mode_name": "string",
    },
    "fact_orders": {
        **_line_types(*LINE_IDS),
        **dict.fromkeys(FOREIGN_KEYS, "bigint"),
        **_line_types(*LINE_ATTRIBUTES),
    },
}

TABLES = {
    **WAREHOUSE_TABLES,
    "order_feed": {
        "feed_pos": "bigint",
        "received_at": "timestamp",
        **LINE_TYPES,
        **dict.fromkeys(LINE_DATES, "string"),
    },
    "extract_files": {
        "file_id": "bigint",
        "file_name": "string",
        "received_at": "timestamp",
        "content": "binary",
    },
    "order_scenarios": {
        "scenario_id": "bigint",
        "submitted_at": "timestamp",
        "shipping_mode_name": "string",
        "customer_segment": "string",
        "category_name": "string",
        "origin_market": "string",
        "payment_type": "string",
        "days_for_shipping_scheduled": "smallint",
        "order_item_quantity": "smallint",
        "sales": "decimal(12,2)",
        "order_profit_per_order": "decimal(12,2)",
        "order_item_discount_rate": "decimal(6,4)",
        "order_day_of_week": "smallint",
        "order_month": "smallint",
        "is_international": "boolean",
    },
    "score_log": {
        "score_id": "bigint",
        "order_item_id": "bigint",
        "model_name": "string",
        "scored_at": "timestamp",
        "p_late": "double",
    },
}


def ddl(table: str) -> str:
    """Return the table's schema as a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in TABLES[table].items())


def primary_key(table: str) -> str:
    """Return the name of a warehouse table's primary key column."""
    return next(iter(WAREHOUSE_TABLES[table]))
