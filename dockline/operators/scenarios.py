"""Fill in defaults for what-if orders and validate them before scoring."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockline import schemas
from dockline.functions.delivery import flag
from dockline.functions.expressions import named_columns, quoted
from dockline.operators.features import FEATURES
from dockline.operators.joins import Lookup, join_lookups
from dockline.operators.value_lists import DOMAINS, Domain
from dockline.session import materialize


class Bounds(NamedTuple):
    """The inclusive range and default value of a numeric input."""

    lowest: float
    highest: float
    default: float


# Valid range and default for each of the predictor's numeric inputs.
NUMERIC_INPUTS = {
    "days_for_shipping_scheduled": Bounds(0, 10, 2),
    "order_item_quantity": Bounds(1, 50, 1),
    "sales": Bounds(0, 10000, 120),
    "order_profit_per_order": Bounds(-500, 2000, 15),
    "order_item_discount_rate": Bounds(0, 1, 0.05),
    "order_day_of_week": Bounds(1, 7, 1),
    "order_month": Bounds(1, 12, 1),
}


@dataclass(frozen=True)
class Choices:
    """Allowed values for the categorical inputs, reused across scenarios. Each list's first entry is its default."""

    lists: DataFrame
    defaults: dict[str, str]

    @classmethod
    def of(cls, value_lists_df: DataFrame) -> Choices:
        """Materialize ``value_lists_df`` once and collect the default for each domain."""
        lists_df = materialize(value_lists_df)
        return cls(
            lists_df,
            dict(lists_df.filter("position = 1").select("domain", "value").collect()),
        )

    def lookup(self, domain: Domain) -> Lookup:
        """Build a lookup that adds a value's position in the domain's list as ``place_in_<domain>``."""
        entries_df = self.lists.filter(f"domain = '{domain.name}'").select(
            "value", "position"
        )
        return Lookup(
            entries_df.toDF(domain.feature, f"place_in_{domain.name}"), [domain.feature]
        )


def prepare_scenarios(scenarios_df: DataFrame, choices: Choices) -> DataFrame:
    """Return each scenario with all fifteen features and an ``is_valid`` flag.

    Null inputs are filled with defaults. A scenario is valid if its numeric inputs are within bounds and its
    categorical inputs are allowed values. The quarter and discount amount are derived only for valid scenarios.
    """
    range_checks = [
        f"{name} BETWEEN {bounds.lowest} AND {bounds.highest}"
        for name, bounds in NUMERIC_INPUTS.items()
    ]
    domain_checks = [f"place_in_{domain.name} IS NOT NULL" for domain in DOMAINS]
    discount = "try_cast(bround(sales * order_item_discount_rate, 2) AS decimal(10,2))"
    derived_cols = named_columns(
        order_quarter="if(is_valid, smallint((order_month + 2) div 3), NULL)",
        order_item_discount=f"if(is_valid, {discount}, NULL)",
    )
    return (
        join_lookups(
            _with_defaults(scenarios_df, choices),
            [choices.lookup(domain) for domain in DOMAINS],
            "scenario_id",
        )
        .select(
            "*", *named_columns(is_valid=" AND ".join(range_checks + domain_checks))
        )
        .select("*", *derived_cols)
        .select("scenario_id", "submitted_at", *FEATURES, "is_valid")
    )


def _with_defaults(scenarios_df: DataFrame, choices: Choices) -> DataFrame:
    column_types = schemas.TABLES["order_scenarios"]
    input_exprs = {"is_international": flag("is_international")}
    for name, bounds in NUMERIC_INPUTS.items():
        input_exprs[name] = (
            f"coalesce({name}, CAST({bounds.default} AS {column_types[name]}))"
        )
    for domain in DOMAINS:
        if domain.name in choices.defaults:
            input_exprs[domain.feature] = (
                f"coalesce({domain.feature}, {quoted(choices.defaults[domain.name])})"
            )
    return scenarios_df.withColumns(
        {name: F.expr(sql) for name, sql in input_exprs.items()}
    )
