"""SQL predicates that classify an order line as on time, late or delivered.

The predicates use different columns and can disagree: on time compares actual and scheduled shipping
days, late and cancelled check the delivery status, and OTIF (on time, in full) uses both.
"""

# The order system's delivery statuses.
LATE = "Late delivery"
EARLY = "Advance shipping"
ON_TIME = "Shipping on time"
CANCELLED = "Shipping canceled"

DELAY_DAYS = "(int(days_for_shipping_real) - days_for_shipping_scheduled)"
IS_ON_TIME = "(days_for_shipping_real <= days_for_shipping_scheduled)"
IS_OTIF = f"({IS_ON_TIME} AND delivery_status <> '{CANCELLED}')"
IS_LATE = f"(delivery_status = '{LATE}')"
IS_CANCELLED = f"(delivery_status = '{CANCELLED}')"
IS_DELIVERED = f"(delivery_status IN ('{LATE}', '{EARLY}', '{ON_TIME}'))"
IS_INTERNATIONAL = "(origin_market <> destination_market)"


def flag(condition: str) -> str:
    """Return SQL that evaluates to 1 if ``condition`` is true, and 0 if it is false or null."""
    return f"if({condition}, 1, 0)"
