"""Classify clickstream actions. The log has no kind column, so the kind is inferred from ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, count_if, when

from footfall.functions.text import parse_id_list

# Sentinel value in the click id columns of non-click actions.
MISSING_ID = -1


def is_id_present(id_col: str) -> Column:
    """Return whether a click id column is neither null nor ``MISSING_ID``."""
    return col(id_col).isNotNull() & (col(id_col) != MISSING_ID)


def is_category_click() -> Column:
    """Return whether the action is a category click."""
    return is_id_present("click_category_id")


def is_product_click() -> Column:
    """Return whether the action is a product click. Product ids start at 1."""
    return col("click_product_id") > 0


def has_order() -> Column:
    """Return whether the action includes an order, regardless of its kind."""
    return col("order_category_ids").isNotNull()


def has_payment() -> Column:
    """Return whether the action includes a payment, regardless of its kind."""
    return col("pay_category_ids").isNotNull()


def category_action_kind() -> Column:
    """Classify an action for category counts, in order of precedence: click, order or pay."""
    is_click = is_category_click()
    is_order = has_order()
    is_payment = has_payment()
    return when(is_click, "click").when(is_order, "order").when(is_payment, "pay")


def kind() -> Column:
    """Classify an action by :func:`category_action_kind`, falling back to search, then view."""
    return (
        category_action_kind()
        .when(col("search_keyword").isNotNull(), "search")
        .otherwise("view")
    )


def count_by_kind(kind_col: Column, *kinds: str) -> list[Column]:
    """Return a ``<kind>_count`` aggregate that counts the actions of each of ``kinds``."""
    return [count_if(kind_col == name).alias(f"{name}_count") for name in kinds]


def action_category_ids() -> Column:
    """Return the category ids, as strings, for the action's :func:`category_action_kind`."""
    click_ids = array(col("click_category_id").cast("string"))
    order_or_pay_ids = parse_id_list(coalesce("order_category_ids", "pay_category_ids"))
    return when(is_category_click(), click_ids).otherwise(order_or_pay_ids)
