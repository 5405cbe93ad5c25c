"""Relational building blocks shared by several reports."""

from storeops.operators.cleaning import clean_order_lines, clean_shift_log, clean_shift_templates
from storeops.operators.pricing import menu_price_per_item, priced_lines
from storeops.operators.shifts import (
    match_to_slots,
    matched_log_rows,
    rostered_slots,
    sales_by_second,
    slot_sales,
)

__all__ = [
    "clean_order_lines",
    "clean_shift_log",
    "clean_shift_templates",
    "match_to_slots",
    "matched_log_rows",
    "menu_price_per_item",
    "priced_lines",
    "rostered_slots",
    "sales_by_second",
    "slot_sales",
]
