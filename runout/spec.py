"""Column names and constants of the sales panel."""

HORIZON = 30
"""Days forecast after the last day of history."""

MIN_HISTORY = 30
"""A series needs strictly more non-null demand rows than this to be split."""

KEY = "sku"
TIME = "date"
DEMAND = "sold_quantity"
GROUP = "item_domain_id"

MEASURES = ("sold_quantity", "current_price", "minutes_active")
ATTRIBUTES = ("currency", "listing_type", "shipping_logistic_type", "shipping_payment")
SERIES_COLUMNS = MEASURES + ATTRIBUTES
ITEM_COLUMNS = ("item_domain_id", "item_id", "item_title", "site_id", "product_id", "product_family_id")

NULL_LEVEL = "None"
"""Categorical nulls are treated as this ordinary level."""

SEED = 42
