"""Decoders for market updates and orders. Both are keyed by `market_key`."""

from pyspark.sql import DataFrame

from logfold.operators.decoding import Decoded, decode_changelog, decode_objects

MARKET_KEY = ["market_key"]

# The JSON fields that describe a market entry.
ENTRY_FIELDS = ("manufacturer_text", "model_text", "submodel_text")


def decode_markets(records: DataFrame, keep_value: bool = False) -> Decoded:
    """Decode updates into `market_key`, the entry fields and optionally the raw `market_value`."""
    fields = {name: name for name in ENTRY_FIELDS}
    value_column = "market_value" if keep_value else None
    return decode_changelog(records, "markets", "market_key", fields, value_column)


def decode_orders(records: DataFrame) -> Decoded:
    """Decode records into `market_key` and `order_text`, taken from the JSON field `order`."""
    return decode_objects(records, "orders", {"order_text": "order"}, key="market_key")
