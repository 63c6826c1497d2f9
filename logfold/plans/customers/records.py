"""Decoders for customers and address updates. Ids are compared as strings, so 12 equals "12"."""

from pyspark.sql import DataFrame

from logfold.operators.decoding import Decoded, decode_changelog, decode_objects

ADDRESS_KEY = ["address_key"]
CUSTOMER_KEY = ["customer_id"]


def decode_customers(records: DataFrame) -> Decoded:
    """Decode records into nullable `customer_id`, `customer_name` and `address_key` columns."""
    field_mapping = {
        "customer_id": "customer_id",
        "customer_name": "customer_name",
        "address_key": "address_id",
    }
    return decode_objects(records, "customers", field_mapping)


def decode_addresses(records: DataFrame) -> Decoded:
    """Decode updates into `address_key` and the payload's `address_id` and `address_name`."""
    field_mapping = {"address_id": "address_id", "address_name": "address_name"}
    return decode_changelog(records, "addresses", "address_key", field_mapping)
