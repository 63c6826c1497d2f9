"""Streaming enrichment of customers with addresses, using three different join semantics.

Each enrichment job reads both logs in one stream and quarantines malformed records from either.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull
from pyspark.sql.streaming import StreamingQuery

from logfold.functions.json import to_json_object
from logfold.operators.changelog import get_latest_records, drop_tombstones
from logfold.operators.joins import TemporalTable
from logfold.operators.records import transform_records
from logfold.plans.customers.batch import ADDRESSES
from logfold.plans.customers.records import (
    ADDRESS_KEY,
    CUSTOMER_KEY,
    decode_addresses,
    decode_customers,
)
from logfold.sources.envelope import (
    LOG_ORDER,
    REKEYED_ORDER,
    METADATA_COLUMNS,
    METADATA_SCHEMA,
    TIME_ORDER,
)
from logfold.sources.logs import open_log, open_output, open_quarantine
from logfold.sources.pace import CATCH_UP, Pace
from logfold.sources.tables import StoredTable, TableSpec
from logfold.sources.workspace import materialize
from logfold.streaming.ordering import start_in_offset_order, start_in_time_order
from logfold.streaming.publishing import read_published_json
from logfold.streaming.runner import MicroBatch, filter_by_input
from logfold.streaming.screening import screened, start_validated_stream
from logfold.streaming.state import (
    build_live_lookup,
    merge_first,
    merge_latest,
    read_rows_before,
)

CUSTOMER_VIEW = TableSpec(
    f"customer_id string, {METADATA_SCHEMA}, customer_name string, address_key string,"
    " address_found boolean, address_name string",
    key=CUSTOMER_KEY,
)

# JSON fields of an enriched customer record, in output order.
ENRICHED_FIELDS = ("address_name", "address_id", "customer_name", "customer_id")

_PUBLISHED_ADDRESS_KEYS = TableSpec("address_key string", key=ADDRESS_KEY)

# Reverse index of customers that ever referenced each address, so updates need not scan the view.
_CUSTOMERS_BY_ADDRESS = TableSpec(
    "address_key string, customer_id string",
    key=[*ADDRESS_KEY, *CUSTOMER_KEY],
    found_by=ADDRESS_KEY,
)


def start_customer_address(
    spark: SparkSession,
    customers: str,
    addresses: str,
    output: str,
    quarantine: str,
    state: str,
    pace: Pace = CATCH_UP,
) -> StreamingQuery:
    """Publish each customer record with its address as of event time, keyed by address.

    The logs should arrive in event-time order across micro-batches; a late record joins to the
    latest update from earlier batches. Unmatched customers get null address fields.
    """
    output_log = open_output(spark, output)
    quarantine_log = open_quarantine(spark, quarantine)
    addresses_table = _open_addresses_table(spark, state, TIME_ORDER)

    def process_batch(batch: MicroBatch) -> None:
        records, label = batch.rows, batch.label
        inputs = [
            decode_customers(filter_by_input(records, 0)),
            decode_addresses(filter_by_input(records, 1)),
        ]
        with screened(inputs, quarantine_log, label) as (customer_records, updates):
            history = TemporalTable(
                updates,
                "address_key",
                opening=addresses_table.lookup(customer_records, before=label),
            )
            merge_latest(addresses_table, updates, label)
            joined = history.join(customer_records, "seen")
            enriched = joined.select("*", "seen.address_name", "seen.address_id")
            output_log.append(_to_enriched_records(enriched), label)

    source_logs = [open_log(spark, customers), open_log(spark, addresses)]
    return start_in_time_order(source_logs, state, pace, process_batch)


def start_arrival_enrichment(
    spark: SparkSession,
    customers: str,
    addresses: str,
    output: str,
    quarantine: str,
    state: str,
    pace: Pace = CATCH_UP,
) -> StreamingQuery:
    """Publish each customer record immediately, with the latest address as of its micro-batch.

    This is a processing-time join: neither log waits for the other, and event time is ignored.
    """
    output_log = open_output(spark, output)
    addresses_table = _open_addresses_table(spark, state, LOG_ORDER)

    def process_batch(
        customer_records: DataFrame, updates: DataFrame, label: str
    ) -> None:
        merge_latest(addresses_table, updates, label)
        output_log.append(
            _to_enriched_records(
                build_live_lookup(addresses_table, customer_records).join(
                    customer_records, "left"
                )
            ),
            label,
        )

    return _start_customer_stream(
        spark, customers, addresses, quarantine, state, pace, process_batch
    )


def start_customer_view(
    spark: SparkSession,
    customers: str,
    addresses: str,
    table: str,
    quarantine: str,
    state: str,
    pace: Pace = CATCH_UP,
) -> StreamingQuery:
    """Maintain a materialized view of each customer's current address as either side changes."""
    view = CUSTOMER_VIEW.at(spark, table)
    addresses_table = _open_addresses_table(spark, state, LOG_ORDER)
    reverse_index = _CUSTOMERS_BY_ADDRESS.at(spark, f"{state}/residents")

    def process_batch(records: DataFrame, updates: DataFrame, label: str) -> None:
        customer_records = records.filter(isnotnull("customer_id"))
        merge_latest(addresses_table, updates, label)
        reverse_index.upsert(
            customer_records.select(*reverse_index.key).dropna().distinct(), label
        )
        ids_to_refresh = read_rows_before(
            reverse_index, addresses_table.written(label), label
        ).select(*CUSTOMER_KEY)
        existing = view.lookup(
            ids_to_refresh.union(customer_records.select(*CUSTOMER_KEY)), before=label
        )
        candidates = customer_records.unionByName(
            existing.select(*customer_records.columns)
        )
        affected = materialize(
            get_latest_records(candidates, CUSTOMER_KEY, REKEYED_ORDER)
        )
        joined = build_live_lookup(
            addresses_table, affected, found="address_found"
        ).join(affected, "left")
        view.upsert(joined.fillna({"address_found": False}), label)

    return _start_customer_stream(
        spark, customers, addresses, quarantine, state, pace, process_batch
    )


def start_new_addresses(
    spark: SparkSession, source: str, output: str, state: str, pace: Pace = CATCH_UP
) -> StreamingQuery:
    """Publish each address key once, with the name from its first non-tombstone update."""
    output_log = open_output(spark, output)
    published_keys_table = _PUBLISHED_ADDRESS_KEYS.at(spark, f"{state}/announced")

    def process_batch(batch: MicroBatch) -> None:
        new_addresses = merge_first(
            published_keys_table,
            drop_tombstones(decode_addresses(batch.rows).accepted),
            batch.label,
        )
        payload = to_json_object("address_name")
        output_log.append(
            transform_records(new_addresses, key=col("address_key"), value=payload),
            batch.label,
        )

    # Ordering is not strict because a duplicate may arrive at any time and produces no output.
    return start_in_offset_order(
        open_log(spark, source), state, pace, process_batch, strict=False
    )


def read_enriched(spark: SparkSession, output: str) -> DataFrame:
    """Read all records published by `start_customer_address` or `start_arrival_enrichment`."""
    value_schema = ", ".join(f"{name} string" for name in ENRICHED_FIELDS)
    return read_published_json(spark, output, "address_key", value_schema).drop(
        "record_time"
    )


def read_announcements(spark: SparkSession, output: str) -> DataFrame:
    """Read all new-address events from the output log of `start_new_addresses`."""
    events = read_published_json(spark, output, "address_key", "address_name string")
    return events.select(*ADDRESS_KEY, *METADATA_COLUMNS, "address_name")


def _start_customer_stream(
    spark: SparkSession,
    customers: str,
    addresses: str,
    quarantine: str,
    state: str,
    pace: Pace,
    step: Callable[[DataFrame, DataFrame, str], None],
) -> StreamingQuery:
    inputs = [
        decode_customers(open_log(spark, customers).stream(pace)),
        decode_addresses(open_log(spark, addresses).stream(pace.with_all_files())),
    ]
    return start_validated_stream(
        inputs, open_quarantine(spark, quarantine), state, pace, step
    )


def _open_addresses_table(
    spark: SparkSession, state: str, order_by: Sequence[str]
) -> StoredTable:
    spec = TableSpec(f"{ADDRESSES.schema}, is_delete boolean", ADDRESS_KEY, order_by)
    return spec.at(spark, f"{state}/addresses")


def _to_enriched_records(df: DataFrame) -> DataFrame:
    return transform_records(
        df, key=col("address_key"), value=to_json_object(*ENRICHED_FIELDS)
    )
