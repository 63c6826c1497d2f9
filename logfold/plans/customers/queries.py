"""Queries that run the customer jobs on a dataset's `customer_records` and `address_updates`."""

from pyspark.sql import DataFrame, SparkSession

from logfold.plans.customers import batch, streams
from logfold.plans.customers.records import decode_addresses, decode_customers
from logfold.plans.dataset import SNAPSHOT_TIME, read_log, table_path
from logfold.sources.envelope import METADATA_COLUMNS
from logfold.sources.workspace import allocate_locations
from logfold.streaming.replay import replay

_CUSTOMERS = "customer_records"
_ADDRESSES = "address_updates"


def customer_address_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both logs and return each customer record with its address as of event time."""
    output, quarantine, state = allocate_locations(
        spark, "enriched", "quarantine", "state"
    )
    sources = _get_source_paths(data_dir)
    streams.start_customer_address(
        spark, *sources, output, quarantine, state
    ).awaitTermination()
    return streams.read_enriched(spark, output)


def live_arrival_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both logs week by week and return each customer with the address known on arrival."""
    locations = allocate_locations(
        spark, "customers", "addresses", "enriched", "quarantine", "state"
    )
    customers_path, addresses_path, output, _, _ = locations
    records_by_path = {
        customers_path: read_log(spark, data_dir, _CUSTOMERS),
        addresses_path: read_log(spark, data_dir, _ADDRESSES),
    }
    replay(
        records_by_path,
        lambda pace: streams.start_arrival_enrichment(spark, *locations, pace),
    )
    return streams.read_enriched(spark, output)


def stream_customer_address_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both logs into a materialized view of each customer's current address."""
    table, quarantine, state = allocate_locations(spark, "view", "quarantine", "state")
    sources = _get_source_paths(data_dir)
    streams.start_customer_view(
        spark, *sources, table, quarantine, state
    ).awaitTermination()
    return streams.CUSTOMER_VIEW.at(spark, table).read().drop(*METADATA_COLUMNS)


def stream_new_address_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the address updates and return the event published for each key's first value."""
    output, state = allocate_locations(spark, "announcements", "state")
    source = table_path(data_dir, _ADDRESSES)
    streams.start_new_addresses(spark, source, output, state).awaitTermination()
    return streams.read_announcements(spark, output)


def latest_address_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the updates into a lookup table of current addresses and return its rows."""
    table, quarantine = allocate_locations(spark, "addresses", "quarantine")
    source = table_path(data_dir, _ADDRESSES)
    batch.run_address_table(spark, source, table, quarantine, "logfold_addresses")
    return batch.ADDRESSES.at(spark, table).read()


def address_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses inserted, renamed or deleted since the snapshot time."""
    return batch.get_address_changes_since(
        _read_address_updates(spark, data_dir), SNAPSHOT_TIME
    )


def address_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every address version with its validity interval (SCD Type 2)."""
    [table] = allocate_locations(spark, "history")
    batch.run_address_history(spark, table_path(data_dir, _ADDRESSES), table)
    return batch.ADDRESS_HISTORY.at(spark, table).read()


def customer_address_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the enrichment in batch, reporting the reason for each unmatched record."""
    return batch.explain_enrichment(
        _read_customers(spark, data_dir), _read_address_updates(spark, data_dir)
    )


def stale_customer_enrichments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched records whose address name is now out of date."""
    return batch.find_stale_enrichments(
        _read_customers(spark, data_dir), _read_address_updates(spark, data_dir)
    )


def customers_per_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count current and all-time customers for each address."""
    return batch.count_customers_per_address(_read_customers(spark, data_dir))


def household_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers that are linked, directly or transitively, by a shared address."""
    return batch.assign_households(_read_customers(spark, data_dir))


def _get_source_paths(data_dir: str) -> tuple[str, str]:
    return table_path(data_dir, _CUSTOMERS), table_path(data_dir, _ADDRESSES)


def _read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_customers(read_log(spark, data_dir, _CUSTOMERS)).accepted


def _read_address_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_addresses(read_log(spark, data_dir, _ADDRESSES)).accepted
