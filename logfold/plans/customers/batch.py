"""Batch jobs that build address tables and enrich customers from stored logs.

`customers` and `updates` are the rows accepted by the customer and address decoders.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    equal_null,
    isnotnull,
    isnull,
    lit,
    max_by,
    nullif,
    struct,
    when,
)

from logfold.functions.instants import timestamp_literal
from logfold.operators.changelog import (
    changes_since,
    build_snapshot,
    build_version_history,
)
from logfold.operators.components import connected_components
from logfold.operators.joins import TemporalTable, Lookup
from logfold.plans.customers.records import ADDRESS_KEY, CUSTOMER_KEY, decode_addresses
from logfold.sources.envelope import POSITION_COLUMNS, REKEYED_ORDER, METADATA_SCHEMA
from logfold.sources.logs import open_log
from logfold.sources.tables import TableSpec, open_quarantine_table
from logfold.sources.workspace import materialize

ADDRESSES = TableSpec(
    f"address_key string, {METADATA_SCHEMA}, address_id string, address_name string",
    key=ADDRESS_KEY,
)
ADDRESS_HISTORY = TableSpec(
    "address_key string, valid_from timestamp_ltz, valid_to timestamp_ltz, address_id string,"
    " address_name string"
)


def get_address_changes_since(updates: DataFrame, since: datetime) -> DataFrame:
    """Return the addresses inserted, renamed or deleted by updates at or after `since`."""
    changes = changes_since(
        updates, ADDRESS_KEY, "address_name", timestamp_literal(since)
    )
    return changes.withColumnsRenamed(
        {"old_value": "old_name", "new_value": "new_name"}
    )


def explain_enrichment(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Join each customer record to its address as of event time; `status` explains non-matches."""
    history = TemporalTable(updates.drop("address_id"), "address_key")
    status = (
        when(isnull("address_key"), "no_key")
        .when(isnull("seen"), "unknown")
        .when(isnull("seen.record_time"), "too_early")
        .when(col("seen.is_delete"), "deleted")
        .otherwise("matched")
    )
    return history.join(customers, "seen", blank_if_early=True).select(
        *POSITION_COLUMNS,
        "customer_id",
        "address_key",
        status.alias("status"),
        col("seen.record_time").alias("version_time"),
        "seen.address_name",
    )


def find_stale_enrichments(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Return customer records whose address name at event time differs from the current one."""
    history = TemporalTable(updates.drop("address_id"), "address_key")
    current_names = build_snapshot(history.updates, ADDRESS_KEY).selectExpr(
        *ADDRESS_KEY, "address_name AS name_now"
    )
    enriched = history.join(customers, "seen").selectExpr(
        *POSITION_COLUMNS, *CUSTOMER_KEY, *ADDRESS_KEY, "seen.address_name AS name_then"
    )
    joined = Lookup(current_names, "address_key").join(enriched, "left", like=customers)
    return joined.filter(~equal_null("name_then", "name_now")).select(
        *enriched.columns, "name_now"
    )


def count_customers_per_address(customers: DataFrame) -> DataFrame:
    """Count current and all-time customers for each address that a customer has referenced."""
    customers_with_id = customers.filter(isnotnull("customer_id"))
    customer_addresses = materialize(
        customers_with_id.groupBy(*CUSTOMER_KEY, *ADDRESS_KEY).agg(
            F.max(struct(*REKEYED_ORDER)).alias("last_named")
        )
    )
    current_addresses = customer_addresses.groupBy(*CUSTOMER_KEY).agg(
        max_by("address_key", "last_named").alias("address_key")
    )
    flagged = current_addresses.selectExpr(*ADDRESS_KEY, "true AS now").union(
        customer_addresses.selectExpr(*ADDRESS_KEY, "false")
    )
    return (
        flagged.filter(isnotnull("address_key"))
        .groupBy(*ADDRESS_KEY)
        .agg(
            count_if("now").alias("current_customers"),
            count_if(~col("now")).alias("ever_customers"),
        )
    )


def assign_households(customers: DataFrame) -> DataFrame:
    """Return each customer with their household's id (its minimum customer id) and size.

    Households are the connected components of a graph of addresses, in which each customer adds
    edges from one representative address to their other addresses. This avoids generating customer
    pairs, and customers who never moved add no edges between addresses.
    """
    address_refs = customers.filter(isnotnull("customer_id")).select(
        *CUSTOMER_KEY, nullif("address_key", lit("")).alias("address_key")
    )
    customer_addresses = materialize(address_refs.distinct())
    customer_nodes = customer_addresses.groupBy(*CUSTOMER_KEY).agg(
        F.min("address_key").alias("node")
    )
    node_lookup = Lookup(customer_nodes, "customer_id")
    edges = node_lookup.join(customer_addresses, spread_by=ADDRESS_KEY).selectExpr(
        "node AS a", "address_key AS b"
    )

    with_components = Lookup(connected_components(edges), "node").join(
        node_lookup.rows, "left", CUSTOMER_KEY
    )
    members = materialize(
        with_components.selectExpr(
            *CUSTOMER_KEY, "coalesce(component, node) AS component"
        )
    )
    groups = (
        members.filter(isnotnull("component"))
        .groupBy("component")
        .agg(F.min("customer_id").alias("group_id"), count("*").alias("group_size"))
    )
    with_groups = Lookup(groups, "component").join(members, "left", CUSTOMER_KEY)
    return with_groups.select(
        *CUSTOMER_KEY,
        coalesce("group_id", "customer_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def run_address_table(
    spark: SparkSession, source: str, table: str, quarantine: str, name: str
) -> None:
    """Write a changelog's current addresses to a table and register it in the catalog as `name`."""
    output_table = ADDRESSES.at(spark, table)
    with decode_addresses(open_log(spark, source).read()).held() as decoded:
        open_quarantine_table(spark, quarantine).replace(decoded.rejected)
        output_table.replace(build_snapshot(decoded.accepted, ADDRESS_KEY))
    output_table.publish_as(name)


def run_address_history(spark: SparkSession, source: str, table: str) -> None:
    """Write every address version with its validity interval (SCD Type 2)."""
    updates = decode_addresses(open_log(spark, source).read()).accepted
    ADDRESS_HISTORY.at(spark, table).replace(
        build_version_history(updates, ADDRESS_KEY)
    )
