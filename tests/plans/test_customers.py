import json

from logfold.plans.customers import batch, queries, sql, streams
from logfold.plans.customers.records import decode_customers
from logfold.sources.logs import open_log, open_quarantine
from logfold.sources.tables import open_quarantine_table
from tests.support import (
    append_parquet_file,
    make_dataframe,
    find_connected_components,
    make_records,
    record,
    run_sql,
    collect_tuples,
)


# All customers and addresses here are synthetic test data.
def customer(customer_id, address_id):
    return json.dumps(
        {"customer_id": customer_id, "customer_name": "N", "address_id": address_id}
    )


def address(name):
    return json.dumps({"address_id": "stated", "address_name": name})


def read_address_names(spark, output):
    return dict(
        collect_tuples(
            streams.read_enriched(spark, output).select("customer_id", "address_name")
        )
    )


def test_customer_joins_address_as_of_event_time(spark, places):
    locations = places("customers", "addresses", "out", "quarantine", "state")
    customers, addresses, output, quarantine, _ = locations
    append_parquet_file(
        customers, [record(t, None, customer(f"c{t}", 1)) for t in (1, 3, 4, 7)]
    )
    append_parquet_file(
        customers, [record(8, None, '{"customer_id": 1, "customer_name": null}')]
    )
    updates = {2: address("Oak"), 3: "{", 4: address("Elm"), 5: None}
    append_parquet_file(
        addresses, [record(time, "1", value) for time, value in updates.items()]
    )
    streams.start_customer_address(spark, *locations).awaitTermination()

    assert read_address_names(spark, output) == {
        "c1": None,
        "c3": "Oak",
        "c4": "Elm",
        "c7": None,
    }
    value = '{"address_name":"Oak","address_id":"stated","customer_name":"N","customer_id":"c3"}'
    assert record(3, "1", value) in collect_tuples(open_log(spark, output).read())
    rejected_df = open_quarantine(spark, quarantine).read().select("log_name", "reason")
    assert dict(collect_tuples(rejected_df)) == {
        "addresses": "not_object",
        "customers": "missing_address_id",
    }


def test_arrival_enrichment_uses_current_address_without_backfilling(
    spark, places, crash_after_each_write
):
    locations = places("customers", "addresses", "out", "quarantine", "state")
    customers, addresses, output, _, _ = locations
    append_parquet_file(addresses, [])
    arrivals = [
        (customers, record(0, None, customer("first", 1), seconds=900)),
        (addresses, record(0, "1", address("Oak"), seconds=500)),
        (customers, record(1, None, customer("second", 1), seconds=1)),
    ]
    for folder, new_record in arrivals:
        append_parquet_file(folder, [new_record])
        crash_after_each_write(
            lambda: streams.start_arrival_enrichment(
                spark, *locations
            ).awaitTermination()
        )
    assert open_log(spark, output).read().count() == 2
    assert read_address_names(spark, output) == {"first": None, "second": "Oak"}


def test_address_table_skips_and_quarantines_malformed_updates(spark, places):
    source, table, quarantine = places("in", "table", "quarantine")
    append_parquet_file(source, make_records([("1", address("Oak")), ("1", "null")]))
    batch.run_address_table(spark, source, table, quarantine, name="homes")
    assert collect_tuples(spark.sql("SELECT address_key, address_name FROM homes")) == [
        ("1", "Oak")
    ]
    assert collect_tuples(
        open_quarantine_table(spark, quarantine).read().select("record_value")
    ) == [("null",)]


def compute_expected_households(pairs):
    edges = [
        (
            ("customer", customer_id),
            ("address", address_key) if address_key else ("customer", customer_id),
        )
        for customer_id, address_key in pairs
        if customer_id is not None
    ]
    groups = (
        [node_id for kind, node_id in component if kind == "customer"]
        for component in find_connected_components(edges)
    )
    labelled = ((group, min(group)) for group in groups)
    return sorted(
        (customer_id, household_id, len(group))
        for group, household_id in labelled
        for customer_id in group
    )


def test_households_match_connected_components_on_sample_data(spark, sample):
    pairs = collect_tuples(
        run_sql(f"SELECT customer_id, address_key FROM {sql.CUSTOMERS}", sample)
    )
    households_df = queries.household_groups(spark, str(sample))
    assert sorted(collect_tuples(households_df)) == compute_expected_households(pairs)


def test_households_link_transitively_but_not_on_blank_keys_or_id_collisions(
    spark, either_plan
):
    chain = [(f"c{n}", f"a{n + step}") for n in range(30) for step in (0, 1)]
    hot_key_pairs = [(f"d{n}", "hostel") for n in range(60)]
    unlinked = [
        ("x", ""),
        ("y", ""),
        ("z", None),
        ("w", None),
        ("hostel", "x"),
        (None, "a0"),
    ]
    pairs = (
        chain + hot_key_pairs + unlinked + [(None, "hostel"), ("é", "a3")] + chain[:5]
    )
    records = make_records((None, customer(*pair)) for pair in pairs)
    households_df = batch.assign_households(
        decode_customers(make_dataframe(spark, records)).accepted
    )
    assert sorted(collect_tuples(households_df)) == compute_expected_households(pairs)
