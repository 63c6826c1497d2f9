from logfold.operators.changelog import drop_tombstones
from logfold.plans.users import batch, streams
from logfold.sources.envelope import NUMBER_LOG_SCHEMA
from logfold.sources.logs import open_log, open_quarantine
from tests.support import append_parquet_file, long_bytes, record, collect_tuples


def make_user_city_record(offset, user, city):
    return record(offset, user, f'{{"city": "{city}"}}')


def test_late_deliveries_do_not_overwrite_newer_values_or_restore_deleted_users(
    spark, places, crash_after_each_write
):
    deliveries, table, quarantine = places("deliveries", "table", "quarantine")
    newer = [
        make_user_city_record(5, "kept", "New"),
        record(6, "gone", None),
        record(7, "kept", "{"),
    ]
    older = [
        make_user_city_record(1, "kept", "Old"),
        make_user_city_record(2, "gone", "Old"),
        make_user_city_record(3, "added", "Old"),
    ]
    for name, records in {
        "first": newer,
        "second": older,
        "second_again": older,
    }.items():
        append_parquet_file(f"{deliveries}/{name}", records)
    crash_after_each_write(
        lambda: batch.run_user_merge(spark, deliveries, table, quarantine)
    )

    users = batch.USERS.at(spark, table)
    assert users.labels() == ["first", "second", "second_again"]
    cities_df = drop_tombstones(users.read()).select("user_key", "city")
    assert dict(collect_tuples(cities_df)) == {"kept": "New", "added": "Old"}
    assert collect_tuples(
        open_quarantine(spark, quarantine).read().select("log_offset")
    ) == [(7,)]


def test_users_per_city_emits_zero_for_emptied_city_and_skips_unchanged_counts(
    spark, places
):
    source, output, state = places("in", "out", "state")
    first_batch = [
        make_user_city_record(1, "a", "Left"),
        make_user_city_record(2, "b", "Same"),
    ]
    for records in (
        first_batch,
        [record(3, "a", None), make_user_city_record(4, "b", "Same"), *first_batch],
    ):
        append_parquet_file(source, records)
        streams.start_users_per_city(spark, source, output, state).awaitTermination()

    updates_df = (
        open_log(spark, output, NUMBER_LOG_SCHEMA)
        .read()
        .orderBy("record_key", "log_offset")
    )
    assert collect_tuples(updates_df.select("record_key", "record_value")) == [
        ("Left", long_bytes(1)),
        ("Left", long_bytes(0)),
        ("Same", long_bytes(1)),
    ]
