"""Test topic logs with a fake Kafka connector. The hosts are placeholders and never contacted."""

import pickle
import time
from collections import Counter

import pytest
from pyspark.sql import datasource

from logfold.plans.amounts.records import read_totals
from logfold.plans.amounts.streams import run_sum_restore, start_running_sum
from logfold.sources import logs, topic_log
from logfold.sources.envelope import NUMBER_LOG_SCHEMA
from logfold.sources.logs import open_log
from tests.support import (
    at,
    collect_multiset,
    make_dataframe,
    long_bytes,
    record,
    collect_tuples,
)

TOPIC = "kafka://broker.invalid:9092/totals"

# Schema returned by the connector on read.
KAFKA_MESSAGE_SCHEMA = (
    "key binary, value binary, partition int, offset bigint, timestamp timestamp,"
    " headers array<struct<key:string,value:binary>>"
)


@pytest.fixture
def topic(spark, tmp_path, monkeypatch):
    """Register a fake connector that stores one file per write, and return a topic URI factory."""

    def list_topic_files(options):
        return sorted(tmp_path.glob(f"{options['subscribe']}.*"))

    def read_messages(paths):
        messages = (
            message for path in paths for message in pickle.loads(path.read_bytes())
        )
        return [(key, value, 0, 0, None, headers) for key, value, headers in messages]

    class FakeConnection:
        def __init__(self, options):
            self.options = options

    class FakeWriter(FakeConnection, datasource.DataSourceWriter):
        def write(self, rows):
            path = tmp_path / f"{self.options['topic']}.{time.time_ns()}"
            path.write_bytes(pickle.dumps(list(rows)))
            return datasource.WriterCommitMessage()

    class FakeReader(FakeConnection, datasource.DataSourceReader):
        def read(self, partition):
            return iter(read_messages(list_topic_files(self.options)))

    class FakeStreamReader(FakeConnection, datasource.SimpleDataSourceStreamReader):
        def initialOffset(self):
            return {"files": 0}

        def read(self, start):
            end = {"files": len(list_topic_files(self.options))}
            return self.readBetweenOffsets(start, end), end

        def readBetweenOffsets(self, start, end):
            return iter(
                read_messages(
                    list_topic_files(self.options)[start["files"] : end["files"]]
                )
            )

    class FakeKafkaDataSource(datasource.DataSource):
        @classmethod
        def name(cls):
            return "standin"

        def schema(self):
            return KAFKA_MESSAGE_SCHEMA

        def writer(self, schema, overwrite):
            return FakeWriter(self.options)

        def reader(self, schema):
            return FakeReader(self.options)

        def simpleStreamReader(self, schema):
            return FakeStreamReader(self.options)

    spark.dataSource.register(FakeKafkaDataSource)
    for module in (logs, topic_log):
        monkeypatch.setattr(module, "CONNECTOR", FakeKafkaDataSource.name())
    return lambda name: f"{FakeKafkaDataSource.name()}://broker.invalid:9092/{name}"


def test_topic_to_topic_job_restores_state_from_its_output(spark, topic, places):
    source, output = topic("amounts"), topic("totals")
    quarantine, original_state, restored_state = places(
        "quarantine", "lost", "restored"
    )

    def produce_and_run_job(offset, amount, state):
        df = make_dataframe(
            spark, [record(offset, "a", long_bytes(amount))], NUMBER_LOG_SCHEMA
        )
        open_log(spark, source, NUMBER_LOG_SCHEMA).append(df, "any")
        start_running_sum(spark, source, output, quarantine, state).awaitTermination()

    produce_and_run_job(7, 10, original_state)
    produce_and_run_job(8, 5, original_state)
    run_sum_restore(spark, output, restored_state)
    produce_and_run_job(9, -20, restored_state)
    totals_df = read_totals(spark, output).select("log_offset", "total")
    assert sorted(collect_tuples(totals_df)) == [(7, 10), (8, 15), (9, -5)]


def test_topic_uri_is_parsed_into_connector_options(spark):
    log = open_log(
        spark, "kafka://one.invalid:9092,two.invalid:9092/lines?kafka.client.id=x"
    )
    kafka_options = {
        "kafka.bootstrap.servers": "one.invalid:9092,two.invalid:9092",
        "kafka.client.id": "x",
    }
    assert log.write_options == {"topic": "lines", **kafka_options}
    assert {
        "subscribe": "lines",
        "startingOffsets": "earliest",
    }.items() <= log.read_options.items()
    with pytest.raises(ValueError, match="host:port/topic"):
        open_log(spark, "kafka://one.invalid:9092")


def test_external_producer_records_use_broker_partition_offset_and_timestamp(spark):
    messages = [
        (b"k", b"v", 2, 7, at(3), None),
        (None, None, 0, 8, at(4), [("trace", b"x")]),
    ]
    records_df = open_log(spark, TOPIC).from_wire(
        make_dataframe(spark, messages, KAFKA_MESSAGE_SCHEMA)
    )
    assert collect_tuples(records_df) == [
        record(7, "k", "v", 3, partition=2),
        record(8, None, None, 4),
    ]


def test_records_round_trip_and_resent_batch_yields_exact_duplicates(spark):
    schema = f"{NUMBER_LOG_SCHEMA}, note string"
    notes = enumerate(["é", "", None])
    records = [
        (*record(n, note, long_bytes(-n), seconds=n / 8), note) for n, note in notes
    ]
    log = open_log(spark, TOPIC, schema)

    sent_twice = collect_tuples(log.to_wire(make_dataframe(spark, records, schema))) * 2
    broker_messages = [
        (k, v, 5, 100 + n, at(999), headers)
        for n, (k, v, headers) in enumerate(sent_twice)
    ]
    assert collect_multiset(
        log.from_wire(make_dataframe(spark, broker_messages, KAFKA_MESSAGE_SCHEMA))
    ) == Counter(records * 2)


def test_records_are_sent_in_offset_order_per_key(spark):
    records = [record(n, "k", str(n)) for n in range(30)]
    messages_df = open_log(spark, TOPIC).to_wire(
        make_dataframe(spark, records[::-1]).repartition(4)
    )
    assert [int(value) for _, value, _ in collect_tuples(messages_df)] == list(
        range(30)
    )
