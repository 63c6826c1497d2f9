"""A log stored in a Kafka topic. Requires Spark's Kafka connector."""

from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    struct,
    timestamp_micros,
    try_element_at,
    unix_micros,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructField, StructType, TimestampType

from logfold.sources.envelope import LOG_ORDER
from logfold.sources.pace import CATCH_UP, Pace
from logfold.sources.workspace import materialize

CONNECTOR = "kafka"

# Map log column names to Kafka connector column names.
_PAYLOAD_COLUMNS = {"record_key": "key", "record_value": "value"}
_BROKER_METADATA_COLUMNS = {
    "log_partition": "partition",
    "log_offset": "offset",
    "record_time": "timestamp",
}


class TopicLog:
    """The topic at `kafka://host:port/topic`; a query string adds options of the connector.

    All columns but key and value travel as headers, so a record keeps its position and time as it
    does in files. Records of other producers get the broker's. The connector writes at least once:
    a batch sent again after a crash makes copies, which `read` drops and `stream` passes on.
    """

    def __init__(self, spark: SparkSession, location: str, schema: str):
        url = urlsplit(location)
        topic = url.path.strip("/")
        if not url.netloc or not topic:
            raise ValueError(f"Expected {CONNECTOR}://host:port/topic, got {location}")
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        options = {
            f"{CONNECTOR}.bootstrap.servers": url.netloc,
            **dict(parse_qsl(url.query)),
        }
        self.write_options = {"topic": topic, **options}
        self.read_options = {
            "subscribe": topic,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            f"{CONNECTOR}.isolation.level": "read_committed",
            **options,
        }

    def create(self) -> "TopicLog":
        """Do nothing. The Kafka administrator creates topics and sets partitions and retention."""
        return self

    def read(self, spread: bool = True) -> DataFrame:
        """Read all records, deduplicated. `spread` lets several tasks read one topic partition."""
        return self._load(self._spark.read, spread).distinct()

    def stream(self, pace: Pace = CATCH_UP, spread: bool = True) -> DataFrame:
        """Read the topic as a stream, starting from the earliest or checkpointed offsets."""
        reader = self._spark.readStream.option("maxOffsetsPerTrigger", pace.max_records)
        return self._load(reader, spread)

    def append(self, records: DataFrame, label: str) -> None:
        """Write records to the topic. Kafka partitions them by key, and `label` is ignored."""
        writer = self.to_wire(records).write.format(CONNECTOR).mode("append")
        writer.options(**self.write_options).save()

    def append_and_read(
        self, records: DataFrame, label: str, by_partition: bool = True
    ) -> DataFrame:
        """Append records and return them as sent.

        `by_partition` is ignored because a topic is always partitioned.
        """
        output_df = materialize(records.select(*self._schema.names))
        self.append(output_df, label)
        return output_df

    def from_wire(self, messages: DataFrame) -> DataFrame:
        """Deserialize Kafka messages into records with the declared schema."""
        return messages.select(
            [_decode_field(field).alias(field.name) for field in self._schema]
        )

    def to_wire(self, records: DataFrame) -> DataFrame:
        """Serialize records into Kafka messages.

        All records for a key in the batch are sent by one task, because Kafka only preserves order
        per producer and a key's last record must be its latest value.
        """
        payload = (
            col(name).cast("binary").alias(kafka_name)
            for name, kafka_name in _PAYLOAD_COLUMNS.items()
        )
        headers = array(
            *(_encode_header(f) for f in self._schema if f.name not in _PAYLOAD_COLUMNS)
        )
        partition_key = coalesce(
            col("record_key").cast("string"), col("log_offset").cast("string")
        )
        sorted_df = records.repartition(partition_key).sortWithinPartitions(*LOG_ORDER)
        return sorted_df.select(*payload, headers.alias("headers"))

    def _load(
        self, reader: DataFrameReader | DataStreamReader, spread: bool
    ) -> DataFrame:
        if spread:
            reader = reader.option(
                "minPartitions", self._spark.sparkContext.defaultParallelism
            )
        return self.from_wire(
            reader.format(CONNECTOR).options(**self.read_options).load()
        )


def _encode_header(field: StructField) -> Column:
    """Encode a column as a text Kafka header, with timestamps as epoch microseconds."""
    is_timestamp = isinstance(field.dataType, TimestampType)
    text = (unix_micros(field.name) if is_timestamp else col(field.name)).cast("string")
    return struct(lit(field.name).alias("key"), text.cast("binary").alias("value"))


def _decode_field(field: StructField) -> Column:
    if field.name in _PAYLOAD_COLUMNS:
        return col(_PAYLOAD_COLUMNS[field.name]).cast(field.dataType)
    matching_headers = F.filter("headers", lambda header: header["key"] == field.name)
    text = try_element_at(matching_headers, lit(-1))["value"].cast("string")
    is_timestamp = isinstance(field.dataType, TimestampType)
    decoded = (
        timestamp_micros(text.cast("bigint"))
        if is_timestamp
        else text.cast(field.dataType)
    )
    return (
        coalesce(decoded, _BROKER_METADATA_COLUMNS[field.name])
        if field.name in _BROKER_METADATA_COLUMNS
        else decoded
    )
