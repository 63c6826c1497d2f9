"""A log stored as Parquet or JSON Lines files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from logfold.sources.envelope import POSITION_COLUMNS
from logfold.sources.folders import Folder, write_files
from logfold.sources.pace import CATCH_UP, Pace
from logfold.sources.scans import repartition_scan

# Each append is a subfolder `batch=<label>`, so any reader can load the log as a partitioned table.
BATCH = "batch"

# By default Spark ignores a newly arrived file whose modification time is a week old.
_MAX_FILE_AGE = "36500d"


class FileLog:
    """A log with a declared schema, backed by a single file or a folder of files."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, file_format: str = "parquet"
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._columns = StructType.fromDDL(schema).names
        self._format = file_format

    def create(self) -> "FileLog":
        """Create the log's folder so that it can be read before the first append."""
        self._folder.create()
        return self

    def read(self, spread: bool = True) -> DataFrame:
        """Read all records.

        Disable `spread` to skip repartitioning when no expensive work, such as parsing, follows.
        """
        scan = self._load(self._folder.path)
        for name in self._folder.unfinished():
            scan = scan.filter(~col("_metadata.file_path").contains(f"/{name}/"))
        return self._records(scan, spread)

    def labels(self) -> list[str]:
        """Return the sorted labels of all completed appends."""
        completed = sorted(set(self._folder.names()) - self._folder.unfinished())
        return [
            name.partition("=")[2] for name in completed if name.startswith(f"{BATCH}=")
        ]

    def appended(self, label: str) -> DataFrame:
        """Read the records appended under `label`."""
        return self._records(
            self._load(self._folder.child(f"{BATCH}={label}")), spread=False
        )

    def stream(self, pace: Pace = CATCH_UP, spread: bool = True) -> DataFrame:
        """Read the log as a stream, starting from the earliest records."""
        reader = self._spark.readStream.schema(f"{self._schema}, {BATCH} string")
        reader = reader.format(self._format).options(
            mode="FAILFAST", maxFileAge=_MAX_FILE_AGE
        )
        if pace.max_files:
            reader = reader.option("maxFilesPerTrigger", pace.max_files)
        elif pace.max_bytes:
            reader = reader.option("maxBytesPerTrigger", pace.max_bytes)
        path = self._folder.path
        if self._folder.is_file():
            # Spark only streams from folders and globs, so match the single file with a glob.
            parent, separator, name = path.rpartition("/")
            path = f"{parent}{separator}{{{name}}}"
        return self._records(reader.load(path), spread and not pace.keeps_running)

    def append(
        self, records: DataFrame, label: str, by_partition: bool = False
    ) -> None:
        """Append records atomically, unless `label` has already been committed.

        `by_partition` writes one folder per log partition and must be the same for every append.
        """
        name = f"{BATCH}={label}"
        partition_by = ["log_partition"] if by_partition else []
        if not self._folder.recover(name):
            self._folder.publish(
                name, records.select(*self._columns), partition_by, self._format
            )

    def append_and_read(
        self, records: DataFrame, label: str, by_partition: bool = False
    ) -> DataFrame:
        """Append records and read them back. A retry returns the originally committed records."""
        self.append(records, label, by_partition)
        return self.appended(label)

    def write(self, records: DataFrame) -> None:
        """Write a full log to a new path, with one folder per partition and files sorted by offset.

        Records are not shuffled, so many tasks can write a large log partition in parallel.
        """
        sorted_df = records.select(*self._columns).sortWithinPartitions(
            *POSITION_COLUMNS
        )
        write_files(sorted_df, self._folder.path, ["log_partition"], self._format)

    def _load(self, path: str) -> DataFrame:
        return self._spark.read.load(path, self._format, self._schema, mode="FAILFAST")

    def _records(self, scan: DataFrame, spread: bool) -> DataFrame:
        if spread and self._format == "parquet":
            scan = repartition_scan(scan, self._folder)
        return scan.select(*self._columns)
