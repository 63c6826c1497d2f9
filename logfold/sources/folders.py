"""Folder operations and atomic writes on any file system that Spark supports."""

import json
from collections.abc import Iterator, Sequence
from contextlib import closing
from typing import Any
from uuid import uuid4

from py4j.java_gateway import JavaClass
from pyspark.sql import DataFrame, SparkSession

from logfold.settings import unless_set

# Spark's readers skip names that start with these prefixes.
_HIDDEN_PREFIXES = ("_", ".")
_STAGING_DIR = "_staging"
_COMMITS_DIR = "_commits"

# Spark's default, INT96, is slower to write and has no statistics for predicate pushdown.
_PARQUET_TIMESTAMP_SETTINGS = {
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"
}


def write_files(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
    **options: Any,
) -> None:
    """Write `rows` to a path that must not exist yet."""
    with unless_set(rows.sparkSession, _PARQUET_TIMESTAMP_SETTINGS):
        rows.write.format(file_format).partitionBy(*partition_by).options(
            **options
        ).save(path)


class Folder:
    """A path on the cluster's file system, in which nothing is ever deleted or overwritten."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._to_path = self._class("org.apache.hadoop.fs.Path")
        self._root = self._to_path(self.path)
        self._files = self._root.getFileSystem(self._conf)

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def is_file(self) -> bool:
        return self._files.isFile(self._root)

    def contains(self, name: str) -> bool:
        return self._files.exists(self._to_path(self.child(name)))

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under `name`."""
        return self._files.getContentSummary(
            self._to_path(self.child(name))
        ).getLength()

    def read_note(self, name: str) -> Any:
        """Read a JSON metadata file saved by `write_note`, or return None if it does not exist."""
        if not self.contains(name):
            return None
        with closing(self._files.open(self._to_path(self.child(name)))) as file:
            return json.loads(file.readAllBytes())

    def write_note(self, name: str, value: Any) -> Any:
        """Atomically write a small value to a new JSON metadata file and return the value."""
        temp_name = f"{name}.{uuid4().hex}"
        with closing(
            self._files.create(self._to_path(self.child(temp_name)), False)
        ) as file:
            file.write(json.dumps(value).encode())
        self._rename(temp_name, name)
        return value

    def names(self, subfolder: str = ".") -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list for a missing folder."""
        if not self.contains(subfolder):
            return []
        # Join the paths in the JVM, because fetching thousands of entries one by one takes seconds.
        entries = self._files.listStatus(self._to_path(self.child(subfolder)))
        paths = self._class("org.apache.hadoop.fs.FileUtil").stat2Paths(entries)
        lines = self._class("scala.Predef").genericWrapArray(paths).mkString("\n")
        names = (line.rpartition("/")[2] for line in lines.splitlines())
        return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))

    def row_group_sizes(self) -> Iterator[int]:
        """Yield each Parquet row group's uncompressed size in bytes, reading footers lazily."""
        input_file = self._class("org.apache.parquet.hadoop.util.HadoopInputFile")
        file_reader = self._class("org.apache.parquet.hadoop.ParquetFileReader")
        options = (
            self._class("org.apache.parquet.HadoopReadOptions")
            .builder(self._conf)
            .build()
        )
        pending = [self._root]
        while pending:
            for entry in self._files.listStatus(pending.pop()):
                if entry.getPath().getName().startswith(_HIDDEN_PREFIXES):
                    continue
                if entry.isDirectory():
                    pending.append(entry.getPath())
                elif entry.getLen():
                    file = input_file.fromStatus(entry, self._conf)
                    with closing(file_reader.open(file, options)) as reader:
                        row_groups = reader.getRowGroups().toArray()
                    yield from (group.getTotalByteSize() for group in row_groups)

    def publish(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        **options: Any,
    ) -> None:
        """Write `rows` to a staging folder, then commit it as the new subfolder `name`."""
        staging_path = f"{_STAGING_DIR}/{uuid4().hex}-{name}"
        write_files(
            rows, self.child(staging_path), partition_by, file_format, **options
        )
        self.reveal(staging_path, name)

    def reveal(self, staging_path: str, name: str) -> None:
        """Commit a fully written staging folder and rename it to `name`.

        Object stores rename a folder file by file, so the rename can be interrupted. The commit is
        therefore a marker recording the staging path, which `recover` uses to finish the move.
        """
        self.write_note(f"{_COMMITS_DIR}/{name}", staging_path)
        self._rename(staging_path, name)

    def recover(self, name: str) -> bool:
        """Finish any interrupted rename to `name` and return whether the subfolder is committed."""
        for source, target in list(self._stranded(name)):
            self._files.mkdirs(self._to_path(self.child(target)).getParent())
            self._rename(source, target)
        return self.contains(name)

    def unfinished(self) -> set[str]:
        """Return committed subfolders that are still missing files, which readers should skip."""
        staged = {entry.partition("-")[2] for entry in self.names(_STAGING_DIR)}
        return {name for name in staged if name and any(self._stranded(name))}

    def _stranded(self, name: str) -> Iterator[tuple[str, str]]:
        """Yield (source, target) paths for each committed file that has not been moved yet."""
        staging_path = self.read_note(f"{_COMMITS_DIR}/{name}")
        if not staging_path or not self.contains(staging_path):
            return
        files = self._files.listFiles(self._to_path(self.child(staging_path)), True)
        while files.hasNext():
            file = files.next().getPath().toString().rpartition(f"/{staging_path}/")[2]
            if not self.contains(f"{name}/{file}"):
                yield f"{staging_path}/{file}", f"{name}/{file}"

    def _rename(self, old_name: str, new_name: str) -> None:
        source = self.child(old_name)
        target = self.child(new_name)
        if self.contains(new_name):
            raise FileExistsError(f"Another writer has published {target}")
        if not self._files.rename(self._to_path(source), self._to_path(target)):
            raise OSError(f"Could not rename {source} to {target}")

    def _class(self, name: str) -> JavaClass:
        return getattr(self._jvm, name)


class ScratchFolder(Folder):
    """A uniquely named temporary folder. This is the only kind of folder the library may delete."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/logfold-{uuid4().hex}")

    def remove(self) -> None:
        self._files.delete(self._root, True)
