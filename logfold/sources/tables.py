"""Versioned Parquet tables. Each write adds a folder, so readers never see a partial write."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    equal_null,
    expr,
    lit,
    max_by,
    struct,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from logfold.settings import MAX_CHANGE_SETS
from logfold.sources.envelope import TEXT_LOG_SCHEMA, build_quarantine_schema
from logfold.sources.folders import Folder

# A snapshot supersedes all earlier versions; `since<n>` supersedes those from version n onward.
_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_SINCE = "since"
_VERSION_NAME_PATTERN = re.compile(rf"(\d+)-({_SNAPSHOT}|{_CHANGES}|{_SINCE}\d+)-(.+)")

_VERSION_COLUMN = "_version"
_CLUSTER_KEY_COLUMN = "_place"

# Files are sorted by cluster key, so Parquet's page index lets lookups read one small page per key.
_PAGE_ROWS = 1024
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": _PAGE_ROWS}
_MAX_PUSHDOWN_KEYS = 512
_TYPICAL_PAGE_BYTES = 32 << 10


class _Version(NamedTuple):
    number: int
    kind: str
    label: str

    @property
    def name(self) -> str:
        return f"{self.number:010d}-{self.kind}-{self.label}"

    @property
    def replaces_from(self) -> int:
        by_kind = {_SNAPSHOT: 0, _CHANGES: self.number}
        return (
            by_kind[self.kind]
            if self.kind in by_kind
            else int(self.kind.removeprefix(_SINCE))
        )


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, keys and storage layout.

    key: the primary key columns, used for upserts.
    order: the precedence columns. For each key, the row with the highest values is kept regardless
        of write order. If empty, the last write wins.
    partition_by: the partition columns. Only allowed for tables without a key.
    found_by: the key columns used for lookups. Defaults to the full key.
    place: a SQL expression over the lookup columns giving a numeric cluster key, shared by rows
        that are looked up together. Defaults to a hash of those columns.
    """

    schema: str
    key: Sequence[str] = ()
    order: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    found_by: Sequence[str] = ()
    place: str | None = None

    def __post_init__(self) -> None:
        if self.key and self.partition_by:
            raise ValueError("A table has a key or is partitioned, not both")

    def at(self, spark: SparkSession, path: str) -> "StoredTable":
        return StoredTable(spark, path, self)


class StoredTable:
    """A merge-on-read table of a snapshot and later change sets, with one writer and many readers.

    Every write has a label, such as the name of a micro-batch. Writes are idempotent per label,
    and `before=label` reads the table as it was before that write. A step retried after a crash
    therefore computes the same result and writes only what is missing.
    """

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(spec.schema)
        self._partition_by = spec.partition_by
        self.key = list(spec.key)
        self.order = list(spec.order)
        self.columns = self._schema.names
        self._found_by = list(spec.found_by or spec.key)
        self._place = spec.place or f"xxhash64({_quote_identifiers(self._found_by)})"
        self._listed: list[_Version] = []
        self._sizes: dict[_Version, int] = {}
        self._served_as: str | None = None

    def labels(self) -> list[str]:
        """Return the labels of all writes, oldest first."""
        return list(dict.fromkeys(version.label for version in self._versions()))

    def read(self, before: str | None = None) -> DataFrame:
        """Read all rows. Later writes do not affect the returned DataFrame.

        Only changed keys are merged, so small change sets do not shuffle the snapshot.
        """
        versions = self._needed(before)
        rows = self._scan(versions[:1])
        if len(versions) > 1:
            changes = self._scan(versions[1:])
            changed_keys = changes.select(
                *(col(name).alias(f"_of_{name}") for name in self.key)
            )
            join_condition = [equal_null(name, f"_of_{name}") for name in self.key]
            if self.order:
                changes = changes.union(
                    rows.join(changed_keys, join_condition, "left_semi")
                )
            unchanged = rows.join(changed_keys, join_condition, "left_anti").select(
                *self.columns
            )
            rows = unchanged.union(self._holding(changes))
        return rows.select(*self.columns)

    def lookup(self, keys: DataFrame, before: str | None = None) -> DataFrame:
        """Return the rows matching `keys`. Small lookups read only the pages that may match."""
        versions = self._needed(before)
        rows = self._scan(versions)
        if versions:
            key_columns = (
                col(name).cast(self._schema[name].dataType) for name in self._found_by
            )
            lookup_keys = keys.select(*key_columns).distinct()
            candidates = rows.filter(
                self._at_places_of(lookup_keys, sum(map(self._size, versions)))
            )
            rows = candidates.join(lookup_keys, self._found_by, "left_semi")
        return self._holding(rows) if len(versions) > 1 else rows.select(*self.columns)

    def written(self, label: str) -> DataFrame:
        """Return the rows written under `label`."""
        for version in self._versions():
            if version.label == label:
                return self._scan([version]).select(*self.columns)
        raise KeyError(f"{self._folder.path} has no write labelled {label}")

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        """Replace the table's contents by writing `rows` as a new snapshot."""
        self._add(_SNAPSHOT, rows, label or uuid4().hex)

    def upsert(self, rows: DataFrame, label: str) -> None:
        """Upsert `rows` by writing them as a change set. Keys must be unique within `rows`."""
        if not self.key:
            raise ValueError("Only a table with a key takes upserts")
        self._add(_CHANGES, rows, label)
        if len(active := self._needed()) > MAX_CHANGE_SETS.get(self._spark):
            self._merge_newest(active)

    def is_due_snapshot(self, keys: DataFrame, label: str) -> bool:
        """Return whether the write `label`, which updates `keys`, should be a full snapshot.

        Every query of a published view merges the change sets again, and a change set half the size
        of the table saves too little write I/O to justify that. A retry keeps its original kind.
        """
        for version in self._versions():
            if version.label == label:
                return version.kind == _SNAPSHOT
        if not self._served_as or not (versions := self._needed()):
            return False
        estimated_pages = sum(map(self._size, versions)) / _TYPICAL_PAGE_BYTES
        [changed_key_count] = keys.agg(
            approx_count_distinct(xxhash64(*self.key))
        ).first()
        return estimated_pages * _PAGE_ROWS <= 2 * changed_key_count

    def served_as(self, view_name: str | None) -> "StoredTable":
        """Publish the view `view_name`, if given, now and after every write. Return this table."""
        self._served_as = view_name
        if view_name:
            self.publish_as(view_name)
        return self

    def publish_as(self, view_name: str) -> None:
        """Create or update a catalog view of the current rows, excluding `is_delete` tombstones."""
        if versions := self._needed():
            source_sql = (
                f"SELECT * FROM parquet.{_quote_identifiers([self._path_of(versions)])}"
            )
        else:
            source_sql = f"SELECT inline(array()::array<{self._schema.simpleString()}>)"
        if len(versions) > 1:
            value_columns = _quote_identifiers(
                [column for column in self.columns if column not in self.key]
            )
            latest_expr = f"max_by(struct({value_columns}), struct({_quote_identifiers([*self.order, _VERSION_COLUMN])})) AS held"
            dedup_sql = f"SELECT {_quote_identifiers(self.key)}, {latest_expr} FROM ({source_sql}) GROUP BY ALL"
            source_sql = f"SELECT *, held.* FROM ({dedup_sql})"
        view_columns = [column for column in self.columns if column != "is_delete"]
        not_deleted = "true" if view_columns == self.columns else "NOT is_delete"
        query = f"SELECT {_quote_identifiers(view_columns)} FROM ({source_sql}) WHERE {not_deleted}"
        # Alter an existing view, because replacing it would briefly drop it.
        command = "ALTER" if self._spark.catalog.tableExists(view_name) else "CREATE"
        self._spark.sql(f"{command} VIEW {view_name} AS {query}")

    def superseded(self) -> list[str]:
        """Return the folders no longer needed by new readers or by a retry of the last write."""
        versions = self._versions()
        retained = (
            {*self._needed(), *self._needed(before=versions[-1].label)}
            if versions
            else ()
        )
        obsolete = (
            v for v in versions if v not in retained and v.label != versions[-1].label
        )
        return [self._folder.child(version.name) for version in obsolete]

    def _versions(self) -> list[_Version]:
        """Return the complete versions. The listing is cached until a new version marker exists."""
        if not self._listed or self._folder.contains(
            _get_version_marker_path(self._listed[-1].number + 1)
        ):
            names = sorted(set(self._folder.names()) - self._folder.unfinished())
            matches = filter(None, map(_VERSION_NAME_PATTERN.fullmatch, names))
            self._listed = [
                _Version(int(match[1]), match[2], match[3]) for match in matches
            ]
        return self._listed

    def _needed(self, before: str | None = None) -> list[_Version]:
        active: list[_Version] = []
        for version in self._versions():
            if version.label == before:
                break
            active = [
                *(prior for prior in active if prior.number < version.replaces_from),
                version,
            ]
        return active

    def _scan(self, versions: list[_Version]) -> DataFrame:
        if not versions:
            # Catalyst needs a false filter to detect an empty DataFrame and eliminate its joins.
            nulls = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in self._schema
            )
            return self._spark.range(0).select(*nulls).filter(lit(False))
        meta_fields = (
            StructField(name, LongType())
            for name in (_VERSION_COLUMN, _CLUSTER_KEY_COLUMN)
        )
        paths = (self._folder.child(version.name) for version in versions)
        return self._spark.read.schema(
            StructType([*self._schema, *meta_fields])
        ).parquet(*paths)

    def _path_of(self, versions: list[_Version]) -> str:
        """Return one glob for all versions, as each path in a view costs a Spark job per query."""
        if len(versions) == 1:
            return self._folder.child(versions[0].name)
        # Hadoop resolves glob alternatives containing a slash without listing the parent folder.
        names = ",".join(version.name.replace(",", r"\,") + "/" for version in versions)
        return self._folder.child(f"{{{names}}}")

    def _size(self, version: _Version) -> int:
        if version not in self._sizes:
            self._sizes[version] = self._folder.size(version.name)
        return self._sizes[version]

    def _at_places_of(self, lookup_keys: DataFrame, table_bytes: int) -> str:
        """Build a pushdown predicate on the cluster key, or "true" if it would prune too little."""
        max_keys = min(_MAX_PUSHDOWN_KEYS, table_bytes // _TYPICAL_PAGE_BYTES)
        distinct_df = lookup_keys.selectExpr(self._place).distinct()
        cluster_keys = (
            [f"{key}L" for [key] in distinct_df.take(max_keys + 1)]
            if max_keys
            else None
        )
        if cluster_keys is None or len(cluster_keys) > max_keys:
            return "true"
        # Parquet only skips pages on individual equality predicates. The IN check comes first so
        # that non-matching rows short-circuit before the OR chain.
        equalities = " OR ".join(
            f"{_CLUSTER_KEY_COLUMN} = {key}" for key in cluster_keys
        )
        return (
            f"{_CLUSTER_KEY_COLUMN} IN ({', '.join(cluster_keys)}) AND ({equalities})"
            if cluster_keys
            else "false"
        )

    def _holding(self, rows: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the latest row by the `order` columns and then by version."""
        values = struct(
            *(name for name in self.columns if name not in self.key), _VERSION_COLUMN
        )
        latest = max_by(values, struct(*self.order, _VERSION_COLUMN)).alias("_values")
        merged = rows.groupBy(*self.key).agg(latest).select(*self.key, "_values.*")
        return merged.select(*self.columns)

    def _merge_newest(self, versions: list[_Version]) -> None:
        """Compact versions, starting at the oldest that is at most twice the size of all newer ones.

        A large version is not rewritten until its changes are also large, however many batches that
        takes. This keeps the number of active versions logarithmic in the table size.
        """
        sizes = list(map(self._size, versions))
        for index, oldest in enumerate(versions):
            if sizes[index] <= 2 * sum(sizes[index + 1 :]):
                rows = self._holding(self._scan(versions[index:]))
                kind = f"{_SINCE}{oldest.number}" if index else _SNAPSHOT
                self._add(
                    kind, rows.repartitionByRange(expr(self._place)), versions[-1].label
                )
                return

    def _add(self, kind: str, rows: DataFrame, label: str) -> None:
        versions = self._versions()
        if any(version.kind == kind and version.label == label for version in versions):
            return
        version = _Version(versions[-1].number + 1 if versions else 0, kind, label)
        output_df = rows.select(*self.columns)
        options = {}
        if self.key:
            meta_columns = {
                _VERSION_COLUMN: lit(version.number).cast("bigint"),
                _CLUSTER_KEY_COLUMN: expr(self._place),
            }
            output_df = output_df.withColumns(meta_columns).sortWithinPartitions(
                _CLUSTER_KEY_COLUMN
            )
            options = _SMALL_PAGE_OPTIONS
        if versions and not self._folder.contains(
            _get_version_marker_path(version.number)
        ):
            self._folder.write_note(_get_version_marker_path(version.number), label)
        if not self._folder.recover(version.name):
            self._folder.publish(version.name, output_df, self._partition_by, **options)
        self._listed = [*versions, version]
        self.served_as(self._served_as)


def _get_version_marker_path(version_number: int) -> str:
    return f"_announced/{version_number}"


def _quote_identifiers(names: Sequence[str]) -> str:
    return ", ".join(f"`{name.replace('`', '``')}`" for name in names)


def open_quarantine_table(
    spark: SparkSession, path: str, schema: str = TEXT_LOG_SCHEMA
) -> StoredTable:
    """Open the quarantine table for records of `schema` rejected by a batch job's latest run."""
    return TableSpec(build_quarantine_schema(schema)).at(spark, path)
