"""Test helpers for building small logs and comparing results with reference SQL."""

from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logfold.sources.envelope import TEXT_LOG_SCHEMA

START = datetime(2024, 3, 1, tzinfo=UTC)
DAY = 86_400


def at(seconds):
    """Return the timestamp the given number of seconds after `START`."""
    return START + timedelta(seconds=seconds)


def record(offset, key, value, seconds=None, partition=0):
    """Build a log record, deriving its timestamp from the offset unless `seconds` is given."""
    return partition, offset, at(offset if seconds is None else seconds), key, value


def make_records(pairs, first=0):
    """Build records from (key, value) pairs, with consecutive offsets starting at `first`."""
    return [
        record(offset, key, value) for offset, (key, value) in enumerate(pairs, first)
    ]


def long_bytes(number):
    return number.to_bytes(8, "big", signed=True)


def make_arrow_table(rows, schema=TEXT_LOG_SCHEMA):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_dataframe(spark, rows, schema=TEXT_LOG_SCHEMA):
    return spark.createDataFrame(make_arrow_table(rows, schema))


def append_parquet_file(directory, rows, schema=TEXT_LOG_SCHEMA):
    """Write tuples or an Arrow table to a new Parquet file and return the directory path."""
    directory = Path(directory)
    directory.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else make_arrow_table(rows, schema)
    filename = f"{uuid4().hex}.parquet"
    pq.write_table(table, directory / f".{filename}")
    (directory / f".{filename}").rename(directory / filename)
    return str(directory)


def collect_tuples(result):
    """Collect a DataFrame or Arrow table as tuples, with timestamp columns converted to UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns)))


def collect_multiset(result):
    """Collect rows into a Counter, ignoring order but counting duplicates."""
    return Counter(collect_tuples(result))


def evaluate_column_function(spark, function, values, data_type="string"):
    """Apply a column function to the values and return the results in input order."""
    df = make_dataframe(
        spark, list(enumerate(values)), f"place int, value {data_type}"
    ).repartition(1)
    return [
        result
        for _, result in sorted(
            collect_tuples(df.select("place", function(col("value"))))
        )
    ]


def run_sql(sql, dataset):
    """Run SQL in DuckDB against the dataset's Parquet tables and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_path in Path(dataset).glob("*.parquet"):
            file_glob = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(file_glob)).create_view(table_path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(actual_df, sql, dataset):
    expected = run_sql(sql, dataset)
    assert actual_df.columns == expected.column_names
    assert _collect_rounded_multiset(actual_df) == _collect_rounded_multiset(expected)


def find_connected_components(edges):
    """Return the connected components of an undirected graph as sets of vertices."""
    components = {}
    for a, b in edges:
        smaller, larger = sorted(
            (components.setdefault(a, {a}), components.setdefault(b, {b})), key=len
        )
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return list(
        {id(component): component for component in components.values()}.values()
    )


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df):
    """Execute the query and return the total number of rows output by its file scans."""
    df.collect()
    scanned_rows = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            scanned_rows += node.metrics().apply("numOutputRows").value()
        elif node_type == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            stack.append(node.plan())
        else:
            stack += map(node.children().apply, range(node.children().size()))
    return scanned_rows


def _collect_rounded_multiset(result):
    return Counter(
        tuple(
            float(f"{value:.8g}") if isinstance(value, float) else value
            for value in row
        )
        for row in collect_tuples(result)
    )
