"""Row-level transformations that need no shuffle and work on batch and streaming DataFrames."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, posexplode


def transform_records(
    records: DataFrame,
    *,
    where: Column | None = None,
    key: Column | None = None,
    value: Column | None = None,
) -> DataFrame:
    """Filter records by `where`, then replace their key, value or both.

    Each argument can be any column expression, including a pandas UDF, and is evaluated against
    the original record.
    """
    filtered_df = records if where is None else records.where(where)
    exprs = {"record_key": key, "record_value": value}
    return filtered_df.withColumns(
        {name: expr for name, expr in exprs.items() if expr is not None}
    )


def flat_map(
    records: DataFrame,
    func: Callable[[Column], Column],
    item_col: str,
    index: str | None = None,
) -> DataFrame:
    """Apply `func` to each record's value and explode the resulting array.

    Elements go in `item_col` and, if `index` is given, their zero-based positions in that column.
    """
    array_df = with_column_evaluated_once(
        records, "_items", func(col("record_value"))
    ).drop("record_value")
    exploded = (
        posexplode("_items").alias(index, item_col)
        if index
        else explode("_items").alias(item_col)
    )
    return array_df.select("*", exploded).drop("_items")


def drop_copies(records: DataFrame) -> DataFrame:
    """Deduplicate records. The rows must include their log position.

    Duplicates match in every column, and comparing all columns lets Spark hash rather than sort.
    """
    return records.distinct()


def with_column_evaluated_once(
    df: DataFrame, output_col: str, value: Column
) -> DataFrame:
    """Add an expensive column, ensuring it is evaluated only once per row.

    Catalyst inlines a column's expression into every filter it pushes down. A generator blocks
    that pushdown, while filters on other columns still reach the scan.
    """
    return df.withColumn(output_col, value).withColumn(
        output_col, explode(array(output_col))
    )
