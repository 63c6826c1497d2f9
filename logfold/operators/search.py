"""Binary search in an array column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit


def with_upper_bound_index(
    df: DataFrame, output_col: str, array_col: str, probe: Column, longest: int
) -> DataFrame:
    """Add `output_col`: the number of elements <= `probe` in the ascending array `array_col`.

    A null array counts as empty; no array may exceed `longest` elements. Each search step is a
    separate projection, which keeps the search in generated code, where an array from a broadcast
    join is read in place. Use `with_column_evaluated_once` for columns derived from the result.
    """
    df = df.withColumns({output_col: lit(0), "_probe": probe})
    for bit in reversed(range(longest.bit_length())):
        candidate = f"{output_col} + {1 << bit}"
        step_sql = f"IF(get({array_col}, {candidate} - 1) <= _probe, {candidate}, {output_col})"
        df = df.withColumn(output_col, expr(step_sql))
    return df.drop("_probe")
