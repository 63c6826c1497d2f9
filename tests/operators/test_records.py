import pandas as pd
from pyspark.sql.functions import col, pandas_udf, split

from logfold.operators.decoding import (
    decode_changelog,
    decode_objects,
    project_json_fields,
)
from logfold.operators.records import flat_map, transform_records
from logfold.sources.logs import open_log
from tests.support import (
    append_parquet_file,
    make_dataframe,
    make_records,
    get_physical_plan,
    collect_tuples,
)


def test_transform_expressions_use_original_column_values(spark):
    records_df = make_dataframe(
        spark, make_records([("a", "x"), ("b", "y"), (None, "z"), ("c", None)])
    )
    key = col("record_key")
    value = col("record_value")
    swapped_df = transform_records(records_df, where=value != "y", key=value, value=key)
    assert collect_tuples(swapped_df.select(key, value)) == [("x", "a"), ("z", None)]


def test_transform_accepts_pandas_udf(spark):
    @pandas_udf("string")
    def reverse_strings(values: pd.Series) -> pd.Series:
        return values.str[::-1]

    records_df = make_dataframe(spark, make_records([("k", "abc")]))
    result_df = transform_records(records_df, value=reverse_strings("record_value"))
    assert collect_tuples(result_df.select("record_key", "record_value")) == [
        ("k", "cba")
    ]


def test_flat_map_preserves_key_and_indexes_items(spark):
    records_df = make_dataframe(
        spark, make_records([("a", "x y"), (None, "z"), ("b", None)])
    )
    items_df = flat_map(
        records_df, lambda value: split(value, " "), "item", index="place"
    )
    assert collect_tuples(items_df.select("record_key", "place", "item")) == [
        ("a", 0, "x"),
        ("a", 1, "y"),
        (None, 0, "z"),
    ]


def test_decodes_valid_objects_and_preserves_rejected_payloads(spark):
    records = make_records(
        [("k", '{"a":1,"b":null}'), ("k", '{"a":1}'), (None, "[]"), ("k", None)]
    )
    decoded = decode_objects(
        make_dataframe(spark, records), "things", {"x": "a", "y": "b"}, key="name"
    )
    assert collect_tuples(decoded.accepted.select("log_offset", "name", "x", "y")) == [
        (0, "k", "1", None)
    ]
    assert collect_tuples(decoded.rejected) == [
        (*records[1], "things", "missing_b"),
        (*records[2], "things", "not_object"),
    ]


def test_only_null_values_are_tombstones(spark):
    records = make_records(
        [("k", "{}"), ("k", None), ("k", "null"), ("k", ""), (None, "{}")]
    )
    decoded = decode_changelog(
        make_dataframe(spark, records), "things", "name", {"x": "a"}
    )
    assert collect_tuples(decoded.accepted.select("log_offset", "is_delete")) == [
        (0, False),
        (1, True),
    ]
    assert collect_tuples(decoded.rejected.select("log_offset")) == [(2,), (3,)]


def test_projection_serializes_fields_as_strings_in_given_order(spark):
    records = make_records(
        [(None, '{"a.b": null, "id": 7, "n": 12, "extra": 1}'), (None, '{"id":1}')]
    )
    projected = project_json_fields(
        make_dataframe(spark, records), "things", "id", ["n", "a.b"]
    )
    accepted_df = projected.accepted.select("record_key", "record_value")
    assert collect_tuples(accepted_df) == [("7", '{"n":"12","a.b":null}')]
    rejected_df = projected.rejected.select("record_value", "reason")
    assert collect_tuples(rejected_df) == [('{"id":1}', "missing_n")]


def test_json_is_parsed_once_and_key_filters_are_pushed_down(
    spark, configure, tmp_path
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    log = open_log(
        spark, append_parquet_file(tmp_path, make_records([("k", '{"a":1,"b":2}')]))
    )
    accepted_df = decode_objects(
        log.read(), "things", {"a": "a", "b": "b"}, key="name"
    ).accepted
    plan = get_physical_plan(accepted_df.where("a = '1' AND b > '1' AND name = 'k'"))
    assert plan.count("from_json") == 1
    assert "EqualTo(record_key,k)" in plan
