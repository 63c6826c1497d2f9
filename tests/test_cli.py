import pytest

from logfold.cli import build_parser, dataset_queries, main
from logfold.sources.logs import open_log
from logfold.streaming.publishing import read_latest_counts
from tests.support import append_parquet_file, record, collect_tuples


def test_streaming_job_processes_available_input_and_exits(spark, places):
    source, output, state = places("lines", "counts", "state")
    for offset in range(2):
        append_parquet_file(source, [record(offset, None, "to be or not to be")])
    path_args = ["--source", source, "--output", output, "--state", state]
    main(["word-count", *path_args, "--max-files", "1"])
    counts_df = read_latest_counts(spark, output, "word", "count")
    assert dict(collect_tuples(counts_df)) == {"to": 4, "be": 4, "or": 2, "not": 2}


def test_batch_job_accepts_list_arguments(spark, places):
    source, target, quarantine = places("in", "out", "quarantine")
    append_parquet_file(source, [record(0, None, '{"a":1,"b":2,"c":3}')])
    path_args = ["--source", source, "--target", target, "--quarantine", quarantine]
    main(["projection", *path_args, "--key-member", "a", "--kept-members", "c", "b"])
    assert collect_tuples(open_log(spark, target).read()) == [
        record(0, "1", '{"c":"3","b":"2"}')
    ]


def test_runs_query_by_name(spark, datasets, places):
    [target] = places("result")
    dataset = str(datasets / "sf0.001")
    main(
        [
            "query",
            "--name",
            "colour_counts_backfill",
            "--dataset",
            dataset,
            "--target",
            target,
        ]
    )
    assert spark.read.parquet(target).count() == 3
    with pytest.raises(SystemExit, match="colour_counts_backfill"):
        main(["query", "--name", "unknown", "--dataset", dataset])


def test_path_arguments_are_required(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["bank-balance", "--source", "in"])
    assert "--output, --quarantine, --state" in capsys.readouterr().err


def test_all_queries_have_docstrings():
    assert all(query.__doc__ for query in dataset_queries().values())
