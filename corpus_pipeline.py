"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes a SparkSession, the previous stage's output and the dataset directory. Every stage
except the last is a filter: it returns a subset of its input rows with all columns unchanged. All
stages accept an empty DataFrame.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logfold.llm.exact_dedup import drop_exact_duplicates
from logfold.llm.frames import wrap_rows, unwrap_rows
from logfold.llm.jaccard_join import drop_near_duplicates
from logfold.llm.language_id import fit_language_model, identify_languages
from logfold.llm.quality import resample_by_labels
from logfold.llm.queries import (
    packed_checksums,
    packed_pieces,
    read_quality_labels,
    read_table,
)
from logfold.session import build_session
from logfold.sources.workspace import materialize, materialized


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or match no language learned from `lang`."""
    identified = identify_languages(
        wrap_rows(docs, text=col("text")), fit_language_model(docs)
    )
    return unwrap_rows(identified.filter("NOT rejected"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank texts and resample the rest towards the documents labelled high quality."""
    wrapped = wrap_rows(docs, doc_id=col("doc_id"), text=col("text"))
    return unwrap_rows(
        resample_by_labels(wrapped, read_quality_labels(spark, sf_dir)).filter(
            "selected"
        )
    )


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace, keeping the lowest id."""
    return drop_exact_duplicates(docs)


def keep_first_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster (5-word shingle Jaccard >= 0.8)."""
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences of length 2048. A null text yields a single EOS token."""
    return packed_checksums(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality", keep_good_quality),
    ("exact_dedup", keep_first_copies),
    ("near_dedup", keep_first_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, with_ids: bool = False) -> DataFrame:
    """Run all stages on a dataset's documents, materializing results in the shared directory.

    If `with_ids` is set, each packed piece includes its `token_ids` as well as their checksum.
    """
    return _apply_stages(read_table(spark, sf_dir, "documents"), sf_dir, with_ids)


@materialized
def _apply_stages(docs: DataFrame, sf_dir: str, with_ids: bool) -> DataFrame:
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    for stage in filter_stages:
        docs = materialize(stage(docs.sparkSession, docs, sf_dir))
    return (
        packed_pieces(docs)
        if with_ids
        else final_stage(docs.sparkSession, docs, sf_dir)
    )


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "dataset", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "target", help="an unused path for the packed pieces and their token ids"
    )
    args = parser.parse_args()
    packed = run(build_session("corpus pipeline"), args.dataset, with_ids=True)
    packed.write.parquet(args.target)


if __name__ == "__main__":
    main()
