"""Queries that apply the LLM data operators to the tables in a dataset directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit, sha2, xxhash64

from logfold.llm import bpe
from logfold.llm.embedding_dedup import near_duplicate_vectors
from logfold.llm.exact_dedup import find_exact_duplicates
from logfold.llm.jaccard_join import cluster_near_duplicates
from logfold.llm.language_id import fit_language_model, identify_languages
from logfold.llm.line_dedup import remove_common_blocks
from logfold.llm.packing import split_into_pieces, pack_tightly
from logfold.llm.parity_sketches import JaccardSimilarity
from logfold.llm.quality import resample_by_labels
from logfold.llm.sharding import assign_shards, document_size
from logfold.llm.tokens import count_token_ids, tokenize, tokenizer_path
from logfold.plans.dataset import table_path
from logfold.sources.folders import Folder
from logfold.sources.scans import repartition_scan

SHARDS = 24
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all rows and columns of a dataset table."""
    path = table_path(data_dir, table)
    return repartition_scan(spark.read.parquet(path), Folder(spark, path))


def read_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality labels as `doc_id` and a boolean `good` column."""
    return read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality = 1 AS good"
    )


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize and pack documents, returning each piece's position, `token_ids` and checksum."""
    pieces_df = split_into_pieces(
        tokenize(docs, tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT)
    )
    packed_df = pack_tightly(pieces_df).withColumn("ids_crc32", crc32("token_ids"))
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def packed_checksums(docs: DataFrame) -> DataFrame:
    """Return each packed piece's position and the checksum of its token ids."""
    return packed_pieces(docs).drop("token_ids")


def texts_without_common_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove blocks of lines that occur in earlier documents, and report what was removed."""
    return remove_common_blocks(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of nearly equal byte size, ordered by text hash."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return assign_shards(docs, SHARDS, xxhash64("text"), document_size()).select(
        "doc_id",
        document_size().alias("size"),
        crc32(coalesce("text", lit(""))).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have a Jaccard similarity of at least 0.9."""
    docs = read_table(spark, data_dir, "documents")
    return cluster_near_duplicates(docs, JaccardSimilarity(width=3, threshold=0.9))


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether quality resampling selects it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    sampled_df = resample_by_labels(docs, read_quality_labels(spark, data_dir))
    return sampled_df.selectExpr(
        "doc_id", "log_weight", "sample_key", "selected AS kept"
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and cluster among vectors with the same label."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter("NOT held_out"))
    )
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace differences."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    codec = bpe.ByteBpe(tokenizer_path(BYTE_TOKENIZER))
    return bpe.round_trip(read_table(spark, data_dir, "documents"), codec).select(
        "doc_id",
        count_token_ids("token_ids").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document piece with its position in the training sequences."""
    return packed_checksums(read_table(spark, data_dir, "documents"))
