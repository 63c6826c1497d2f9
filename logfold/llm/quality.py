"""Quality selection by importance resampling.

Follows Xie, Santurkar, Ma and Liang, "Data selection for language models via importance resampling"
(NeurIPS 2023). One bag-of-hashed-n-grams model is fitted to the target texts and one to the raw
corpus. A document's weight is its likelihood ratio under the two models. Taking the top k log
weights after adding Gumbel noise gives a weighted sample without replacement.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lit,
    log,
    pmod,
    struct,
    xxhash64,
)

from logfold.llm.arrays import (
    GOLDEN_GAMMA,
    chunks,
    flatten_bytes,
    group_sums,
    hash_words,
    mix64,
)
from logfold.llm.frames import (
    make_chunked_udf,
    row_key,
    broadcast_model,
    with_struct_fields,
)
from logfold.operators.joins import Lookup
from logfold.sources.workspace import materialize, scratch_scope

BUCKETS = 10_000

# A token is a run of alphanumeric and non-ASCII characters (1) or other printable characters (2).
_BYTE_KINDS = np.array(
    [1 if b > 127 or chr(b).isalnum() else 2 if b > 32 else 0 for b in range(256)],
    np.uint8,
)

# Pseudocount per bucket for additive smoothing of the target n-gram counts.
_PRIOR_PER_BUCKET = 4
_HISTOGRAM_BINS = 4096


def fit_log_ratios(
    target_df: DataFrame, raw_df: DataFrame, buckets: int = BUCKETS
) -> np.ndarray:
    """Return the log ratio of target to raw probability for each n-gram bucket.

    Counts every n-gram in the `text` column of both inputs, pre-aggregating per partition before
    the shuffle. Both models are smoothed with the same proportion of the uniform distribution, so
    rare n-grams carry little weight and an empty target yields all zeros.
    """
    target_counts, raw_counts = (
        _count_ngrams(df, buckets) for df in (target_df, raw_df)
    )
    # Leave-one-out correction: a scored n-gram is in the raw counts and must not penalize itself.
    expected_counts = (
        np.maximum(raw_counts - 1, 0) * target_counts.sum() / max(raw_counts.sum(), 1)
    )
    return np.log(
        (target_counts + _PRIOR_PER_BUCKET) / (expected_counts + _PRIOR_PER_BUCKET)
    )


def add_importance_weights(docs: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Add `log_weight`, computed over the full text, or null if the text is null or has no tokens."""
    broadcast_ratios = broadcast_model(docs.sparkSession, log_ratios)

    def compute_log_weights(texts: pa.Array) -> pa.Array:
        ngrams, offsets = _hash_ngrams(texts, len(broadcast_ratios.value))
        return pa.array(
            group_sums(broadcast_ratios.value.take(ngrams), offsets),
            mask=np.diff(offsets) == 0,
        )

    return with_struct_fields(
        docs,
        struct(
            make_chunked_udf(compute_log_weights, "double")("text").alias("log_weight")
        ),
    )


def resample(weighted_df: DataFrame, k: int | float, seed: int = 0) -> DataFrame:
    """Add `sample_key` (log weight plus Gumbel noise) and flag the top k rows as `selected`.

    An integer `k` is a row count. A float is a fraction of the rows that have a weight, raised if
    needed to the number of rows at least as likely under the target model as under the raw model.

    Rows with a null weight are never selected. The noise is a hash of id and text, so it is
    deterministic across task retries, and duplicate rows tie and are selected together. Only the
    keys are materialized to find the cutoff; weights are recomputed when the result is read, and
    the documents are never shuffled.
    """
    keyed_df = weighted_df.withColumn(
        "sample_key", col("log_weight") + _gumbel_noise(seed)
    )
    with scratch_scope():
        keys_df = materialize(keyed_df.select("log_weight", "sample_key")).dropna()
        if isinstance(k, float):
            n_rows, n_target_like = keys_df.agg(
                count("*"), count_if(col("log_weight") >= 0)
            ).first()
            k = max(round(k * n_rows), n_target_like)
        cutoff = kth_greatest(keys_df, "sample_key", k)
    return keyed_df.withColumn(
        "selected", coalesce(col("sample_key") >= cutoff, lit(False))
    )


def resample_by_labels(
    docs: DataFrame, labels_df: DataFrame, seed: int = 0
) -> DataFrame:
    """Resample `docs` using the documents labelled `good` as the target distribution.

    The fraction passed to `resample` is the fraction of labelled documents that are good. Null
    labels, and labels whose id is null or not in `docs`, are ignored. An id with conflicting labels
    is treated as not good. If no document is labelled, all documents with tokens are selected.
    """
    with scratch_scope():
        valid_labels_df = labels_df.select("doc_id", "good").dropna()
        label_lookup = Lookup(
            valid_labels_df.groupBy("doc_id").agg(bool_and("good").alias("good")),
            "doc_id",
        )
        texts_df = docs.select("doc_id", "text")
        labelled_df = label_lookup.join_with_copies(texts_df)
        good_fraction = labelled_df.agg(avg(col("good").cast("double"))).first()[0]
        log_ratios = fit_log_ratios(labelled_df.filter("good"), texts_df)
    return resample(
        add_importance_weights(docs, log_ratios),
        1.0 if good_fraction is None else good_fraction,
        seed,
    )


def kth_greatest(df: DataFrame, column: str, k: int) -> float:
    """Return the exact k-th largest value in a column of finite numbers.

    Returns infinity if k is 0 and negative infinity if k exceeds the number of values. Each pass
    builds a fixed-size histogram and narrows the search to the bin containing the k-th value, so
    the rows are never sorted or collected.
    """
    if k <= 0:
        return np.inf
    value = col(column)
    candidates_df, bin_index = df, lit(0.0)
    while True:
        bins = (
            candidates_df.groupBy(bin_index)
            .agg(F.max(value), F.min(value), count(value))
            .collect()
        )
        for _, high, low, n_values in sorted(bins, reverse=True):
            if k <= n_values:
                break
            k -= n_values
        else:
            return -np.inf
        if k == n_values or low == high:
            return low
        candidates_df = df.filter(value.between(low, high))
        bin_index = floor((value - low) / (high - low) * _HISTOGRAM_BINS)


def _gumbel_noise(seed: int) -> Column:
    uniform = (pmod(xxhash64(lit(seed), row_key()), lit(1 << 52)) + 0.5) / (1 << 52)
    return -log(-log(uniform))


def _hash_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket indices of all unigrams and bigrams, and each text's offsets into them."""
    tokens, offsets = hash_words(*flatten_bytes(texts), _BYTE_KINDS)
    previous = np.concatenate([np.zeros(1, np.uint64), tokens])
    previous[offsets] = 0
    previous = previous[:-1]
    # All repeated-token bigrams share one hash, so repetition is detected regardless of the word.
    bigrams = np.where(
        previous == tokens, GOLDEN_GAMMA, mix64(previous * GOLDEN_GAMMA + tokens)
    )
    hashes = np.stack([tokens, bigrams], 1).ravel()
    return ((hashes >> 32) * buckets >> 32).view(np.int64), 2 * offsets


def _count_ngrams(docs: DataFrame, buckets: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for texts in chunks(batch["text"]):
                counts += np.bincount(
                    _hash_ngrams(texts, buckets)[0], minlength=buckets
                )
        bucket_ids = np.flatnonzero(counts)
        yield pa.record_batch({"bucket": bucket_ids, "count": counts[bucket_ids]})

    partial_counts_df = docs.select("text").mapInArrow(
        count_partition, "bucket bigint, count bigint"
    )
    bucket_ids, totals = partial_counts_df.groupBy("bucket").sum("count").toArrow()
    return np.bincount(bucket_ids.to_numpy(), totals.to_numpy(), buckets)
