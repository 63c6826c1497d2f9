"""Prefilter for documents with too many unique blocking keys to have a near duplicate.

This is the only step of the Jaccard join that shuffles every key in the corpus, so keys are packed
into binary requests rather than sent as individual rows:

1. Each task extracts keys one batch (`lot`) at a time and sends one request per key range. Keys are
   deduplicated within the batch, so even a key present in every document causes no skew.
2. Each range responds to a batch with the owners of only those keys that occur in another batch.
3. The responses are subtracted from the unique key counts in the batch's manifest (`roster`), which
   is passed through in one of the requests.

Within a range, keys are identified by a 32-bit fingerprint. A collision makes a key appear shared,
which at worst passes an extra document on to the exact steps of the join.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length, when
from pyspark.sql.pandas.types import from_arrow_schema

from logfold.llm.arrays import (
    chunks,
    split_bytes,
    flatten_bytes,
    group_sums,
    mix64,
    find_run_starts,
)
from logfold.llm.frames import limit_arrow_batch_size, row_key
from logfold.llm.parity_sketches import JaccardSimilarity
from logfold.operators.skew import get_shuffle_partitions

# Each range receives the keys for about this much text, regardless of corpus size.
RANGE_TEXT_BYTES = 16 << 20
_RANGES_PER_TASK = 4

# An entry packs a key fingerprint into its high 32 bits and the key's owner into its low 32 bits.
# The owner is the index of a document's band within the batch.
_NO_OWNER = 2**32 - 1

# `leads` holds each band's margin: its count of keys not known to be shared, minus its mismatch
# budget.
_MEMBER_TYPE = pa.struct(
    {"doc_id": pa.int64(), "size": pa.int64(), "leads": pa.list_(pa.int64())}
)
_MANIFEST_TYPE = pa.list_(_MEMBER_TYPE)
_REQUEST_SCHEMA = pa.schema(
    {
        "lot": pa.int64(),
        "entries": pa.binary(),
        "roster": _MANIFEST_TYPE,
        "range": pa.int64(),
    }
)
_RESPONSE_SCHEMA = pa.schema(
    {"lot": pa.int64(), "owners": pa.binary(), "roster": _MANIFEST_TYPE}
)


def prefilter_singletons(
    docs: DataFrame,
    similarity: JaccardSimilarity,
    range_text_bytes: int = RANGE_TEXT_BYTES,
) -> DataFrame:
    """Return every `doc_id`, with its shingle set `size` only if the document cannot have a match.

    `size` is always null for null or duplicate ids.
    """
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    min_ranges = _RANGES_PER_TASK * get_shuffle_partitions(docs.sparkSession)
    num_ranges = max(min_ranges, text_bytes // range_text_bytes)

    def generate_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch_id, batch in enumerate(
            filter(len, batches), TaskContext.get().partitionId() << 32
        ):
            yield _build_range_requests(batch, batch_id, similarity, num_ranges)

    limit_arrow_batch_size(docs.sparkSession)
    # Owners are indices into a batch, so sort to give retried tasks the same batches in any input order.
    requests = texts.sortWithinPartitions(row_key()).mapInArrow(
        generate_requests, from_arrow_schema(_REQUEST_SCHEMA)
    )
    responses = requests.groupBy("range").applyInArrow(
        _find_shared_key_owners, from_arrow_schema(_RESPONSE_SCHEMA)
    )
    doc_sizes = responses.groupBy("lot").applyInArrow(
        _resolve_singletons, "doc_id bigint, size bigint"
    )
    return doc_sizes.groupBy("doc_id").agg(
        when(count("doc_id") == 1, F.max("size")).alias("size")
    )


def _build_range_requests(
    batch: pa.RecordBatch, batch_id: int, similarity: JaccardSimilarity, num_ranges: int
) -> pa.RecordBatch:
    """Build one request per range in which the batch has keys, plus one containing its manifest."""
    features = pa.concat_arrays(list(map(similarity.outline, chunks(batch["text"]))))
    sizes, bands = features.flatten()
    _, mismatch_budgets, band_keys = bands.flatten().flatten()
    keys = mix64(band_keys.flatten().to_numpy().view(np.uint64))
    order = np.argsort(keys)
    keys = keys[order]
    owners = pc.list_parent_indices(band_keys).to_numpy()[order]

    is_duplicate = _duplicate_mask(keys)
    margins = (
        np.bincount(owners[~is_duplicate], minlength=len(mismatch_budgets))
        - mismatch_budgets.to_numpy()
    )
    manifest_fields = [
        batch["doc_id"],
        sizes,
        pa.ListArray.from_arrays(bands.offsets, margins),
    ]
    entries = keys << 32 | np.where(is_duplicate, _NO_OWNER, owners).view(np.uint64)

    distinct_indices = find_run_starts(keys)
    range_ids = ((keys[distinct_indices] >> 32) * num_ranges >> 32).view(np.int64)
    range_starts = find_run_starts(range_ids)
    manifest_offsets = np.append(np.zeros(len(range_starts) + 1, np.int32), len(batch))
    columns = [
        np.full(len(range_starts) + 1, batch_id),
        _pack_entries(
            entries[distinct_indices],
            np.append(range_starts, [len(distinct_indices)] * 2),
        ),
        pa.ListArray.from_arrays(
            manifest_offsets,
            pa.StructArray.from_arrays(manifest_fields, fields=_MEMBER_TYPE),
        ),
        np.append(
            range_ids[range_starts],
            int(mix64(np.array([batch_id], np.uint64))[0]) % num_ranges,
        ),
    ]
    return pa.record_batch(columns, schema=_REQUEST_SCHEMA)


def _find_shared_key_owners(parcels: pa.Table) -> pa.Table:
    """Reduce a range's requests to the owners of keys that occur more than once in that range."""
    entries, offsets = _unpack_entries(parcels["entries"], np.uint64)
    owners = entries.astype(np.uint32)
    order = np.argsort(entries)
    shared_indices = np.sort(order[_duplicate_mask(entries[order] >> 32)])
    response_indices = shared_indices[owners[shared_indices] != _NO_OWNER]
    offsets = np.searchsorted(response_indices, offsets)
    columns = [
        parcels["lot"],
        _pack_entries(owners[response_indices], offsets),
        parcels["roster"],
    ]
    payload_lengths = (
        np.diff(offsets) + pc.list_value_length(parcels["roster"]).to_numpy()
    )
    return pa.table(columns, schema=_RESPONSE_SCHEMA).filter(payload_lengths > 0)


def _resolve_singletons(answers: pa.Table) -> pa.Table:
    """Return a batch's ids, with set sizes only where the margin stays positive in every band."""
    doc_ids, sizes, margins = (
        pc.list_flatten(answers["roster"]).combine_chunks().flatten()
    )
    owners, _ = _unpack_entries(answers["owners"], np.uint32)
    initial_margins = margins.flatten().to_numpy()
    band_may_match = initial_margins <= np.bincount(
        owners, minlength=len(initial_margins)
    )
    is_candidate = group_sums(band_may_match, margins.offsets.to_numpy()) > 0
    return pa.table(
        {"doc_id": doc_ids, "size": pa.array(sizes.to_numpy(), mask=is_candidate)}
    )


def _duplicate_mask(sorted_values: np.ndarray) -> np.ndarray:
    equals_previous = np.zeros(len(sorted_values) + 1, bool)
    equals_previous[1:-1] = sorted_values[1:] == sorted_values[:-1]
    return equals_previous[1:] | equals_previous[:-1]


def _pack_entries(entries: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return split_bytes(entries.view(np.uint8), offsets * entries.itemsize).cast(
        pa.binary()
    )


def _unpack_entries(
    packed: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(packed.combine_chunks())
    entries = data.view(dtype)
    return entries, offsets // entries.itemsize
