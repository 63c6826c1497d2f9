import random
from collections import Counter

import pyarrow as pa
import pytest

from logfold.llm import key_census
from logfold.llm.key_census import prefilter_singletons
from logfold.llm.parity_sketches import JaccardSimilarity
from tests.llm.support import documents, generate_text
from tests.support import collect_tuples


def brute_force(rows, similarity):
    signatures = similarity.outline(
        pa.array([text for _, text in rows], pa.string())
    ).to_pylist()
    key_counts = Counter(
        key
        for signature in signatures
        for band in signature["bands"]
        for key in band["keys"]
    )
    id_counts = Counter(doc_id for doc_id, _ in rows if doc_id is not None)

    def has_enough_unique_keys(band):
        return sum(key_counts[key] == 1 for key in band["keys"]) > band["spare"]

    return {
        doc_id: (
            signature["size"]
            if id_counts[doc_id] == 1
            and all(map(has_enough_unique_keys, signature["bands"]))
            else None
        )
        for (doc_id, _), signature in zip(rows, signatures)
    }


@pytest.mark.parametrize("lot_rows", [1, 7, 10_000])
def test_prefilter_matches_brute_force_for_any_batch_size(spark, configure, lot_rows):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", lot_rows)
    rng = random.Random(3)
    texts = [generate_text(rng, rng.randint(1, 400)) for _ in range(60)]
    texts += [
        f"{text} {generate_text(rng, rng.randint(0, 200))}" for text in texts[:30]
    ]
    rows = [
        *enumerate([*texts, None, "", texts[0]]),
        (None, texts[40]),
        (41, "same id"),
    ]
    result = dict(
        collect_tuples(
            prefilter_singletons(
                documents(spark, rows), JaccardSimilarity(), range_text_bytes=1000
            )
        )
    )
    assert result == brute_force(rows, JaccardSimilarity())
    assert 20 < sum(size is None for size in result.values()) < 70


def test_range_requests_deduplicate_keys_within_batch():
    text = generate_text(random.Random(4), 300)

    def get_request_bytes(num_copies):
        batch = pa.record_batch(
            {"doc_id": range(num_copies), "text": [text] * num_copies}
        )
        return sum(
            map(
                len,
                key_census._build_range_requests(batch, 0, JaccardSimilarity(), 16)[
                    "entries"
                ].to_pylist(),
            )
        )

    assert get_request_bytes(500) == get_request_bytes(1) < len(text)
