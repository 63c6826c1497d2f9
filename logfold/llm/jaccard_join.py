"""Exact Jaccard self-join of shingle sets using parity sketches; see `parity_sketches`.

1. Find the blocking keys shared by multiple documents; see `key_census`. A document with more
   unique keys than its mismatch budget cannot have a match. Most documents are pruned here, with
   only their keys shuffled.
2. Deduplicate the remaining sets and apply prefix filtering. Each set is bucketed by only as many
   of its rarest keys as the pigeonhole principle requires, so boilerplate generates no candidates.
3. Compare each bucket member's sketch with that of the bucket's most representative member, and
   verify the candidates. This takes linear time and connects most of a near-duplicate cluster,
   regardless of its size.
4. In buckets that still span multiple components, compare the sketches of all cross-component pairs
   in tiles of bounded size, and verify the candidates. This guarantees no false negatives.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    bit_count,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftleft,
    struct,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_type

from logfold.llm.arrays import find_run_starts
from logfold.llm.frames import (
    make_chunked_udf,
    compute_components,
    deduplicate_excluding,
    replicate_to_tiles,
    join_pair_records,
    salted_join,
    filter_by_ids,
    row_key,
    with_components,
    with_struct_fields,
)
from logfold.llm.key_census import prefilter_singletons
from logfold.llm.parity_sketches import (
    FEATURES_TYPE,
    JaccardSimilarity,
    hamming_distances,
)
from logfold.operators.skew import get_shuffle_partitions
from logfold.sources.workspace import materialize, materialized

DEFAULT_SIMILARITY = JaccardSimilarity(width=5, threshold=0.8)
SETS_PER_CHUNK = 512

# Most tiles contain only a few sets, so they are sent to Python in bundles of about this many sets.
_SETS_PER_BUNDLE = 4096
_BUNDLES_PER_TASK = 4


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = DEFAULT_SIMILARITY,
    chunk_sets: int = SETS_PER_CHUNK,
) -> DataFrame:
    """Return each document's `doc_id`, `n_shingles` and `component_id` (its cluster's smallest id).

    Texts that are null or contain no words never match. Each row is matched on its own text, so
    duplicate rows get the same result and rows with a null id are clustered normally.
    `component_id` is null if every id in the cluster is null. Each task compares at most two chunks
    of about `chunk_sets` sets at a time.
    """
    clusters = _assign_clusters(docs, similarity, chunk_sets)
    return clusters.selectExpr("doc_id", "size AS n_shingles", "component_id")


def drop_near_duplicates(
    docs: DataFrame, similarity: JaccardSimilarity = DEFAULT_SIMILARITY
) -> DataFrame:
    """Keep the original row with the smallest id in each cluster, breaking ties arbitrarily.

    Documents with no words are all kept, except for duplicates with the same id and text.
    """
    members = _assign_clusters(docs, similarity, SETS_PER_CHUNK).where(
        isnotnull("component")
    )
    representative_key = min_by("key", struct(isnull("doc_id"), "key")).alias("key")
    excluded_keys = members.select("key").subtract(
        members.groupBy("component").agg(representative_key).select("key")
    )
    return deduplicate_excluding(docs, row_key(), excluded_keys)


@materialized
def similar_pairs(
    docs: DataFrame,
    similarity: JaccardSimilarity = DEFAULT_SIMILARITY,
    chunk_sets: int = SETS_PER_CHUNK,
) -> DataFrame:
    """Return each similar pair as `doc_id`, a greater `other_id` and their `jaccard` index.

    Documents with identical sets are paired only with the one with the smallest id, which
    represents them in pairs with other sets. Self-pairs and pairs with a null id are excluded. A
    near-duplicate cluster can produce a very large number of pairs; prefer
    `cluster_near_duplicates` if only cluster membership is needed.
    """
    features = _build_candidate_features(
        docs, prefilter_singletons(docs, similarity), similarity
    )
    nodes, sets = _deduplicate_sets(features)
    probes = _build_probe_keys(sets).withColumn("component", col("node"))
    candidates = _find_cross_component_pairs(probes, sets, similarity, chunk_sets)
    edges = _verify_pairs(candidates, sets.join(nodes, "node"), similarity)
    exact_matches = salted_join(features, nodes, "digest", "serial")
    pairs = edges.selectExpr("left.first_id AS a", "right.first_id AS b", "jaccard")
    pairs = pairs.union(exact_matches.select("first_id", "doc_id", lit(1.0))).where(
        "a <> b"
    )
    return pairs.selectExpr(
        "least(a, b) doc_id", "greatest(a, b) other_id", "jaccard"
    ).distinct()


@materialized
def _assign_clusters(
    docs: DataFrame, similarity: JaccardSimilarity, chunk_sets: int
) -> DataFrame:
    """Return each row's `size` and `component_id`, plus `key` and `component` if it may have a match."""
    prefiltered = materialize(prefilter_singletons(docs, similarity))
    features = _build_candidate_features(docs, prefiltered, similarity)
    nodes, sets = _deduplicate_sets(features)
    probes = _build_probe_keys(sets)

    components = compute_components(
        _verify_pairs(_find_star_pairs(probes, sets, similarity), sets, similarity)
    )
    labelled_probes = probes.join(components, "node", "left")
    labelled_probes = materialize(
        labelled_probes.withColumn("component", coalesce("component", "node"))
    )
    candidates = _find_cross_component_pairs(
        labelled_probes, sets, similarity, chunk_sets
    )
    edges = materialize(_verify_pairs(candidates, sets, similarity).select("a", "b"))
    if not edges.isEmpty():
        components = compute_components(edges.union(components))

    labelled_nodes = materialize(with_components(nodes, components))
    members = salted_join(features, labelled_nodes, "digest", "serial", "left")
    return (
        members.select("doc_id", "size", "component_id", "key", "component")
        .unionByName(prefiltered.where(isnotnull("size")), allowMissingColumns=True)
        .withColumn("component_id", coalesce("component_id", "doc_id"))
    )


def _build_candidate_features(
    docs: DataFrame, prefiltered: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Compute shingle sets, blocking keys and sketches for rows not pruned by the prefilter."""
    texts = docs.select(col("doc_id").cast("bigint"), "text")
    texts = filter_by_ids(
        texts, "doc_id", prefiltered.where(isnull("size")).select("doc_id")
    )
    features_udf = make_chunked_udf(similarity.describe, from_arrow_type(FEATURES_TYPE))
    id_columns = {
        "key": row_key(),
        "digest": struct(xxhash64("shingles"), xxhash64(lit(1), "shingles")),
        "serial": monotonically_increasing_id(),
    }
    return materialize(
        with_struct_fields(texts, features_udf("text"))
        .withColumns(id_columns)
        .drop("text")
    )


def _deduplicate_sets(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a `node` and `first_id` per non-empty set's `digest`, and the set for each node."""
    min_ids = (F.min("serial").alias("node"), F.min("doc_id").alias("first_id"))
    nodes = materialize(features.where("size > 0").groupBy("digest").agg(*min_ids))
    sets = features.selectExpr("serial AS node", "size", "bands", "sketch", "shingles")
    return nodes, materialize(filter_by_ids(sets, "node", nodes.select("node")))


def _build_probe_keys(sets: DataFrame) -> DataFrame:
    """Return each node's probe keys, with the fraction of the band's keys that are unique (`oddity`).

    Uses prefix filtering: under a global key order, the first key shared by two similar sets is
    among the first `spare` + 1 keys of each. Rare keys sort first, and unique keys need no bucket.
    """
    bands = sets.select("node", inline("bands")).withColumn("n_keys", F.size("keys"))
    node_keys = bands.withColumn("key", explode("keys")).drop("keys")
    shared_key_counts = materialize(node_keys.groupBy("key").count().where("count > 1"))
    band_window = Window.partitionBy("node", "band")
    ranked = salted_join(node_keys, shared_key_counts, "key", "node").withColumns(
        {
            "own": col("n_keys") - count("*").over(band_window),
            "rank": row_number().over(band_window.orderBy("count", "key")),
        }
    )
    prefix_keys = ranked.where("own + rank <= spare + 1")
    return materialize(prefix_keys.selectExpr("key", "node", "own / n_keys AS oddity"))


def _find_star_pairs(
    probes: DataFrame, sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Pair each bucket member `a` with the bucket's centre `b` if their sketches are close enough.

    The centre is the member with the lowest fraction of unique keys.
    """
    centre_node = min_by("node", struct("oddity", "node")).alias("b")
    centres = materialize(probes.groupBy("key").agg(centre_node))
    pairs = (
        salted_join(probes, centres, "key", "node")
        .selectExpr("node AS a", "b")
        .where("a <> b")
    )
    bit_diffs = zip_with(
        "left.sketch", "right.sketch", lambda x, y: bit_count(x.bitwiseXOR(y))
    )
    distance = aggregate(bit_diffs, lit(0), lambda acc, x: acc + x)
    is_candidate = similarity.may_link(distance, col("left.size"), col("right.size"))
    return join_pair_records(
        pairs, sets.select("node", "size", "sketch"), "node"
    ).where(is_candidate)


def _find_cross_component_pairs(
    probes: DataFrame, sets: DataFrame, similarity: JaccardSimilarity, chunk_sets: int
) -> DataFrame:
    """Find pairs in the same bucket but different components whose sketches are close enough.

    Each bucket's largest component is chunked separately and never compared with itself.
    """

    def count_chunks(num_members: Column) -> Column:
        return ceil(num_members / chunk_sets).cast("int")

    component_stats = probes.groupBy("key", "component").agg(
        count("*").alias("members"), bit_xor(xxhash64("node")).alias("roll")
    )
    buckets = component_stats.groupBy("key").agg(
        max_by("component", struct("members", "component")).alias("largest"),
        count_chunks(F.max("members")).alias("main_chunks"),
        count_chunks(F.sum("members") - F.max("members")).alias("rest_chunks"),
        F.sum("members").alias("members"),
        bit_xor("roll").alias("roll"),
    )
    # Large sets share many buckets, so deduplicate buckets with identical members.
    grouped_buckets = buckets.where("rest_chunks > 0").groupBy(
        *buckets.drop("key").columns
    )
    mixed_buckets = materialize(grouped_buckets.agg(F.min("key").alias("key")))
    members = salted_join(probes, mixed_buckets, "key", "node")

    is_main = col("component") == col("largest")
    node_hash = xxhash64("node")
    main_chunks = col("main_chunks")
    rest_chunks = col("rest_chunks")
    tiled = replicate_to_tiles(
        members.join(sets.select("node", "size", "sketch"), "node"),
        chunk=when(is_main, rest_chunks + pmod(node_hash, main_chunks)).otherwise(
            pmod(node_hash, rest_chunks)
        ),
        partners=when(is_main, rest_chunks).otherwise(rest_chunks + main_chunks),
    )

    def compare_bundle(bundle: pa.Table) -> pa.Table:
        return _find_candidate_pairs(bundle, similarity)

    num_tiled_sets = (
        mixed_buckets.agg(F.sum(col("members") * rest_chunks)).first()[0] or 0
    )
    min_bundles = _BUNDLES_PER_TASK * get_shuffle_partitions(probes.sparkSession)
    bundle_id = pmod(
        xxhash64("key", "tile"),
        lit(max(min_bundles, num_tiled_sets // _SETS_PER_BUNDLE)),
    )
    tile_id = shiftleft(col("tile")[0].cast("bigint"), 32) + col("tile")[1]
    projected = tiled.select(
        "key", "tile", "node", "size", "component", "chunk", "sketch"
    )
    bundled = projected.withColumns({"bundle": bundle_id, "tile": tile_id}).groupBy(
        "bundle"
    )
    return bundled.applyInArrow(compare_bundle, "a bigint, b bigint")


def _find_candidate_pairs(bundle: pa.Table, similarity: JaccardSimilarity) -> pa.Table:
    """Compare each tile's chunks and return cross-component pairs whose sketches are close enough."""
    members = bundle.sort_by([("key", "ascending"), ("tile", "ascending")])
    key, tile, node, size, component, chunk = (
        column.to_numpy() for column in members.columns[:6]
    )
    sketches = pc.list_flatten(members["sketch"]).to_numpy().reshape(len(members), -1)
    tile_starts = np.union1d(find_run_starts(key), find_run_starts(tile))
    pairs = []
    for start, end in pairwise([*tile_starts.tolist(), len(members)]):
        chunk_ids = chunk[start:end]
        rows, columns = (
            start + np.flatnonzero(chunk_ids == chunk_id)
            for chunk_id in (chunk_ids.min(), chunk_ids.max())
        )
        distance = hamming_distances(sketches[rows], sketches[columns])
        is_candidate = similarity.may_link(distance, size[rows, None], size[columns])
        row_indices, column_indices = np.nonzero(
            is_candidate & (component[rows, None] != component[columns])
        )
        pairs.append([node[rows[row_indices]], node[columns[column_indices]]])
    endpoints = np.concatenate(pairs, axis=1)
    return pa.table({"a": endpoints.min(0), "b": endpoints.max(0)})


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Keep the pairs that meet the similarity threshold and add their exact `jaccard` index."""
    sizes = col("left.size"), col("right.size")
    intersection_size = F.size(array_intersect("left.shingles", "right.shingles"))
    union_size = sizes[0] + sizes[1] - intersection_size
    joined = join_pair_records(pairs, sets.drop("bands", "sketch"), "node")
    edges = joined.where(similarity.may_link(union_size - intersection_size, *sizes))
    return edges.withColumn("jaccard", intersection_size / union_size)
