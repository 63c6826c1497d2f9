"""Deduplicate blocks of lines by aligning overlapping documents.

Candidate pairs link each document to every earlier document that shares a rare line with it. Each
pair is aligned with patience diff, and the common blocks are removed from the later document.
Pairing on frequent lines would approach a cross join, so blocks containing only frequent lines are
handled separately with no loss of recall: each minimal block is hashed and removed from all but the
first document that contains it. A frequent line is boilerplate regardless of context, so it also
counts as a block on its own.

Only line hashes are shuffled, and pairs carry only the hashes that occur in multiple documents.
"""

from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from logfold.llm.frames import (
    wrap_rows,
    join_pair_records,
    salted_join,
    row_key,
    unwrap_rows,
)
from logfold.llm.patience import Lines, find_common_blocks, find_minimal_blocks
from logfold.sources.workspace import materialize, materialized

MIN_BLOCK_CHARS = 50
MAX_RARE_DOC_FREQUENCY = 4

# Shorter lines (braces, horizontal rules, list numbers) are frequent even when nothing was copied.
MIN_LINE_CHARS = 4

_BLOCK_FIELDS = {"first_line": pa.int32(), "last_line": pa.int32()}
_BLOCKS_TYPE = pa.list_(pa.struct(_BLOCK_FIELDS))
_HASHED_BLOCKS_TYPE = pa.list_(
    pa.struct(_BLOCK_FIELDS | {"hashes": pa.list_(pa.int64())})
)


def remove_common_blocks(
    docs: DataFrame,
    least_chars: int = MIN_BLOCK_CHARS,
    rare_holders: int = MAX_RARE_DOC_FREQUENCY,
    least_line_chars: int = MIN_LINE_CHARS,
) -> DataFrame:
    """Remove blocks of whole lines from `text` that also occur in a document with a lower id.

    Lines are compared after trimming spaces, tabs and carriage returns, and a block must have at
    least `least_chars` characters after trimming. Blank lines are ignored when matching and removed
    only inside a block. A line is rare if it occurs in at most `rare_holders` documents. Any other
    line counts as a block on its own and needs only `least_line_chars` characters.

    All rows are preserved, even if their text becomes empty. Adds a `removed_lines` count and
    `removed_blocks`, which lists each block's zero-based `first_line` and `last_line` and its
    `source_id`. Rows with a null id or text are excluded from matching. Rows with the same id are
    not compared with each other, so duplicate rows get the same result.
    """
    blocks_df = _find_duplicate_blocks(
        docs, least_chars, rare_holders, least_line_chars
    )
    joined_df = wrap_rows(docs, doc=row_key(), text=col("text")).join(
        blocks_df, "doc", "left"
    )
    spans = transform(
        "blocks", lambda block: sequence(block.first_line, block.last_line)
    )
    marked_df = joined_df.withColumns(
        {
            "removed": array_distinct(flatten(spans)),
            "lines": when(isnotnull("blocks"), split("text", "\n")),
        }
    )
    retained_indices = array_except(sequence(lit(0), F.size("lines") - 1), "removed")
    deduped_text = array_join(
        transform(retained_indices, lambda i: col("lines")[i]), "\n"
    )
    return unwrap_rows(
        marked_df,
        text=when(isnull("blocks"), col("text")).otherwise(deduped_text),
        removed_lines=coalesce(array_size("removed"), lit(0)),
        removed_blocks=coalesce("blocks", array()),
    )


@materialized
def _find_duplicate_blocks(
    docs: DataFrame, least_chars: int, rare_holders: int, least_line_chars: int
) -> DataFrame:
    """Return the duplicate `blocks` per `doc`, omitting documents that have none."""
    shared_df = _find_shared_lines(docs).withColumn(
        "is_rare", col("holders") <= rare_holders
    )
    line = struct("place", "hash", "size", "number", "is_rare")
    doc_lines_df = shared_df.groupBy("doc").agg(
        sort_array(collect_list(line)).alias("lines")
    )
    doc_lines_df = materialize(doc_lines_df)
    aligned_df = _align_document_pairs(
        _find_pairs_by_rare_lines(shared_df), doc_lines_df, least_chars
    )
    blocks_df = aligned_df.unionByName(
        _find_frequent_blocks(doc_lines_df, least_chars, least_line_chars)
    )

    block = struct(*_BLOCK_FIELDS, "source_id")
    distinct_df = blocks_df.groupBy("doc", *_BLOCK_FIELDS).agg(
        F.min("source.id").alias("source_id")
    )
    return distinct_df.groupBy("doc").agg(
        sort_array(collect_list(block)).alias("blocks")
    )


def _find_shared_lines(docs: DataFrame) -> DataFrame:
    """Return lines that occur in multiple documents, with their document frequency as `holders`.

    `number` is the line's index including blank lines; `place` is its index excluding them.
    """

    def build_line_struct(line: Column, line_number: Column) -> Column:
        trimmed = btrim(line, lit(" \t\r"))
        return struct(
            xxhash64(trimmed).alias("hash"),
            length(trimmed).alias("size"),
            line_number.alias("number"),
        )

    non_blank = F.filter(
        transform(split("text", "\n"), build_line_struct), lambda line: line["size"] > 0
    )
    hashed_df = docs.where(isnotnull("doc_id")).select(
        row_key().alias("doc"), non_blank.alias("lines")
    )
    hashed_df = materialize(hashed_df.distinct())
    by_hash = hashed_df.select(
        explode(array_distinct("lines.hash")).alias("hash")
    ).groupBy("hash")
    doc_freq_df = materialize(
        by_hash.agg(count("*").alias("holders")).where("holders > 1")
    )
    lines_df = hashed_df.select("doc", posexplode("lines").alias("place", "line"))
    return materialize(
        salted_join(
            lines_df.select("doc", "place", "line.*"), doc_freq_df, "hash", "doc"
        )
    )


def _find_pairs_by_rare_lines(shared_df: DataFrame) -> DataFrame:
    doc_keys = sort_array(collect_set("doc")).alias("docs")
    groups_df = (
        shared_df.where("is_rare")
        .groupBy("hash")
        .agg(doc_keys)
        .select("docs")
        .distinct()
    )
    exploded_df = groups_df.select("docs", posexplode("docs").alias("earlier", "a"))
    return exploded_df.select(
        "a", explode(F.slice("docs", 1, col("earlier"))).alias("b")
    )


def _align_document_pairs(
    pairs_df: DataFrame, doc_lines_df: DataFrame, least_chars: int
) -> DataFrame:
    """Return the blocks that each pair's later `doc` shares with its earlier `source`."""

    @arrow_udf(from_arrow_type(_BLOCKS_TYPE))
    def align_lines(earlier: pa.Array, later: pa.Array) -> pa.Array:
        common_blocks = [
            [
                (line_numbers[start], line_numbers[end])
                for start, end in find_common_blocks(source, target, least_chars)
            ]
            for (source, _), (target, line_numbers) in zip(
                _unpack_lines(earlier), _unpack_lines(later)
            )
        ]
        return pa.array(common_blocks, _BLOCKS_TYPE)

    joined_df = join_pair_records(pairs_df.where("a.id > b.id"), doc_lines_df, "doc")
    blocks = inline(align_lines("right.lines", "left.lines"))
    return joined_df.select(col("a").alias("doc"), col("b").alias("source"), blocks)


def _find_frequent_blocks(
    doc_lines_df: DataFrame, least_chars: int, least_line_chars: int
) -> DataFrame:
    """Find frequent lines, and minimal blocks of them, that a `doc` shares with an earlier `source`."""

    def find_spans(lines: Lines) -> set[tuple[int, int]]:
        single_lines = {
            (i, i) for i, size in enumerate(lines.sizes) if size >= least_line_chars
        }
        return single_lines | find_minimal_blocks(lines, least_chars)

    @arrow_udf(from_arrow_type(_HASHED_BLOCKS_TYPE))
    def extract_blocks(doc_lines: pa.Array) -> pa.Array:
        blocks = [
            [
                (line_numbers[start], line_numbers[end], lines.hashes[start : end + 1])
                for start, end in find_spans(lines)
            ]
            for lines, line_numbers in _unpack_lines(doc_lines)
        ]
        return pa.array(blocks, _HASHED_BLOCKS_TYPE)

    frequent_lines = F.filter("lines", lambda line: ~line.is_rare)
    blocks_df = doc_lines_df.select("doc", inline(extract_blocks(frequent_lines)))
    hashed_df = materialize(
        blocks_df.select("doc", *_BLOCK_FIELDS, xxhash64("hashes").alias("block"))
    )
    sources_df = materialize(
        hashed_df.groupBy("block").agg(F.min("doc").alias("source"))
    )
    return (
        salted_join(hashed_df, sources_df, "block", "doc")
        .where("doc.id > source.id")
        .drop("block")
    )


def _unpack_lines(doc_lines: pa.ListArray) -> Iterator[tuple[Lines, list[int]]]:
    """Yield each document's `Lines` and their original line numbers."""
    fields = [
        doc_lines.values.field(n).to_numpy()
        for n in ("hash", "place", "size", "number")
    ]
    for start, end in pairwise(doc_lines.offsets.to_pylist()):
        *line_fields, line_numbers = (field[start:end].tolist() for field in fields)
        yield Lines(*line_fields), line_numbers
