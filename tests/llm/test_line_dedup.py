import random
from collections import Counter

import pyarrow.parquet as pq

from logfold.llm import queries
from logfold.llm.line_dedup import remove_common_blocks
from logfold.llm.patience import Lines, find_common_blocks, find_patience_anchors
from tests.llm.support import (
    documents,
    preserves_input_columns,
    generate_text,
    add_conflicting_columns,
)
from tests.support import collect_multiset, collect_tuples

PASSAGE = "A passage that is easily long enough to be a block of its own."


def brute_force(rows, min_chars=50):
    """Remove frequent lines and blocks of at least `min_chars` characters seen in an earlier document."""
    line_sets = [{line.strip(" \t\r") for line in text.split("\n")} for _, text in rows]
    doc_frequency = Counter(line for line_set in line_sets for line in line_set)
    seen, cleaned = set(), []
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        non_blank = [
            (n, stripped)
            for n, line in enumerate(lines)
            if (stripped := line.strip(" \t\r"))
        ]
        runs = [
            non_blank[start:end]
            for end in range(len(non_blank) + 1)
            for start in range(end)
        ]
        blocks = [
            (tuple(stripped for _, stripped in run), run[0][0], run[-1][0])
            for run in runs
        ]
        removed = {
            n
            for block, first, last in blocks
            if block in seen
            for n in range(first, last + 1)
        }
        seen |= {block for block, _, _ in blocks if sum(map(len, block)) >= min_chars}
        seen |= {
            (stripped,)
            for _, stripped in non_blank
            if doc_frequency[stripped] >= 5 and len(stripped) >= 4
        }
        cleaned_text = "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
        cleaned.append((doc_id, cleaned_text, len(removed)))
    return Counter(cleaned)


def lines(items):
    return Lines(list(items), range(len(items)), [1] * len(items))


def test_anchors_are_unique_lines_in_matching_order():
    assert find_patience_anchors("abcde", "eabxd") == [(0, 1), (1, 2), (3, 4)]
    assert find_patience_anchors("-a-b-", "-a-b") == [(0, 0), (1, 1), (2, 2), (3, 3)]
    assert find_patience_anchors("--", "--") == find_patience_anchors("", "a") == []


def test_finds_moved_and_repeated_blocks_but_ignores_short_blocks():
    assert sorted(
        find_common_blocks(lines("abc12def"), lines("def.abc.12.abc"), 3)
    ) == [
        (0, 2),
        (4, 6),
        (11, 13),
    ]


def test_finds_all_common_blocks_with_repeated_lines():
    assert list(find_common_blocks(lines("AxByAB"), lines("AB"), 2)) == [(0, 1)]
    rng = random.Random(5)
    sizes = {"a": 1, "b": 1, "c": 2, "d": 3}
    for _ in range(3000):
        old, new = (
            "".join(rng.choices("abcd", k=rng.randint(1, 14))) for _ in range(2)
        )
        min_chars = rng.randint(1, 7)
        expected = {
            n
            for end in range(len(new) + 1)
            for start in range(end)
            if new[start:end] in old
            and sum(map(sizes.get, new[start:end])) >= min_chars
            for n in range(start, end)
        }
        inputs = (
            lines(text)._replace(sizes=[sizes[item] for item in text])
            for text in (old, new)
        )
        blocks = list(find_common_blocks(*inputs, min_chars))
        assert {n for first, last in blocks for n in range(first, last + 1)} == expected
        assert all(new[first : last + 1] in old for first, last in blocks)


def test_alignment_scales_to_long_reversed_or_repetitive_text():
    items = range(60_000)
    assert len(list(find_common_blocks(lines(items), lines(items[::-1]), 1))) == len(
        items
    )
    assert list(find_common_blocks(lines("a" * 60_000), lines("a" * 60_000), 9)) == [
        (0, 59_999)
    ]


def test_matches_brute_force_with_skewed_line_frequencies(spark, either_plan):
    rng = random.Random(3)
    passages = [
        [
            generate_text(rng, rng.choice((1, 2, 3, 12)))
            for _ in range(rng.randint(1, 6))
        ]
        for _ in range(150)
    ]
    rows = []
    for doc_id in rng.sample(range(1000), 200):
        passage_indices = dict.fromkeys(
            int(rng.random() ** 4 * len(passages)) for _ in range(4)
        )
        parts = [
            passages[n][rng.randint(0, 1) : rng.randint(3, 6)] for n in passage_indices
        ]
        parts.insert(rng.randrange(4), [generate_text(rng, 5)])
        rows.append((doc_id, "\n".join(line for part in parts for line in part)))
    # Add groups of two to six documents, each built by repeating a few short lines.
    for group in range(100, 140):
        line_pool = [
            f"verse {n} of song {group}".ljust(rng.choice((20, 30)), ".")
            for n in range(3)
        ]
        for doc_id in range(10 * group, 10 * group + rng.randint(2, 6)):
            rows.append(
                (doc_id, "\n".join(rng.choices(line_pool, k=rng.randint(2, 12))))
            )
    result = remove_common_blocks(documents(spark, rows)).drop("removed_blocks")
    assert collect_multiset(result) == brute_force(rows)


def test_removes_standalone_short_line_unless_rare_or_trivial(spark, either_plan):
    # Synthetic cases: (line, document frequency, whether it is removed from later documents).
    cases = [
        ("Subscribe to our newsletter for more news", 30, True),
        ("Menu", 5, True),
        ("Thank you for reading.", 4, False),
        ("---", 30, False),
    ]
    rows, expected = [], Counter()
    for line, doc_frequency, should_remove in cases:
        first_id = len(rows)
        for n in range(first_id, first_id + doc_frequency):
            text = f"before {n}\n{line}\nafter {n}"
            rows.append((n, text))
            cleaned_row = (n, f"before {n}\nafter {n}", 1, first_id)
            expected[
                cleaned_row if should_remove and n > first_id else (n, text, 0, None)
            ] += 1
    result = remove_common_blocks(documents(spark, rows))
    source_id_expr = "get(removed_blocks, 0).source_id"
    assert (
        collect_multiset(
            result.selectExpr("doc_id", "text", "removed_lines", source_id_expr)
        )
        == expected
    )


def test_edge_case_rows(spark):
    long_text = "\n".join(f"line {n}" for n in range(50_000))
    cases = [
        ((1, f"intro\n{PASSAGE}\nshort"), None),
        ((1, f"intro\n{PASSAGE}\nshort"), None),
        ((1, PASSAGE), None),
        ((2, f"own\n\n  {PASSAGE}\r\n\nshort\n\nend"), "own\n\n\nend"),
        *[((3, PASSAGE), "")] * 2,
        ((4, "intro\nother\nshort"), None),
        ((None, PASSAGE), None),
        *(((n, text), None) for n, text in enumerate((None, "", "\n" * 99) * 2, 5)),
        ((20, long_text), None),
        ((21, f"{long_text}\nnew end"), "new end"),
    ]
    docs = add_conflicting_columns(
        documents(spark, [row for row, _ in cases]), "lines", "blocks"
    )
    result = remove_common_blocks(docs)

    assert collect_multiset(result.select("doc_id", "text")) == Counter(
        (doc_id, text if cleaned_text is None else cleaned_text)
        for (doc_id, text), cleaned_text in cases
    )
    assert preserves_input_columns(result)
    [second_doc] = result.filter("doc_id = 2").collect()
    assert second_doc.removed_lines == 3 and (2, 4, 1) in second_doc.removed_blocks


def test_empty_input(spark):
    assert collect_tuples(remove_common_blocks(documents(spark, []))) == []


def test_query_matches_brute_force(spark, datasets):
    docs = pq.read_table(
        datasets / "sf0.01/documents.parquet", columns=["doc_id", "text"]
    )
    result = queries.texts_without_common_blocks(spark, str(datasets / "sf0.01"))
    assert collect_multiset(result.drop("removed_blocks")) == brute_force(
        collect_tuples(docs)
    )
