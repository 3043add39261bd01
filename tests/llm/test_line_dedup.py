"""Tests for line deduplication against a brute-force comparison with all preceding lines."""

import random
from itertools import product

import pytest

from tests.comparison import assert_same_rows
from tests.llm.builders import documents, make_numbered_docs
from tillbook.llm import line_dedup
from tillbook.llm.line_dedup import (
    dedup_lines,
    drop_duplicate_lines,
    is_within_edit_distance,
)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[-1] + 1))
    return row[-1]


def brute_force_line_dedup(texts, max_edits):
    seen = set()
    for doc_id, text in enumerate(texts):
        lines, retained_lines = text.split("\n"), []
        for line in lines:
            candidates = (
                prev for prev in seen if abs(len(prev) - len(line)) <= max_edits
            )
            if not line.strip() or all(
                edit_distance(line, prev) > max_edits for prev in candidates
            ):
                retained_lines.append(line)
            if line.strip():
                seen.add(line)
        yield doc_id, "\n".join(retained_lines), len(lines) - len(retained_lines)


@pytest.mark.parametrize("max_edits", [0, 1, 2])
def test_line_dedup_matches_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    alphabet = "abcdefg é😀中"
    base_lines = [rng.choices(alphabet, k=rng.randint(0, 14)) for _ in range(40)]

    def make_mutated_line():
        chars = list(rng.choice(base_lines))
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(chars))
            chars[pos : pos + rng.randint(0, 1)] = rng.choices(
                alphabet, k=rng.randint(0, 1)
            )
        return "".join(chars)

    texts = [
        "\n".join(make_mutated_line() for _ in range(rng.randint(1, 8)))
        for _ in range(70)
    ]
    result_df = dedup_lines(make_numbered_docs(spark, texts), max_edits)[
        "doc_id", "text", "removed_lines"
    ]
    assert_same_rows(result_df, brute_force_line_dedup(texts, max_edits))


def test_is_within_edit_distance_matches_full_levenshtein():
    texts = [
        "".join(chars) for length in range(5) for chars in product("ab", repeat=length)
    ]
    for left, right, edits in product(texts, texts, range(3)):
        assert is_within_edit_distance(left, right, edits) == (
            edit_distance(left, right) <= edits
        )


def test_handles_edge_case_rows_long_lines_and_skewed_keys(spark):
    long_line = "".join(random.Random(0).choices("abcdefgh", k=200_000))
    hot_key_lines = [f"price {chr(0x4E00 + i)} only" for i in range(3000)]
    cases = [
        (None, "header\nbody", "header\nbody"),
        (1, None, None),
        (2, "", ""),
        (3, " \n \n", " \n \n"),
        (4, "header\n\nsomething new", "\nsomething new"),
        (4, "header\n\nsomething new", "\nsomething new"),
        (4, "another text\nbady", "another text"),
        (5, f"{long_line}\n{long_line[:-1]}!\n{long_line[1:]}", long_line),
        (6, "\n".join(hot_key_lines), hot_key_lines[0]),
    ]
    docs = documents(spark, [row[:2] for row in cases] + [(7, "headers\n\nbody")])
    result_df = drop_duplicate_lines(docs)
    assert result_df.columns == docs.columns
    assert_same_rows(
        result_df.select("doc_id", "text"), [(row[0], row[2]) for row in cases]
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []


def test_unrelated_lines_are_pruned_with_at_most_four_blocking_keys_each(
    spark, monkeypatch
):
    rng = random.Random(0)
    key_counts = []
    original_store = line_dedup.store

    def store_and_count_keys(df):
        stored_df = original_store(df)
        for name, dtype in stored_df.dtypes:
            if dtype == "array<bigint>":
                key_counts.extend(
                    len(keys) for (keys,) in stored_df.select(name).collect()
                )
        return stored_df

    monkeypatch.setattr(line_dedup, "store", store_and_count_keys)
    texts = ["".join(rng.choices("abcdefgh", k=length)) for length in range(40, 80)]
    result_df = dedup_lines(make_numbered_docs(spark, texts))["doc_id", "text"]
    assert_same_rows(result_df, list(enumerate(texts)))
    assert max(key_counts) <= 4


@pytest.mark.parametrize("max_edits", [1, 2, 3])
def test_lines_within_edit_distance_share_a_blocking_key(max_edits):
    def get_blocking_keys(line):
        return {
            (i, line[span])
            for i, span in line_dedup._blocking_slices(max_edits, len(line))
        }

    for length in range(1, 14):
        line = "abcdefghijklm"[:length]
        variants = {line}
        for _ in range(max_edits):
            variants = {
                text[:pos] + inserted + text[pos + n_deleted :]
                for text in variants
                for pos, inserted, n_deleted in product(
                    range(len(text) + 1), ("", "😀"), (0, 1)
                )
            }
        assert all(
            get_blocking_keys(line) & get_blocking_keys(text) for text in variants
        )
