"""Test that winnowing finds the same matches as a brute-force comparison of all windows."""

import random
from collections import defaultdict

import pytest

from crashsift.llm import decontamination
from crashsift.llm.decontamination import (
    WinnowingConfig,
    drop_contaminated,
    find_contamination,
)
from crashsift.session import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    sort_rows,
    with_conflicting_columns,
    tokenize_words,
)

QUESTION = "Which of the nine made-up rivers flows north past the old mill of Ashgrove?"


def benchmark(spark, items):
    return with_conflicting_columns(
        create_small_dataframe(spark, items, "item_id long, text string")
    )


def find_contamination_reference(rows, items, window: int = 10) -> list[tuple]:
    items_by_window, expected = defaultdict(set), []
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            items_by_window[tuple(words[start : start + window])].add(item_id)
    for doc_id, text in rows:
        words, positions, item_ids = tokenize_words(text), set(), set()
        for size in set(map(len, items_by_window)):
            for start in range(len(words) - size + 1):
                if matched_ids := items_by_window.get(
                    tuple(words[start : start + size])
                ):
                    positions.update(range(start, start + size))
                    item_ids |= matched_ids
        span_starts, span_ends = (
            sorted(n for n in positions if n + step not in positions)
            for step in (-1, 1)
        )
        sorted_ids = sorted(map(str, item_ids - {None}))
        expected.append(
            (
                doc_id,
                len(words),
                len(positions),
                list(zip(span_starts, span_ends)),
                sorted_ids,
            )
        )
    return sort_rows(expected)


def collect_contamination(
    spark, rows, items, winnowing=WinnowingConfig()
) -> list[tuple]:
    report = find_contamination(
        corpus(spark, rows), benchmark(spark, items), winnowing
    ).collect()
    return sort_rows(
        (*row[:3], list(map(tuple, row.spans)), row.item_ids) for row in report
    )


@pytest.mark.parametrize(
    ("alphabet", "lengths", "winnowing"),
    [
        ("ab", range(7, 16), WinnowingConfig()),
        ("abcdefgh", range(0, 5), WinnowingConfig()),
        ("ab", range(6, 14), WinnowingConfig(window=8, gram=1)),
        ("abc", range(4, 9), WinnowingConfig(window=5, gram=5)),
    ],
)
def test_matches_reference_on_repetitive_texts_with_hash_ties(
    spark, alphabet, lengths, winnowing
):
    rng = random.Random(0)
    items = [
        (n, " ".join(rng.choices(alphabet, k=size)))
        for n, size in enumerate([*lengths] * 2)
    ]
    rows = [
        (n, ", ".join(rng.choices(alphabet, k=rng.randrange(60))).upper())
        for n in range(300)
    ]
    expected = find_contamination_reference(rows, items, winnowing.window)
    assert 30 < sum(row[2] > 0 for row in expected) < 300
    assert collect_contamination(spark, rows, items, winnowing) == expected


def test_saturated_filter_does_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_FILTER_CELLS", (1, 1))
    rng = random.Random(1)
    items, rows = (
        [(n, " ".join(rng.choices("abc", k=90))) for n in range(40)] for _ in range(2)
    )
    assert collect_contamination(spark, rows, items) == find_contamination_reference(
        rows, items
    )


def test_handles_long_texts_and_edge_case_rows_and_items(spark):
    nine_words, ten_words = (
        " ".join(tokenize_words(QUESTION)[2:end]) for end in (11, 12)
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, ten_words),
        (None, nine_words),
        (1, ten_words),
        (1, ten_words),
    ]
    rows.append((30, "filler " * 200_000 + QUESTION))
    items = [
        (10, QUESTION),
        (9, QUESTION),
        (9, QUESTION),
        (None, "One!"),
        (3, None),
        (4, "?"),
    ]
    assert collect_contamination(spark, rows, items) == find_contamination_reference(
        rows, items
    )
    docs = corpus(spark, rows)
    clean_docs = drop_contaminated(docs, benchmark(spark, items))
    assert clean_docs.columns == docs.columns
    expected = [row for row in rows[:-1] if row[1] not in (ten_words, "one")]
    assert sort_rows(clean_docs.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


def test_handles_empty_tables(spark):
    assert collect_contamination(spark, [(1, "some words")], []) == [(1, 2, 0, [], [])]
    assert collect_contamination(spark, [], [(1, QUESTION)]) == []
