"""Tests for the suffix automaton and license scanner, checked against brute-force search."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crashsift.llm import jobs
from crashsift.llm.license_texts import LICENSE_NAMES, LICENSE_TEMPLATES
from crashsift.llm.licenses import LicenseScanner, scan_licenses
from crashsift.llm.suffix_automaton import SuffixAutomaton
from crashsift.llm.words import tokenize
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, sort_rows, tokenize_words

TOKENS = st.lists(st.integers(0, 2), max_size=10)
MIT = tokenize_words(LICENSE_TEMPLATES[0][1])


def scan_spans(text: str, scanner: LicenseScanner = LicenseScanner()) -> list[tuple]:
    return scanner.scan(tokenize(pa.array([text])))[1][0]


def find_names_reference(
    text: str | None, names=LICENSE_NAMES
) -> list[tuple[str, int]]:
    words = tokenize_words(text)
    phrases = [(label, tokenize_words(name)) for label, name in names]
    return [
        (label, start)
        for start in range(len(words))
        for label, phrase in phrases
        if words[start : start + len(phrase)] == phrase
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(TOKENS, max_size=4), st.lists(st.integers(0, 3), max_size=15))
def test_matching_statistics_return_longest_match_and_all_occurrences(sequences, text):
    def find_occurrences(pattern: list[int]) -> list[tuple[int, int]]:
        return [
            (sequence_id, end - 1)
            for sequence_id, sequence in enumerate(sequences)
            for end in range(len(pattern), len(sequence) + 1)
            if pattern and sequence[end - len(pattern) : end] == pattern
        ]

    automaton = SuffixAutomaton(sequences)
    for end, (state, length) in enumerate(automaton.matching_statistics(text), start=1):
        assert length == max(
            (n for n in range(end + 1) if find_occurrences(text[end - n : end])),
            default=0,
        )
        assert automaton.ends[state] == find_occurrences(text[end - length : end])


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from("abc"), max_size=12).map(" ".join), max_size=4)
)
def test_finds_nested_and_overlapping_names(texts):
    names = [("one", "a"), ("two", "a a"), ("three", "b a a"), ("again", "a a")]
    scanner = LicenseScanner(names, [("long", "b b a a b a")])
    mentions, _ = scanner.scan(tokenize(pa.array(texts, pa.string())))
    assert list(map(sorted, mentions)) == [
        sorted(find_names_reference(text, names)) for text in texts
    ]


@pytest.mark.parametrize(
    ("label", "text"), LICENSE_TEMPLATES, ids=[label for label, _ in LICENSE_TEMPLATES]
)
def test_distinguishes_similar_templates_in_code_comments(label, text):
    source_code = "int x;\n" + text.upper().replace("\n", "\n * ") + " int y;"
    assert scan_spans(source_code) == [(label, 2, 1 + len(tokenize_words(text)), 1.0)]


def test_matches_are_chained_across_small_edits_only():
    edited = [*MIT[:20], "acme", "widgets", "incorporated", *MIT[22:50], *MIT[53:]]
    assert scan_spans(" ".join(edited)) == [
        ("mit", 0, len(edited) - 1, (len(MIT) - 5) / len(MIT))
    ]
    half = len(MIT) // 2
    assert scan_spans(" ".join([*MIT[:half], *["filler"] * 21, *MIT[half:]])) == []
    assert scan_spans(" ".join([*MIT[half:], *MIT[:half]])) == []


def test_repeated_template_yields_one_span_per_copy():
    spans = scan_spans(" ".join(MIT * 3))
    assert [span[1:] for span in spans] == [
        (i * len(MIT), (i + 1) * len(MIT) - 1, 1.0) for i in range(3)
    ]


def test_partial_short_notice_yields_no_span():
    assert (
        scan_spans("This is licensed under the GNU Free Documentation License.") == []
    )


def test_handles_edge_case_rows_and_long_texts(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "MIT"),
        (None, "license"),
        (20, "mit license"),
    ]
    rows += [(1, "the " * 400_000 + "Apache_LICENSE")] * 2
    actual = scan_licenses(corpus(spark, rows).coalesce(1)).collect()
    assert sort_rows(
        (*row[:2], list(map(tuple, row.mentions)), row.spans) for row in actual
    ) == (
        sort_rows(
            (doc_id, len(tokenize_words(text)), find_names_reference(text), [])
            for doc_id, text in rows
        )
    )
    assert scan_licenses(corpus(spark, [])).collect() == []


def test_job_aggregates_mentions_and_includes_template_labels(spark, tmp_path):
    rng = random.Random(0)
    words = ["MIT", "license", "Apache", "general", "public", "x"]
    texts = [None, "Licensed under CC BY-NC 4.0. See the MIT license."]
    texts += [", ".join(rng.choices(words, k=rng.randrange(60))) for _ in range(200)]
    corpus(spark, enumerate(texts)).write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(jobs.license_findings(spark, tmp_path).collect())
    for row, text in zip(rows, texts, strict=True):
        starts = [start for _, start in find_names_reference(text)]
        labels = ",".join(sorted({label for label, _ in find_names_reference(text)}))
        start_range = min(starts, default=None), max(starts, default=None)
        assert row[1:6] == (
            len(tokenize_words(text)),
            len(starts),
            *start_range,
            labels,
        )
    assert [(row.labels, row.score) for row in rows[:2]] == [
        ("", 0.0),
        ("cc-by-nc,mit", 1.0),
    ]
    assert {row.score for row in rows[2:] if row.n_base} == {0.5}
