"""Scan documents for licence names and passages that match a licence template.

All names and templates are indexed in one word-level suffix automaton. Streaming a text through it
gives the longest template match ending at each word. Sufficiently long matches are chained in
template order into spans, allowing gaps such as a filled-in copyright holder or a changed version.

The scan makes a single pass over the texts and needs no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crashsift.llm.arrays import split_batches
from crashsift.llm.license_texts import LICENSE_NAMES, LICENSE_TEMPLATES
from crashsift.llm.suffix_automaton import SuffixAutomaton
from crashsift.llm.tables import doc_id, text_bytes
from crashsift.llm.words import TokenizedTexts, tokenize

_FINDINGS_SCHEMA = (
    "doc_id long, n_words long, mentions array<struct<label: string, first_word: long>>, "
    "spans array<struct<label: string, first_word: long, last_word: long, coverage: double>>"
)


class Match(NamedTuple):
    """An exact match of ``length`` words at ``start`` in a text and ``origin`` in a template."""

    start: int
    origin: int
    length: int


class Span(NamedTuple):
    """A matched passage; ``coverage`` is the fraction of template words matched in order."""

    label: str
    first_word: int
    last_word: int
    coverage: float


class LicenseScanner:
    """Match ``names`` exactly and ``templates`` approximately; both hold (label, text) pairs.

    Matches of at least ``min_match`` words are chained across gaps of at most ``max_gap`` words in
    the text and the template. A chain is reported if it covers at least ``min_coverage`` of its
    template. It must also match the whole template or at least ``min_words`` words, because a
    partial match of a one-line notice is not meaningful.
    """

    def __init__(
        self,
        names: Sequence[tuple[str, str]] = LICENSE_NAMES,
        templates: Sequence[tuple[str, str]] = LICENSE_TEMPLATES,
        *,
        min_match: int = 4,
        max_gap: int = 20,
        min_coverage: float = 0.6,
        min_words: int = 12,
    ):
        self.min_match, self.max_gap = min_match, max_gap
        self.min_coverage = min_coverage
        self.min_words = min_words
        self.name_count = len(names)
        self.labels = [label for label, _ in (*names, *templates)]
        words = tokenize(
            pa.array([text for _, text in (*names, *templates)], pa.string())
        )
        self.vocabulary = words.vocabulary
        self.sizes = words.counts.tolist()
        if 0 in self.sizes:
            raise ValueError("a licence name or template has no words")
        sequences = np.split(words.codes, words.bounds[1:-1])
        self.automaton = SuffixAutomaton([sequence.tolist() for sequence in sequences])
        self.names_ending = list(
            map(self._names_ending, range(len(self.automaton.ends)))
        )

    def scan(
        self, words: TokenizedTexts
    ) -> tuple[list[list[tuple[str, int]]], list[list[Span]]]:
        """Return each text's name mentions, as (label, word offset) pairs, and template spans."""
        mentions = [[] for _ in words.counts]
        matches = [defaultdict(list) for _ in words.counts]
        for row, offset, tokens in self._known_runs(words):
            statistics = [*self.automaton.matching_statistics(tokens), (0, 0)]
            for position, (state, length) in enumerate(statistics[:-1], start=1):
                for pattern_id in self.names_ending[state]:
                    if length >= self.sizes[pattern_id]:
                        start = offset + position - self.sizes[pattern_id]
                        mentions[row].append((self.labels[pattern_id], start))
                if length >= self.min_match:
                    self._record(matches[row], state, length, offset + position)
        return mentions, [
            self._spans(row_matches) if row_matches else [] for row_matches in matches
        ]

    def _names_ending(self, state: int) -> list[int]:
        """Return the ids of licence names that are suffixes of the state's longest sequence."""
        name_ids = []
        while state > 0:
            for pattern_id, end in self.automaton.ends[state]:
                is_full_match = (
                    end + 1 == self.sizes[pattern_id] == self.automaton.longest[state]
                )
                if is_full_match and pattern_id < self.name_count:
                    name_ids.append(pattern_id)
            state = self.automaton.link[state]
        return name_ids

    def _known_runs(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, int, list[int]]]:
        """Yield (row, word offset, tokens) for each in-vocabulary run long enough to match.

        Out-of-vocabulary words reset the automaton, so the rest of the text can be skipped.
        """
        token_ids = (
            pc.index_in(words.vocabulary, self.vocabulary).fill_null(-1).to_numpy()
        )
        tokens = token_ids[words.codes]
        continues_run = np.zeros(len(tokens) + 1, bool)
        continues_run[1:-1] = (tokens[1:] >= 0) & (tokens[:-1] >= 0)
        continues_run[words.bounds] = False
        starts = np.flatnonzero((tokens >= 0) & ~continues_run[:-1])
        ends = np.flatnonzero((tokens >= 0) & ~continues_run[1:]) + 1
        is_long_enough = ends - starts >= min(
            [self.min_match, *self.sizes[: self.name_count]]
        )
        starts = starts[is_long_enough]
        ends = ends[is_long_enough]
        rows = np.searchsorted(words.bounds, starts, side="right") - 1
        runs = np.column_stack([rows, starts - words.bounds[rows], starts, ends])
        for row, offset, start, end in runs.tolist():
            yield row, offset, tokens[start:end].tolist()

    def _record(
        self, matches_by_diagonal: dict, state: int, length: int, end: int
    ) -> None:
        """Record matches of at least ``min_match`` words that end at ``end`` (exclusive).

        Matches are keyed by template and alignment diagonal. Following suffix links finds shorter
        matches that a longer match in another template would otherwise hide.
        """
        while length >= self.min_match:
            for pattern_id, last_index in self.automaton.ends[state]:
                diagonal = matches_by_diagonal[pattern_id, end - last_index]
                match = Match(end - length, last_index + 1 - length, length)
                if (
                    not diagonal
                    or diagonal[-1].start + diagonal[-1].length < match.start
                ):
                    diagonal.append(match)
                elif diagonal[-1].start == match.start:
                    diagonal[-1] = match
            state = self.automaton.link[state]
            length = self.automaton.longest[state]

    def _spans(self, matches_by_diagonal: dict) -> list[Span]:
        """Return non-overlapping spans for the chains that meet the coverage thresholds.

        Overlaps are resolved greedily, ranking spans by matched word count times coverage.
        """
        by_template = defaultdict(list)
        for (pattern_id, _), matches in matches_by_diagonal.items():
            if pattern_id >= self.name_count:
                by_template[pattern_id] += matches
        candidates = []
        for pattern_id, matches in by_template.items():
            size = self.sizes[pattern_id]
            min_covered = max(self.min_coverage * size, min(self.min_words, size))
            for first, (covered, last) in chain_matches(
                sorted(matches), self.max_gap
            ).items():
                if covered >= min_covered:
                    span = Span(self.labels[pattern_id], first, last, covered / size)
                    candidates.append((-covered * span.coverage, span))
        spans, used_positions = [], set()
        for _, span in sorted(candidates):
            positions = range(span.first_word, span.last_word + 1)
            if used_positions.isdisjoint(positions):
                spans.append(span)
                used_positions.update(positions)
        return sorted(spans, key=lambda span: span.first_word)


def chain_matches(matches: Sequence[Match], max_gap: int) -> dict[int, tuple[int, int]]:
    """Chain sorted matches that advance in both text and template.

    Returns a mapping from first word offset to (matched word count, last word offset) for the best
    chain starting there.
    """
    chains, active_chains = {}, []
    for start, template_start, length in matches:
        active_chains = [
            chain for chain in active_chains if start - chain[0] <= max_gap
        ]
        covered, first = length, start
        for text_end, template_end, prev_covered, prev_first in active_chains:
            gain = length - max(text_end - start, template_end - template_start, 0)
            if gain > 0 and template_start - template_end <= max_gap:
                covered, first = max(
                    (covered, first), (prev_covered + gain, prev_first)
                )
        active_chains.append((start + length, template_start + length, covered, first))
        if covered > chains.get(first, (0, 0))[0]:
            chains[first] = covered, start + length - 1
    return chains


def scan_licenses(docs: DataFrame, scanner: LicenseScanner | None = None) -> DataFrame:
    """Find licence names and template matches in each document's full ``text``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, so
    comment markers and line breaks are ignored. Word offsets are zero-based. Returns ``doc_id``,
    ``n_words``, ``mentions`` (every occurrence of a licence name) and ``spans``. Ties between
    templates go to the first label in sort order.

    Null and empty texts have no words and no findings. Rows are scanned independently, so ids may
    be null or duplicated. Empty input returns no rows, and other columns are ignored.
    """
    scanner = scanner or LicenseScanner()
    schema = to_arrow_schema(StructType.fromDDL(_FINDINGS_SCHEMA))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = tokenize(batch["text"])
            yield pa.record_batch(
                [batch["doc_id"], words.counts, *scanner.scan(words)], schema
            )

    return docs.select(doc_id(), text_bytes()).mapInArrow(scan, _FINDINGS_SCHEMA)
