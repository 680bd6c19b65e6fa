"""Tests for the text classifier and host/path rate shrinkage. Low-quality texts are synthetic."""

import random
from dataclasses import dataclass
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashsift.llm import jobs
from crashsift.llm.quality import drop_low_quality, score_quality, extract_host_and_path
from crashsift.llm.text_classifier import fit_classifier
from crashsift.session import create_small_dataframe
from crashsift.sources.tables import read_table
from tests.llm.corpora import EDGE_CASE_TEXTS, corpus, sort_rows, generate_words

ORIGIN_COLUMNS = "source", "lang"


def make_stub_classifier():
    """Return a stub classifier that parses each text as its probability of being defect-free."""

    @dataclass
    class StubClassifier:
        defects = ("junk",)
        sound_share = 0.5

        def probabilities(self, texts):
            return {"junk": 1 - np.array([float(text) for text in texts.to_pylist()])}

    return StubClassifier()


def collect_quality_scores(spark, rows: list[tuple]) -> list:
    docs_df = corpus(
        spark, [(n, str(p), path, host) for n, (p, host, path) in enumerate(rows)]
    )
    return sorted(
        score_quality(
            docs_df, make_stub_classifier(), *map(F.col, ORIGIN_COLUMNS)
        ).collect()
    )


def train_test_classifier(spark, texts: list, labels: list[tuple], **options):
    labels_df = create_small_dataframe(
        spark, labels, "doc_id long, junk boolean, rude boolean"
    )
    defects = {"junk": F.col("junk"), "rude": F.col("rude")}
    return fit_classifier(
        corpus(spark, enumerate(texts)), labels_df, defects, **options
    )


@pytest.fixture(scope="module")
def labelled() -> tuple[list[str], list[tuple]]:
    rng, texts, labels = random.Random(0), [], []
    for doc_id in range(300):
        is_junk = doc_id % 5 == 0
        is_toxic = doc_id % 7 == 0
        words = (
            generate_words(rng, rng.randrange(10, 200))
            + [rng.choice(["nitwit", "dolt"])] * is_toxic
        )
        texts.append((" $$$ " if is_junk else " ").join(words))
        labels.append((doc_id, is_junk, is_toxic))
    return texts, labels


def test_origin_prior_decides_only_ambiguous_texts(spark):
    cases = [
        (0.5, "good", "a"),
        (0.5, "spam", "a"),
        (0.9999, "spam", "a"),
        (0.0001, "good", "a"),
    ]
    cases += [(0.5, "mixed", "articles"), (0.5, "mixed", "tags")]
    background_rows = [(0.95, "good", "a"), (0.05, "spam", "a")] * 100
    background_rows += [(0.95, "mixed", "articles"), (0.05, "mixed", "tags")] * 50
    rows = collect_quality_scores(spark, cases + background_rows)[: len(cases)]
    assert [row.keep for row in rows] == [True, False, True, False, True, False]
    for row in rows:
        odds = (
            row.text_score / (1 - row.text_score) * row.path_rate / (1 - row.path_rate)
        )
        assert row.score == pytest.approx(odds / (1 + odds))


def test_sparse_and_unknown_origins_shrink_to_parent_rate(spark):
    cases = [
        (0.1, "alone", "a"),
        (0.1, None, "a"),
        (0.1, "small", "a"),
        (0.1, "large", None),
    ]
    background_rows = (
        [(0.1, "small", "a")] + [(0.1, "large", "a")] * 60 + [(0.9, "good", "a")] * 200
    )
    singleton, unknown, small, large, *_ = collect_quality_scores(
        spark, cases + background_rows
    )
    global_rate = (sum(row[0] for row in cases + background_rows) + 1) / (
        len(cases + background_rows) + 2
    )
    assert (singleton.path_rate, unknown.path_rate) == pytest.approx(
        (global_rate, global_rate)
    )
    assert (
        0.1 < large.path_rate == large.host_rate < 0.15 < small.host_rate < global_rate
    )


@pytest.mark.parametrize("strength", [5, 20])
def test_prior_strength_is_estimated_from_hosts(spark, strength):
    rng = np.random.default_rng(0)
    is_clean = rng.random((400, 30)) < rng.beta(
        0.7 * strength, 0.3 * strength, (400, 1)
    )
    cases = [(float(p), str(host), None) for (host, _), p in np.ndenumerate(is_clean)]
    rows = collect_quality_scores(spark, cases)
    leave_one_out_counts = (is_clean.sum(axis=1, keepdims=True) - is_clean).ravel()
    slope, _ = np.polyfit(leave_one_out_counts, [row.host_rate for row in rows], 1)
    assert 1 / slope - 29 == pytest.approx(strength, rel=0.25)


def test_detects_both_defects_in_held_out_texts(spark, labelled):
    texts, labels = labelled
    classifier = train_test_classifier(
        spark, texts, labels[:200] + [(7, None, None), (999, True, True)]
    )
    assert [len(model.markers) for model in classifier.defects.values()] == [0, 2]
    docs_df = corpus(spark, list(enumerate(texts))[200:])
    filtered_df = drop_low_quality(docs_df, classifier, *map(F.col, ORIGIN_COLUMNS))
    assert filtered_df.columns == docs_df.columns
    assert {row.doc_id for row in filtered_df.collect()} == {
        n for n, *defects in labels[200:] if not any(defects)
    }


def test_max_labelled_limits_training_sample(spark, labelled):
    texts, _ = labelled
    clean_labels = [(doc_id, False, False) for doc_id in range(len(texts))]
    assert (
        train_test_classifier(spark, texts, clean_labels, max_labelled=8).sound_share
        == 9 / 10
    )


@pytest.mark.parametrize("with_labels", [True, False])
def test_handles_edge_case_rows_long_texts_and_empty_input(
    spark, labelled, with_labels
):
    texts, labels = labelled
    classifier = train_test_classifier(spark, texts, labels * with_labels)
    junk_rows = [(None, texts[5]), (1, texts[5] * 3_000), (1, texts[5] * 3_000)]
    rows = [
        *enumerate(EDGE_CASE_TEXTS[:2], start=10),
        (None, texts[1]),
        (1, texts[1]),
        *junk_rows,
    ]
    docs_df = corpus(spark, rows)
    origin_cols = list(map(F.col, ORIGIN_COLUMNS))
    scored_df = score_quality(
        corpus(spark, [*rows, *enumerate(EDGE_CASE_TEXTS)]), classifier, *origin_cols
    )
    assert scored_df.filter(F.col("score").between(0, 1)).count() == len(rows) + len(
        EDGE_CASE_TEXTS
    )
    filtered_df = drop_low_quality(docs_df, classifier, *origin_cols).filter(
        "text <> ''"
    )["doc_id", "text"]
    assert sort_rows(filtered_df.collect()) == sort_rows(
        rows[2:4] if with_labels else rows[2:]
    )
    assert score_quality(corpus(spark, []), classifier, *origin_cols).collect() == []


def test_extracts_host_and_top_level_directory_from_url(spark):
    expected_by_url = {
        "https://WWW.Example.org/news/2020/a.html?x=1": ("example.org", "news"),
        "http://example.org/index.html": ("example.org", ""),
        "not a url": (None, None),
        None: (None, None),
    }
    urls_df = create_small_dataframe(
        spark, [(url,) for url in expected_by_url], "url string"
    )
    assert urls_df.select(*extract_host_and_path(F.col("url"))).collect() == list(
        expected_by_url.values()
    )


def test_held_out_accuracy_on_sample_data(spark, sample_data, tmp_path):
    docs_df, labels_df = (
        read_table(spark, sample_data / "sf0.1", name)
        for name in ("documents", "labels")
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    labels_df.filter("doc_id % 3 > 0").write.parquet(str(tmp_path / "labels.parquet"))
    held_out_df = jobs.document_quality(spark, tmp_path).join(
        labels_df.filter("doc_id % 3 = 0"), "doc_id"
    )
    rows = held_out_df.collect()
    assert fmean(row.keep for row in rows if row.quality and not row.toxic) > 0.99
    assert fmean(row.keep for row in rows if not row.quality) < 0.08
    assert fmean(row.keep for row in rows if row.toxic) < 0.08
