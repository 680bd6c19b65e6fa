"""Test hyperdimensional language profiles against a reference implementation and on held-out data."""

import math
import random
import zlib
from collections import Counter
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crashsift.errors import TooManyRowsError
from crashsift.llm import jobs
from crashsift.llm.language import (
    HypervectorSpace,
    identify_languages,
    fit_language_profiles,
)
from crashsift.sources.tables import read_table
from tests.llm.corpora import corpus, sort_rows

TRAINING_SAMPLES = [
    (1, "the cat and the dog are in the house with their mother", "en"),
    (2, "der Hund und die Katze sind nicht in dem schönen Haus", "de"),
    (3, "кошка и собака сидят в большом доме", "ru"),
    (4, None, "xx"),
    (5, "123", "yy"),
    (6, "unlabelled words", None),
]


def compute_reference_profile(text: str, space: HypervectorSpace) -> np.ndarray:
    padding = [0] * space.gram
    code_points = (
        padding + [ord(c.lower()[0]) if c.isalpha() else 0 for c in text] + padding
    )
    ngram_counts = Counter(zip(*(code_points[shift:] for shift in range(space.gram))))
    profile = np.zeros(space.dimensions)
    for ngram, count in ngram_counts.items():
        vectors = space.letter_vectors(np.array(ngram))
        bound_vector = np.prod(
            [np.roll(vector, position) for position, vector in enumerate(vectors)],
            axis=0,
        )
        profile += any(ngram) * round(math.sqrt(count)) * bound_vector
    return profile


@pytest.mark.parametrize("gram", [1, 3, 4])
def test_profile_is_weighted_sum_of_bound_ngrams(gram):
    space = HypervectorSpace(dimensions=200, gram=gram)
    rng = random.Random(0)
    texts = [
        "",
        "1 + 2",
        "a",
        "Ab ab AB İß 日本",
        "".join(rng.choices("abcdefghijklmn ,", k=3_000)),
    ]
    profiles = space.bundle(pa.array(texts).cast(pa.binary()), np.arange(5), 5)
    assert np.array_equal(
        profiles, [compute_reference_profile(text, space) for text in texts]
    )


def test_binding_depends_on_letter_order():
    forward, backward = HypervectorSpace().bind(np.array([[97, 98, 99], [99, 98, 97]]))
    assert abs(np.mean(forward * backward)) < 0.1


def test_handles_edge_case_rows_long_texts_and_empty_tables(spark):
    profiles = fit_language_profiles(corpus(spark, TRAINING_SAMPLES))
    assert profiles.languages == ("de", "en", "ru")
    cases = [
        (1, None, "und"),
        (2, "", "und"),
        (3, "12 ½ _ 🚗", "und"),
        (None, "СОБАКА", "ru"),
    ]
    cases += [
        (4, "the mother", "en"),
        (4, "die Katze", "de"),
        (5, "7 " * 700_000 + "nicht", "de"),
    ]
    docs = corpus(spark, [(doc_id, text, "ru") for doc_id, text, _ in cases])
    rows = identify_languages(docs, profiles).collect()
    assert sort_rows(row[:2] for row in rows) == sort_rows(case[::2] for case in cases)
    assert all(0 <= row.margin <= row.score <= (row.lang_pred != "und") for row in rows)
    assert identify_languages(corpus(spark, []), profiles).collect() == []
    untrained_predictions = identify_languages(
        docs, fit_language_profiles(corpus(spark, []))
    ).collect()
    assert {row[1:] for row in untrained_predictions} == {("und", 0, 0)}


def test_breaks_language_ties_alphabetically(spark):
    docs = corpus(spark, [(1, "same words", "b"), (2, "same words", "a")])
    for row in identify_languages(docs, fit_language_profiles(docs)).collect():
        assert row[1:] == ("a", pytest.approx(1), 0)


def test_raises_on_too_many_languages(spark):
    with pytest.raises(TooManyRowsError):
        fit_language_profiles(
            corpus(spark, TRAINING_SAMPLES).coalesce(1), max_languages=2
        )


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_data, tmp_path
):
    docs = read_table(spark, sample_data / "sf0.01", "documents")
    rows = sorted(jobs.document_languages(spark, sample_data / "sf0.01").collect())
    true_labels = dict(docs.select("doc_id", "lang").collect())
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert (
        fmean(row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out)
        > 0.98
    )
    is_held_out = F.col("doc_id").isin([row.doc_id for row in rows if row.held_out])
    mislabelled = docs.withColumn(
        "lang", F.when(is_held_out, "xx").otherwise(F.col("lang"))
    )
    mislabelled.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    assert sorted(jobs.document_languages(spark, tmp_path).collect()) == rows
