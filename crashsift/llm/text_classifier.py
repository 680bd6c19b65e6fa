"""A text defect classifier trained on a bounded sample of labelled documents.

Each defect, such as junk or abuse, has its own logistic regression model. The inputs are the features
from `text_features` and the total strength of the text's markers: words that almost always co-occur
with the defect in the sample. Marker features are computed out of fold, so their weights are fitted
on documents that were not used to select the markers.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashsift.llm.arrays import (
    lengths_to_offsets,
    count_pairs,
    to_list_array,
    offsets_to_row_indices,
    split_batches,
)
from crashsift.llm.tables import doc_id, materialize, text_bytes
from crashsift.llm.text_features import FEATURES, extract_features
from crashsift.llm.words import TokenizedTexts, tokenize
from crashsift.session import cached

MAX_LABELLED = 20_000
# A defect's markers are selected from its most frequent predictive words, which are first
# deduplicated to candidates with distinct document sets.
MARKER_WORDS = 100_000
MARKER_CANDIDATES = 2_000

_MARKER_PRECISION, _CANDIDATE_PRECISION = 0.8, 0.5
_MARKER_FOLDS = 10
_MARKER_SUPPORT = 3
# Approximate fraction of markers that may be selected by chance.
_FALSE_DISCOVERY_RATE = 0.02
# Candidate precisions for the Gaussian prior on feature weights, selected by marginal likelihood.
_RIDGE_PENALTIES = (0.1, 1.0, 10.0, 100.0, 10_000.0)
_NEWTON_STEPS = 50
# Stops standardisation from amplifying a near-constant feature until its noise dominates.
_MIN_SCALE = 0.02


@dataclass(frozen=True)
class DefectModel:
    """Marker strengths keyed by word hash, and weights for the columns of `_build_model_inputs`."""

    markers: Mapping[int, float]
    weights: np.ndarray
    bias: float

    def probabilities(self, features: np.ndarray, words: TokenizedTexts) -> np.ndarray:
        """Predict the probability of the defect for each text."""
        marker_hashes = pa.array(list(self.markers), pa.int64())
        code_to_marker = (
            pc.index_in(words.vocabulary_hashes.view(np.int64), marker_hashes)
            .fill_null(-1)
            .to_numpy()
        )
        marker_positions = np.flatnonzero((code_to_marker >= 0)[words.codes])
        rows = np.searchsorted(words.bounds, marker_positions, side="right") - 1
        rows, marker_indices, _ = count_pairs(
            rows, code_to_marker[words.codes[marker_positions]]
        )
        strengths = np.bincount(
            rows, np.array([*self.markers.values()])[marker_indices], len(features)
        )
        return _sigmoid(
            (_build_model_inputs(features, strengths) * self.weights).sum(axis=1)
            + self.bias
        )


@dataclass(frozen=True)
class TextClassifier:
    """Models keyed by defect name, and the fraction of the training sample with no defects."""

    defects: Mapping[str, DefectModel]
    sound_share: float

    def probabilities(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Predict per-text probabilities, keyed by defect name."""
        words = tokenize(texts)
        features = extract_features(texts, words)
        return {
            name: model.probabilities(features, words)
            for name, model in self.defects.items()
        }


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    defects: Mapping[str, Column],
    max_labelled: int = MAX_LABELLED,
) -> TextClassifier:
    """Fit a model on full texts for each of ``defects``, given as conditions on ``labels`` rows.

    At most ``max_labelled`` labelled documents are used, sampled by a hash of their id. Labels with
    no matching document and null conditions are ignored. A document with multiple labels has a
    defect if any of them flags it. A defect that never occurs in the sample gets a near-zero
    probability, so without labels every text is classified as clean.
    """
    flags = F.array(*(F.max(condition) for condition in defects.values()))
    sampled_labels = (
        labels.groupBy(doc_id())
        .agg(flags.alias("flags"))
        .join(docs.select(doc_id()), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    featurized = _featurize(
        docs.select(doc_id(), text_bytes()).join(F.broadcast(sampled_labels), "doc_id")
    )
    example = F.max(F.struct("flags", "features", "words")).alias("example")
    sample = materialize(
        featurized.groupBy("doc_id").agg(example).select("doc_id", "example.*")
    )
    rows = sorted(sample.drop("words").collect())
    doc_ids = np.array([row.doc_id for row in rows], np.int64)
    features = np.array([row.features for row in rows]).reshape(
        len(rows), len(FEATURES)
    )
    targets = np.array([row.flags for row in rows], float).reshape(
        len(rows), len(defects)
    )
    models = {}
    for i, name in enumerate(defects):
        has_label = ~np.isnan(targets[:, i])
        candidates = _find_marker_candidates(sample, F.col("flags")[i])
        models[name] = _fit_defect_model(
            doc_ids[has_label], features[has_label], targets[has_label, i], *candidates
        )
    num_clean = np.sum(np.nansum(targets, axis=1) == 0)
    return TextClassifier(models, float((num_clean + 1) / (len(rows) + 2)))


def _fit_defect_model(
    doc_ids: np.ndarray,
    features: np.ndarray,
    targets: np.ndarray,
    docs_by_word: Mapping[int, set[int]],
    support_counts: Mapping[int, int],
) -> DefectModel:
    def select_markers_excluding(held_out: np.ndarray) -> dict[int, float]:
        held_out_ids = set(doc_ids[held_out].tolist())
        positive_ids = set(doc_ids[targets == 1].tolist())
        train_docs_by_word = {
            word: docs - held_out_ids for word, docs in docs_by_word.items()
        }
        return _select_markers(
            train_docs_by_word,
            support_counts,
            positive_ids - held_out_ids,
            len(doc_ids) - len(held_out_ids),
        )

    strengths = np.zeros(len(doc_ids))
    folds = np.arange(len(doc_ids)) % _MARKER_FOLDS
    for held_out in (folds == fold for fold in range(_MARKER_FOLDS)):
        for word, strength in select_markers_excluding(held_out).items():
            strengths[held_out] += strength * np.isin(
                doc_ids[held_out], list(docs_by_word[word])
            )
    weights, bias = _fit_logistic_regression(
        _build_model_inputs(features, strengths), targets
    )
    return DefectModel(
        select_markers_excluding(np.zeros(len(doc_ids), bool)), weights, bias
    )


def _build_model_inputs(features: np.ndarray, strengths: np.ndarray) -> np.ndarray:
    """Append marker features, with a length interaction since long texts match more often by chance."""
    has_marker = strengths > 0
    log_words = features[:, FEATURES.index("log_words")]
    return np.column_stack(
        [features, has_marker, has_marker * log_words, np.log1p(strengths)]
    )


def _featurize(labelled_docs: DataFrame) -> DataFrame:
    """Compute the features and distinct word hashes of each labelled document."""

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = tokenize(batch["text"])
            rows, codes, _ = count_pairs(
                offsets_to_row_indices(words.bounds), words.codes
            )
            offsets = lengths_to_offsets(np.bincount(rows, minlength=batch.num_rows))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "flags": batch["flags"],
                    "features": list(extract_features(batch["text"], words)),
                    "words": to_list_array(
                        words.vocabulary_hashes[codes].view(np.int64), offsets
                    ),
                }
            )

    schema = (
        "doc_id long, flags array<boolean>, features array<double>, words array<long>"
    )
    return labelled_docs.mapInArrow(featurize_batches, schema)


def _find_marker_candidates(
    sample: DataFrame, has_defect: Column
) -> tuple[dict[int, set[int]], dict[int, int]]:
    """Return the document ids of each candidate marker, and the number of words tested per support.

    Candidates are words that mostly co-occur with the defect, deduplicated by their document sets.
    """
    occurrences = sample.filter(has_defect.isNotNull()).select(
        "doc_id", has_defect.cast("int").alias("hit"), F.explode("words").alias("word")
    )
    word_stats = (
        occurrences.groupBy("word")
        .agg(F.count("*").alias("support"), F.avg("hit").alias("precision"))
        .filter(F.col("support") >= _MARKER_SUPPORT)
    )
    with cached(word_stats):
        predictive_words = word_stats.filter(F.col("precision") >= _CANDIDATE_PRECISION)
        predictive_words = predictive_words.orderBy(F.desc("support"), "word").limit(
            MARKER_WORDS
        )
        candidates = (
            occurrences.join(F.broadcast(predictive_words), "word", "left_semi")
            .groupBy("word")
            .agg(F.sort_array(F.collect_list("doc_id")).alias("ids"))
            .groupBy("ids")
            .agg(F.min("word").alias("word"))
            .orderBy(F.size("ids").desc(), "word")
            .limit(MARKER_CANDIDATES)
        )
        docs_by_word = {word: set(doc_ids) for doc_ids, word in candidates.collect()}
        return docs_by_word, dict(word_stats.groupBy("support").count().collect())


def _select_markers(
    docs_by_word: Mapping[int, set[int]],
    support_counts: Mapping[int, int],
    positive_ids: set[int],
    num_labelled: int,
) -> dict[int, float]:
    """Select words that significantly predict the defect, even where a stronger marker is absent.

    This excludes words that merely co-occur with a marker, as in duplicated texts.
    A marker's strength is the smoothed log odds of the defect among documents that contain it.
    """

    def log_expected_false_positives(word: int) -> float:
        support = len(docs_by_word[word])
        hits = len(docs_by_word[word] & positive_ids)
        num_combinations = support_counts.get(support, 1) * math.comb(support, hits)
        return math.log(num_combinations) + hits * math.log(
            len(positive_ids) / num_labelled
        )

    def is_predictive(doc_ids: set[int]) -> bool:
        return len(doc_ids & positive_ids) >= max(_MARKER_PRECISION * len(doc_ids), 2)

    markers = {}
    frequent_words = (
        word
        for word, doc_ids in docs_by_word.items()
        if len(doc_ids) >= _MARKER_SUPPORT
    )
    for word in sorted(
        (w for w in frequent_words if is_predictive(docs_by_word[w])),
        key=log_expected_false_positives,
    ):
        if log_expected_false_positives(word) > math.log(
            _FALSE_DISCOVERY_RATE * (len(markers) + 1)
        ):
            break
        doc_ids = docs_by_word[word]
        if all(is_predictive(doc_ids - docs_by_word[marker]) for marker in markers):
            markers[word] = math.log(
                (len(doc_ids & positive_ids) + 1) / (len(doc_ids - positive_ids) + 1)
            )
    return markers


def _fit_logistic_regression(
    inputs: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias, using the ridge penalty with the highest marginal likelihood."""
    if not targets.any() or targets.all():
        odds = (targets.sum() + 0.01) / (len(targets) - targets.sum() + 0.99)
        return np.zeros(inputs.shape[1]), float(np.log(odds))
    means = inputs.mean(axis=0)
    scales = np.maximum(inputs.std(axis=0), _MIN_SCALE)
    design = np.column_stack([(inputs - means) / scales, np.ones(len(inputs))])
    fixed_penalties = [_RIDGE_PENALTIES[0]] * (design.shape[1] - len(FEATURES))
    penalty_grid = (
        np.array([penalty] * len(FEATURES) + fixed_penalties)
        for penalty in _RIDGE_PENALTIES
    )
    _, weights = max(
        (_fit_newton(design, targets, penalties) for penalties in penalty_grid),
        key=lambda fit: fit[0],
    )
    return weights[:-1] / scales, float(weights[-1] - weights[:-1] @ (means / scales))


def _fit_newton(
    design: np.ndarray, targets: np.ndarray, penalties: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the log marginal likelihood (Laplace approximation) and the MAP weights."""

    def loss(weights: np.ndarray) -> float:
        log_loss = np.logaddexp(0, (1 - 2 * targets) * (design @ weights)).sum()
        return log_loss + penalties @ weights**2 / 2

    weights = np.zeros(len(penalties))
    for _ in range(_NEWTON_STEPS):
        probs = _sigmoid(design @ weights)
        gradient = design.T @ (probs - targets) + penalties * weights
        hessian = (design.T * probs * (1 - probs)) @ design + np.diag(penalties)
        step = np.linalg.solve(hessian, gradient)
        if step @ gradient < 1e-9:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights -= step
    return (np.log(penalties).sum() - np.linalg.slogdet(hessian)[1]) / 2 - loss(
        weights
    ), weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
