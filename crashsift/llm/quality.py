"""Document quality scoring from text and source (host and path), using hierarchical empirical Bayes.

Classifier probabilities are treated as soft counts of clean (defect-free) documents. Each host's
clean rate is shrunk towards the global rate, and each path's rate towards its host's. The strength
of the beta prior is estimated at each level by the method of moments, so when sites barely differ,
even a large one stays close to the prior. The path's posterior rate is then used as the document's
prior and combined with the evidence from its text using Bayes' rule.

Texts are read once and never shuffled. All levels are derived from one partial aggregation, so even
a host with a third of the corpus costs one row per path and task. The aggregates are joined back on
a salted key.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashsift.llm.arrays import split_batches
from crashsift.llm.skew import salt_bitmask, join_salted, replicate_per_salt, add_salt
from crashsift.llm.tables import row_key, materialize, text_bytes, drop_rows_by_key
from crashsift.llm.text_classifier import TextClassifier

THRESHOLD = 0.5

# Minimum and maximum prior strength, as a pseudo-count of documents.
_PRIOR_STRENGTH_BOUNDS = (2.0, 1e6)
# Text and source probabilities are clipped to stay at least this far from 0 and 1.
_TEXT_DOUBT, _ORIGIN_DOUBT = 1e-9, 0.01


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return a URL's host (lowercased, without ``www.``) and the first directory of its path."""
    host = F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")
    return host, F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def score_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    host: Column,
    path: Column,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Estimate the probability that each row of ``docs`` is clean from its full text and source.

    Returns ``doc_id``, ``defects`` (the classifier's probability for each defect), ``text_score``
    (the probability of no defect), ``host_rate`` and ``path_rate`` (leave-one-out posterior rates),
    ``score`` and ``keep`` (whether the score is at least ``threshold``).

    Null text is treated as empty. A null host falls back to the global rate, and a null path to the
    host rate. Rows with a null or duplicate ``doc_id`` are scored individually, and each counts
    towards its host. Empty input returns no rows, and other columns are ignored.
    """
    scored = _compute_posteriors(docs, classifier, host, path)
    columns = [name for name in scored.columns if name != "key"]
    return scored.select(
        "key.doc_id", *columns, (F.col("score") >= threshold).alias("keep")
    )


def drop_low_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    host: Column,
    path: Column,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Filter ``docs`` to the rows that `score_quality` marks as ``keep``, preserving all columns."""
    scored = _compute_posteriors(docs, classifier, host, path)
    return drop_rows_by_key(docs, scored.filter(F.col("score") < threshold))


def _compute_posteriors(
    docs: DataFrame, classifier: TextClassifier, host: Column, path: Column
) -> DataFrame:
    classified = add_salt(
        materialize(_classify_documents(docs, classifier, host, path)), "key"
    )
    text_score = F.col("text_score")
    moments = (
        F.count("*").alias("n"),
        F.sum(text_score).alias("sound"),
        F.sum(text_score**2).alias("squares"),
    )
    path_stats = materialize(
        classified.groupBy("host", "path").agg(*moments, salt_bitmask())
    )
    sums = [F.sum(name).alias(name) for name in ("n", "sound", "squares")]
    n, sum_scores, sum_squares = (value or 0 for value in path_stats.agg(*sums).first())
    # The labelled sample provides the prior for the global rate; this only matters for a tiny corpus.
    global_rate = _posterior_mean(
        sum_scores, n, classifier.sound_share, _PRIOR_STRENGTH_BOUNDS[0]
    )
    variance = sum_squares / n - (sum_scores / n) ** 2 if n else 0.0

    host_stats = path_stats.filter(F.col("host").isNotNull()).groupBy("host").agg(*sums)
    host_strength = _estimate_prior_strength(host_stats, F.lit(global_rate), variance)
    host_stats = host_stats.select(
        "host", F.col("n").alias("host_n"), F.col("sound").alias("host_sound")
    )
    origin_stats = materialize(join_salted(path_stats, host_stats, ["host"], by="path"))
    other_paths_rate = _posterior_mean(
        F.col("host_sound") - F.col("sound"),
        F.col("host_n") - F.col("n"),
        global_rate,
        host_strength,
    )
    path_strength = _estimate_prior_strength(
        origin_stats.filter(F.col("path").isNotNull()), other_paths_rate, variance
    )

    host_rate = _posterior_mean(
        F.col("host_sound") - text_score,
        F.col("host_n") - 1,
        global_rate,
        host_strength,
    )
    host_rate = F.coalesce(host_rate, F.lit(global_rate))
    path_rate = _posterior_mean(
        F.col("sound") - text_score, F.col("n") - 1, host_rate, path_strength
    )
    path_rate = F.coalesce(
        F.when(F.col("origin.path").isNotNull(), path_rate), host_rate
    )
    # The classifier's odds include the training sample's prior; replace it with the source's prior.
    sample_log_odds = math.log(classifier.sound_share / (1 - classifier.sound_share))
    log_odds = (
        _logit(text_score, _TEXT_DOUBT)
        - sample_log_odds
        + _logit(path_rate, _ORIGIN_DOUBT)
    )
    origin = F.struct("host", "path").alias("origin")
    salted_stats = replicate_per_salt(origin_stats).select(
        origin, "salt", "n", "sound", "host_n", "host_sound"
    )
    return (
        classified.select(origin, "salt", "key", "defects", text_score)
        .join(salted_stats, ["origin", "salt"], "left")
        .select(
            "key",
            "defects",
            text_score,
            host_rate.alias("host_rate"),
            path_rate.alias("path_rate"),
            (1 / (1 + F.exp(-log_odds))).alias("score"),
        )
    )


def _classify_documents(
    docs: DataFrame, classifier: TextClassifier, host: Column, path: Column
) -> DataFrame:
    def classify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            defect_probs = classifier.probabilities(batch["text"])
            clean_probs = np.prod(
                [1 - probs for probs in defect_probs.values()], axis=0
            )
            yield (
                batch.drop_columns("text")
                .append_column(
                    "defects", pa.record_batch(defect_probs).to_struct_array()
                )
                .append_column("text_score", pa.array(clean_probs))
            )

    input_df = docs.select(
        row_key().alias("key"),
        host.cast("string").alias("host"),
        path.cast("string").alias("path"),
        text_bytes(),
    )
    defect_fields = ", ".join(f"`{name}`: double" for name in classifier.defects)
    schema = f"{input_df.drop('text').schema.toDDL()}, defects struct<{defect_fields}>, text_score double"
    return input_df.mapInArrow(classify_batches, schema)


def _posterior_mean(successes, n, prior_mean, prior_strength: float):
    """Return the posterior mean of a rate under a beta prior with pseudo-count ``prior_strength``."""
    return (successes + prior_mean * prior_strength) / (n + prior_strength)


def _estimate_prior_strength(
    group_stats: DataFrame, expected_rate: Column, variance: float
) -> float:
    """Estimate the prior strength that explains the spread of group rates around ``expected_rate``.

    Uses the method of moments: the expected weighted squared deviation of a group of size n is the
    per-document ``variance`` plus n - 1 times the between-group variance.
    """
    sq_deviation = F.col("n") * (F.col("sound") / F.col("n") - expected_rate) ** 2
    excess, weight = group_stats.agg(
        F.sum(sq_deviation - variance), F.sum(F.col("n") - 1)
    ).first()
    if not weight or excess <= 0:
        return _PRIOR_STRENGTH_BOUNDS[1]
    return float(np.clip(variance * weight / excess - 1, *_PRIOR_STRENGTH_BOUNDS))


def _logit(probability: Column, epsilon: float) -> Column:
    clipped = F.least(F.greatest(probability, F.lit(epsilon)), F.lit(1 - epsilon))
    return F.log(clipped / (1 - clipped))
