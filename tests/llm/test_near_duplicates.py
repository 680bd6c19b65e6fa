"""Tests for MinHash, connected components and near-duplicate groups against an all-pairs baseline."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from crashsift.llm import circles, near_duplicates
from crashsift.llm.components import EDGE_SCHEMA, connected_components
from crashsift.llm.minhash import (
    MinHashConfig,
    compute_shingle_sets,
    compute_signatures,
)
from crashsift.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from crashsift.session import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    corpus,
    sort_rows,
    generate_words,
    tokenize_words,
)


def find_components_reference(edges) -> dict[int, int]:
    components = {}
    for edge in edges:
        merged = set(edge).union(*(components.get(node, ()) for node in edge))
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def find_near_duplicates_reference(texts: list, config: MinHashConfig) -> list[tuple]:
    shingle_sets = []
    shingle_size = config.shingle_words
    for words in (tokenize_words(text, r"[^\x20\x09-\x0D]+") for text in texts):
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + shingle_size]) for start in starts}
        )
    threshold = Fraction(str(config.threshold))
    roots = find_components_reference(
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and len(left & right) >= threshold * len(left | right)
    )
    return [
        (n, len(shingles), roots.get(n, n), roots.get(n, n) == n)
        for n, shingles in enumerate(shingle_sets)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position : position + 1] = generate_words(
            rng, rng.randrange(3), vocabulary=3
        )
    return words


@pytest.mark.parametrize("size", [4, 40, 4_000])
def test_signatures_estimate_jaccard_similarity(size):
    pairs = [(range(n * 10_000, n * 10_000 + size), size // 4) for n in range(60)]
    texts = [
        " ".join(map(str, part))
        for tokens, trim in pairs
        for part in (tokens[trim:], tokens[:-trim])
    ]
    shingles, offsets = compute_shingle_sets(pa.array([*texts, ""]), 1)
    *signatures, empty_signature = compute_signatures(shingles, offsets, 128)
    assert np.mean(np.equal(signatures[::2], signatures[1::2])) == pytest.approx(
        0.5, abs=0.03
    )
    assert (
        set(signatures[0]) <= set(shingles[: offsets[1]]) and not empty_signature.any()
    )
    assert np.array_equal(
        compute_signatures(*compute_shingle_sets(pa.array(texts[5:6]), 1), 128)[0],
        signatures[5],
    )


@pytest.mark.parametrize("links_per_task", [40, 10_000])
def test_connected_components_on_path_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(0)
    path = rng.sample(range(-60, 60), 120)
    edges = [*zip(path, path[1:]), *((500, leaf) for leaf in range(200, 300)), (7, 7)]
    edges += [tuple(rng.sample(range(600, 800), 2)) for _ in range(120)]
    rng.shuffle(edges)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    components_df = connected_components(
        create_small_dataframe(session, edges, EDGE_SCHEMA), None, links_per_task
    )
    expected = [
        (node, root)
        for node, root in find_components_reference(edges).items()
        if node != root
    ]
    assert sorted(components_df.collect()) == sorted(expected)


@pytest.mark.parametrize(
    ("similarity", "block_size"),
    [(MinHashConfig(3, 0.85), 2_000), (MinHashConfig(), 400_000)],
)
def test_large_clusters_near_threshold_match_reference(spark, similarity, block_size):
    rng, texts = random.Random(0), []
    for length, num_variants in ((100, 250), (30, 40), (400, 30)):
        variants = [generate_words(rng, length)]
        for _ in range(num_variants):
            variants.append(
                apply_random_edits(
                    rng, rng.choice(variants[:15]), rng.randrange(2 + length // 40)
                )
            )
        texts += map(" ".join, variants[15:])
    rng.shuffle(texts)
    groups_df = group_near_duplicates(
        corpus(spark, enumerate(texts)), similarity, block_size
    )
    expected = find_near_duplicates_reference(texts, similarity)
    assert 20 < sum(row[3] for row in expected) < len(texts) - 20
    assert sorted(groups_df.collect()) == expected


def test_groups_near_duplicates_that_match_no_star_centre(spark, monkeypatch):
    original_star_links = near_duplicates._star_links
    monkeypatch.setattr(
        near_duplicates,
        "_star_links",
        lambda *args: original_star_links(*args).limit(0),
    )
    rng = random.Random(1)
    base_words = generate_words(rng, 300)
    texts = [" ".join(apply_random_edits(rng, base_words, 2)) for _ in range(40)]
    groups_df = group_near_duplicates(corpus(spark, enumerate(texts)), block_size=700)
    assert {row.component_id for row in groups_df.collect()} == {0}


def test_pages_sharing_a_template_skip_block_comparison(spark, monkeypatch):
    original_settled = circles._settled
    candidate_counts = []

    def spy_settled(members_df, *args):
        candidate_counts.append(members_df.filter("doc_id <> circle").count())
        return original_settled(members_df, *args)

    monkeypatch.setattr(circles, "_settled", spy_settled)
    rng = random.Random(2)
    template = generate_words(rng, 150)
    texts = [" ".join(template + generate_words(rng, 50)) for _ in range(300)]
    groups_df = group_near_duplicates(corpus(spark, enumerate(texts)))
    assert (groups_df.filter("kept").count(), candidate_counts) == (300, [0])


def test_large_star_spreads_all_edges_evenly_over_bounded_centre_replicas(spark):
    members_df = spark.range(200_001).selectExpr("id AS doc_id", "0L AS centre")
    replicas = (
        near_duplicates._build_star_edges(members_df).groupBy("copy").count().collect()
    )
    edge_counts = [replica["count"] for replica in replicas]
    assert (sum(edge_counts), len(edge_counts)) == (200_000, 32)
    assert max(edge_counts) < 1.2 * min(edge_counts)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(22)]
    texts = [" ".join(part) for part in (words, words[:19], words[4:])]
    actual = group_near_duplicates(
        corpus(spark, enumerate(texts)), MinHashConfig(3, 0.85)
    ).collect()
    assert sorted(actual) == [(0, 20, 0, True), (1, 17, 0, False), (2, 16, 2, True)]


def test_handles_edge_case_and_long_texts(spark):
    long_text = " ".join(generate_words(random.Random(0), 250_000))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "A b",
        "a\tB ",
        "a b b",
        "é",
        "É",
        long_text,
        f"start {long_text}",
    ]
    actual = group_near_duplicates(corpus(spark, enumerate(texts))).collect()
    assert sorted(actual) == find_near_duplicates_reference(texts, MinHashConfig())
    assert group_near_duplicates(corpus(spark, [])).collect() == []


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    rows = [
        (1, "same"),
        (1, "same"),
        (2, "same"),
        (2, "other"),
        (3, "other"),
        (None, "same"),
    ]
    docs_df = corpus(spark, rows)
    actual = group_near_duplicates(docs_df).select("doc_id", "component_id").collect()
    assert sort_rows(actual) == sort_rows((doc_id, doc_id and 1) for doc_id, _ in rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sort_rows(deduplicated_df["doc_id", "text"].collect()) == [
        (1, "same"),
        (None, "same"),
    ]
