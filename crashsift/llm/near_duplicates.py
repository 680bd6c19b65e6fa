"""Group near-duplicate documents using MinHash LSH and star-shaped candidate graphs.

1. Documents with identical shingle sets are linked first and reduced to one representative.
2. Each signature band hashes to a bucket. Members are compared only with the bucket's centre, so a
   bucket of n documents yields n - 1 candidate pairs. Pairs are verified on the full shingle sets.
3. A star graph misses edges between two members that are both dissimilar to the centre. Buckets
   that still span multiple components are resolved with additional stars; see `circles`.

No link between near-duplicates that share a bucket is lost, and candidates are never truncated.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashsift.llm.arrays import to_list_array, split_batches
from crashsift.llm.circles import BLOCK_DIFFERENCES, find_cross_component_edges
from crashsift.llm.components import EDGE_SCHEMA, connected_components
from crashsift.llm.minhash import (
    MinHashConfig,
    compute_band_keys,
    compute_shingle_set_pairs,
    compute_shingle_sets,
)
from crashsift.llm.skew import with_group_aggregates
from crashsift.llm.tables import doc_id, hint_shuffle_hash, materialize, text_bytes
from crashsift.session import SHUFFLE_PARTITIONS_KEY
from crashsift.sources.files import working_folder

# Replicate a centre's text once per roughly this many members to spread large stars across tasks.
_RAYS_PER_COPY = 32
# One task writes all replicas of a centre, so cap them; past the cap, each serves more members.
_COPIES_PER_PARTITION = 4


def group_near_duplicates(
    docs: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    block_size: int = BLOCK_DIFFERENCES,
) -> DataFrame:
    """Label each row with the smallest ``doc_id`` in its connected component of near-duplicates.

    Texts are split on ASCII whitespace, with A-Z lowercased. Returns ``doc_id``, ``n_shingles``,
    ``component_id`` and ``kept`` (true when the two ids are equal).

    A text shorter than a shingle yields one shingle, and long texts are not truncated. Null, empty
    and blank texts are never matched. Neither are rows with a null id, which get a null component
    and are kept. Rows with the same id each get an output row and share one component. Empty input
    returns no rows, and other columns are ignored.
    """
    texts = docs.select(doc_id(), text_bytes())
    with working_folder(docs.sparkSession, "near-duplicates") as work_dir:
        sketches = materialize(_compute_sketches(texts, similarity), work_dir)
        valid_sketches = sketches.filter(
            F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
        )
        exact_edges = materialize(
            _build_exact_duplicate_edges(valid_sketches), work_dir
        )
        representatives = valid_sketches.join(
            exact_edges.withColumnRenamed("node", "doc_id"),
            ["doc_id", "digest"],
            "left_anti",
        )
        members = materialize(_find_bucket_members(representatives), work_dir)
        candidate_ids = hint_shuffle_hash(members.select("doc_id").distinct())
        texts = materialize(texts.join(candidate_ids, "doc_id").distinct(), work_dir)
        edges = materialize(_build_star_edges(members), work_dir)
        star_components = connected_components(
            _star_links(edges, texts, similarity), work_dir
        )
        cross_edges = find_cross_component_edges(
            members, star_components, texts, similarity, work_dir, block_size
        )
        all_edges = (
            exact_edges.drop("digest")
            .unionByName(star_components)
            .unionByName(cross_edges)
        )
        components = connected_components(all_edges, work_dir).withColumnRenamed(
            "node", "doc_id"
        )
        return materialize(
            sketches.join(components, "doc_id", "left").select(
                "doc_id",
                "n_shingles",
                F.coalesce("parent", "doc_id").alias("component_id"),
                F.col("parent").isNull().alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that `group_near_duplicates` keeps, with all their columns.

    Rows with the same id and text are also deduplicated.
    """
    groups = group_near_duplicates(docs, similarity)
    ids_to_drop = hint_shuffle_hash(groups.filter(~F.col("kept")).select("doc_id"))
    deduplicated = docs.join(
        ids_to_drop, docs["doc_id"] == ids_to_drop["doc_id"], "left_anti"
    )
    repeated_ids = groups.groupBy("doc_id").count().filter(F.col("count") > 1)
    # dropDuplicates shuffles every text, so skip it when ids are already unique.
    return (
        deduplicated.dropDuplicates(["doc_id", "text"])
        if repeated_ids.count()
        else deduplicated
    )


def _compute_sketches(texts: DataFrame, similarity: MinHashConfig) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingles, offsets = compute_shingle_sets(
                batch["text"], similarity.shingle_words
            )
            keys = compute_band_keys(shingles, offsets, similarity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "digest": list(
                        map(xxhash.xxh3_128_digest, np.split(shingles, offsets[1:-1]))
                    ),
                    "buckets": to_list_array(
                        keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1]
                    ),
                }
            )

    schema = "doc_id long, n_shingles long, digest binary, buckets array<long>"
    return texts.mapInArrow(sketch_batches, schema)


def _build_exact_duplicate_edges(sketches: DataFrame) -> DataFrame:
    """Build an edge from each duplicate to the smallest ``doc_id`` with the same shingle set."""
    duplicates = with_group_aggregates(
        sketches.select("digest", "doc_id"),
        ["digest"],
        F.min("doc_id").alias("parent"),
        F.max("doc_id").alias("last"),
        having="parent < last",
    )
    return duplicates.filter("parent < doc_id").select(
        "digest", F.col("doc_id").alias("node"), "parent"
    )


def _find_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return members of non-singleton buckets, with the bucket's size and centre (minimum id)."""
    doc_buckets = sketches.select("doc_id", F.explode("buckets").alias("bucket"))
    aggregates = F.min("doc_id").alias("centre"), F.count("*").alias("size")
    return with_group_aggregates(
        doc_buckets, ["bucket"], *aggregates, having="size > 1"
    )


def _build_star_edges(members: DataFrame) -> DataFrame:
    """Build distinct member-to-centre edges, with a ``copy`` salt column to reduce join skew."""
    edges = members.filter("centre < doc_id").select("doc_id", "centre").distinct()
    max_salts = _COPIES_PER_PARTITION * int(
        members.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY)
    )
    num_salts = F.least(F.ceil(F.col("rays") / _RAYS_PER_COPY), F.lit(max_salts))
    return with_group_aggregates(edges, ["centre"], F.count("*").alias("rays")).select(
        F.col("doc_id").alias("node"),
        F.col("centre").alias("parent"),
        F.pmod(F.xxhash64("doc_id"), num_salts).alias("copy"),
    )


def _star_links(
    edges: DataFrame, texts: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Return the member-to-centre edges whose exact Jaccard similarity meets the threshold."""

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, ("text", "centre_text")):
            pairs = compute_shingle_set_pairs(
                batch["text"], batch["centre_text"], similarity.shingle_words
            )
            intersection = np.array(
                [len(np.intersect1d(*pair, assume_unique=True)) for pair in pairs]
            )
            union = (
                np.array([len(left) + len(right) for left, right in pairs])
                - intersection
            )
            yield batch.select(["node", "parent"]).filter(
                similarity.reached(intersection, union)
            )

    centre_salts = hint_shuffle_hash(edges.select("parent", "copy").distinct())
    centre_texts = texts.toDF("parent", "centre_text").join(centre_salts, "parent")
    member_texts = texts.toDF("node", "text").join(hint_shuffle_hash(edges), "node")
    return member_texts.join(centre_texts, ["parent", "copy"]).mapInArrow(
        verify_candidates, EDGE_SCHEMA
    )
