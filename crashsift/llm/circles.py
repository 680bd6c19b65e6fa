"""Find near-duplicate edges missed by comparing a bucket's members with a single centre.

Such buckets are merged into candidate groups (the ``circle`` column), each built around one
component. Group members are very similar, so each is reduced to its shingle diff against the
group's first document. Diffs that no other component shares only need to be counted, and a member
with too many of them, such as a templated page with unique content, cannot match and is pruned.
The rest are partitioned into blocks, and each task processes a pair of blocks by comparing one
member at a time with all the others.

Every step is exact. Only the last is superlinear, and only when many thousands of texts all lie
close to the threshold; the work is then distributed over many tasks.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashsift.llm.arrays import (
    lengths_to_offsets,
    to_list_array,
    split_batches,
    take_rows,
)
from crashsift.llm.components import EDGE_SCHEMA
from crashsift.llm.minhash import MinHashConfig, compute_shingle_set_pairs
from crashsift.llm.skew import (
    salt_bitmask,
    join_salted,
    replicate_per_salt,
    add_salt,
    with_group_aggregates,
)
from crashsift.llm.tables import hint_shuffle_hash, materialize
from crashsift.session import SHUFFLE_PARTITIONS_KEY

# Target number of shingle diffs per block, and the minimum weight of a member when sizing blocks.
BLOCK_DIFFERENCES = 400_000
_LEAST_DIFFERENCES = 100


def find_cross_component_edges(
    members: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    similarity: MinHashConfig,
    folder: str,
    block_size: int = BLOCK_DIFFERENCES,
) -> DataFrame:
    """Return edges connecting all ``components`` that have similar ``members`` in one bucket."""
    groups = materialize(_group_candidate_buckets(members, components), folder)
    diffs = materialize(_compute_shingle_diffs(groups, texts, similarity), folder)
    return _settled(
        materialize(_filter_candidates(diffs, similarity), folder),
        similarity,
        block_size,
    )


def _group_candidate_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of buckets that span several components, with their group (``circle``).

    A bucket is assigned to the component with the largest share of its members, so the many buckets
    of one cluster of similar texts form one group. Two-member buckets are skipped because their
    only pair has already been compared.
    """
    salted_members = add_salt(
        members.filter(F.col("size") > 2)
        .join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select(
            "bucket",
            "size",
            "doc_id",
            F.coalesce("parent", "doc_id").alias("component"),
        ),
        "doc_id",
    )
    # The bitwise complement reverses the id order, so ties go to the smallest component id.
    rank_key = F.struct("count", F.bitwise_not("component").alias("complement"))
    bucket_groups = (
        salted_members.groupBy("bucket", "size", "component")
        .agg(F.count("*").alias("count"), salt_bitmask())
        .filter(F.col("count") < F.col("size"))
        .groupBy("bucket")
        .agg(
            F.max_by("component", rank_key).alias("circle"),
            F.bit_or("salts").alias("salts"),
        )
    )
    group_members = salted_members.join(
        replicate_per_salt(bucket_groups), ["bucket", "salt"]
    )
    return group_members.select("circle", "doc_id", "component").distinct()


def _compute_shingle_diffs(
    groups: DataFrame, texts: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Diff each member's shingles against its group's reference document.

    Returns the member's shingle count (``size``) and its ``added`` and ``lacking`` shingles.
    """

    def diff_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, ("text", "model")):
            pairs = compute_shingle_set_pairs(
                batch["text"], batch["model"], similarity.shingle_words
            )
            result = batch.drop_columns(["text", "model"])
            result = result.append_column(
                "size", [len(shingles) for shingles, _ in pairs]
            )
            for name, ordered in (
                ("added", pairs),
                ("lacking", [pair[::-1] for pair in pairs]),
            ):
                diffs = [
                    np.setdiff1d(*pair, assume_unique=True).view(np.int64)
                    for pair in ordered
                ]
                offsets = lengths_to_offsets(list(map(len, diffs)))
                result = result.append_column(
                    name, to_list_array(np.concatenate(diffs), offsets)
                )
            yield result

    reference_texts = (
        texts.toDF("circle", "text")
        .join(hint_shuffle_hash(groups.select("circle").distinct()), "circle")
        .groupBy("circle")
        .agg(F.min("text").alias("model"))
    )
    # Use a sort-merge join: both sides hold full texts, and a sort can spill but a hash table cannot.
    with_reference = join_salted(groups, reference_texts, ["circle"], by="doc_id").hint(
        "merge"
    )
    members = texts.join(with_reference, "doc_id")
    member = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("member")
    return members.select("circle", "component", member, "text", "model").mapInArrow(
        diff_batches,
        "circle long, component long, member struct<doc_id: long, text_hash: long>, size long, "
        "added array<long>, lacking array<long>",
    )


def _filter_candidates(diffs: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Keep the members that could match a member of another component.

    ``shared`` lists the diffs that also occur in another component, and ``own`` counts the rest.
    """
    exploded_diffs = diffs.select(
        "circle",
        "component",
        "member",
        "member.doc_id",
        F.size("added").alias("n_added"),
        F.posexplode(F.concat("added", "lacking")).alias("place", "shingle"),
    )
    is_shared = (F.min("component") < F.max("component")).alias("is_shared")
    shared_diffs = (
        with_group_aggregates(
            exploded_diffs, ["circle", "shingle"], is_shared, having="is_shared"
        )
        .groupBy("circle", "member")
        .agg(
            F.collect_list("shingle").alias("shared"),
            F.count_if(F.col("place") < F.col("n_added")).alias("n_shared_added"),
        )
    )
    max_overlap = F.col("size") - F.size("added") + F.zeroifnull("n_shared_added")
    return (
        diffs.join(shared_diffs, ["circle", "member"], "left")
        .filter((F.col("size") > 0) & similarity.reached(max_overlap, F.col("size")))
        .withColumn("shared", F.coalesce("shared", F.array()))
        .withColumn("own", F.size("added") + F.size("lacking") - F.size("shared"))
        .select("circle", "component", "member.doc_id", "size", "own", "shared")
    )


def _settled(
    members: DataFrame, similarity: MinHashConfig, block_size: int
) -> DataFrame:
    """Find edges between components by comparing each group's blocks pairwise.

    The primary component, whose id is the group id, gets its own blocks. These never need to be
    compared with each other.
    """

    def find_block_pair_edges(block_pair: pa.Table) -> pa.Table:
        before = block_pair["component"].to_numpy()
        after = _merge_components(block_pair, similarity)
        edges = np.unique(np.column_stack([before, after])[before != after], axis=0)
        return pa.table({"node": edges[:, 0], "parent": edges[:, 1]})

    is_primary = F.col("component") == F.col("circle")
    weight = F.greatest(F.size("shared"), F.lit(_LEAST_DIFFERENCES))
    block_counts = (
        F.ceil(F.sum(F.when(condition, weight).otherwise(0)) / block_size).alias(name)
        for name, condition in (("n_outer", ~is_primary), ("n_inner", is_primary))
    )
    n_outer = F.col("n_outer")
    n_inner = F.greatest("n_inner", F.lit(1))
    doc_hash = F.xxhash64("doc_id")
    block = F.when(is_primary, n_outer + F.pmod(doc_hash, n_inner)).otherwise(
        F.pmod(doc_hash, n_outer)
    )
    other_blocks = F.sequence(
        F.lit(0), F.when(is_primary, n_outer).otherwise(n_outer + n_inner) - 1
    )
    block_pairs = (
        with_group_aggregates(members, ["circle"], *block_counts, having=n_outer > 0)
        .withColumn("other", F.explode(other_blocks))
        .filter(block != F.col("other"))
        .withColumns(
            {"low": F.least(block, "other"), "high": F.greatest(block, "other")}
        )
        .select("circle", "low", "high", "component", "size", "own", "shared")
    )
    # Block pairs are small but compute-heavy, so their partitions must not be coalesced by size.
    num_partitions = int(members.sparkSession.conf.get(SHUFFLE_PARTITIONS_KEY))
    pair_keys = ["circle", "low", "high"]
    return (
        block_pairs.repartition(num_partitions, *pair_keys)
        .groupBy(*pair_keys)
        .applyInArrow(find_block_pair_edges, EDGE_SCHEMA)
    )


def _merge_components(block_pair: pa.Table, similarity: MinHashConfig) -> np.ndarray:
    """Return each member's component id after merging the components of all similar members.

    Each member is used as a pivot, in ascending order of diff count. Members already in the first
    pivot's component are skipped, since all other members are compared with them anyway.
    """
    components = block_pair["component"].to_numpy().copy()
    sizes = block_pair["size"].to_numpy()
    rows, codes = _rebase_diffs_on_majority(block_pair["shared"].combine_chunks())
    row_offsets = lengths_to_offsets(np.bincount(rows, minlength=len(sizes)))
    postings = rows[np.argsort(codes)]
    code_offsets = lengths_to_offsets(np.bincount(codes))
    diff_counts = block_pair["own"].to_numpy() + np.diff(row_offsets)
    first, *remaining = np.argsort(diff_counts, kind="stable")
    for pivot in (first, *remaining):
        if pivot != first and components[pivot] == components[first]:
            continue
        pivot_codes = codes[row_offsets[pivot] : row_offsets[pivot + 1]]
        overlaps = np.bincount(
            take_rows(postings, code_offsets, pivot_codes)[0], minlength=len(sizes)
        )
        distances = diff_counts + diff_counts[pivot] - 2 * overlaps
        totals = sizes + sizes[pivot]
        to_merge = components[
            similarity.reached(totals - distances, totals + distances)
        ]
        if (to_merge != components[pivot]).any():
            to_merge = np.append(to_merge, components[pivot])
            components[np.isin(components, to_merge)] = to_merge.min()
    return components


def _rebase_diffs_on_majority(shared_diffs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and dictionary code of every diff, sorted by row.

    A diff present in most rows is inverted: it is recorded for the rows that lack it instead. This
    preserves all pairwise distances and leaves far fewer diffs to count.
    """
    rows = pc.list_parent_indices(shared_diffs).to_numpy()
    codes = shared_diffs.flatten().dictionary_encode().indices.to_numpy()
    is_majority_code = 2 * np.bincount(codes) > len(shared_diffs)
    majority_mask = is_majority_code[codes]
    is_missing = np.ones((len(shared_diffs), is_majority_code.sum()), bool)
    is_missing[
        rows[majority_mask], lengths_to_offsets(is_majority_code)[codes[majority_mask]]
    ] = False
    missing_rows, missing_cols = np.nonzero(is_missing)
    rows = np.append(rows[~majority_mask], missing_rows)
    order = np.argsort(rows, kind="stable")
    return (
        rows[order],
        np.append(
            codes[~majority_mask], np.flatnonzero(is_majority_code)[missing_cols]
        )[order],
    )
