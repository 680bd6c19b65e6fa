"""Remove boilerplate lines that appear on many sites, using only Spark SQL functions.

Navigation, cookie notices and footers appear on many sites, whereas a site's own text may repeat
within that site, so lines are classified by their distinct site count. Each task builds a
HyperLogLog sketch of sites per line hash, and the aggregation merges them: even a line on a third
of all pages costs only one sketch per task. Exact counts are computed only for lines whose estimate
is near the threshold.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashsift.llm.skew import salt_bitmask, replicate_per_salt, add_salt
from crashsift.llm.tables import (
    hint_shuffle_hash,
    pack_other_columns,
    row_key,
    materialize,
    unpack_other_columns,
)

MIN_SITES = 5
# A sketch has 2 ** SKETCH_BITS registers, and is stored as a short list at low cardinality.
SKETCH_BITS = 10
# Estimates within this many standard errors of the threshold are recounted exactly.
_STANDARD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    site: str | Column = "source",
    *,
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
    spare_mirrors: bool = False,
) -> DataFrame:
    """Remove from ``text`` every line that appears on at least ``min_sites`` distinct sites.

    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns.
    Remaining lines keep their order and content. With ``spare_mirrors``, a document that would lose
    all its lines is treated as a mirrored page and left unchanged, so that document deduplication
    can keep one copy of it.

    Returns every row with its other columns, followed by ``text``, ``n_lines`` (non-blank lines
    before removal) and ``n_removed``; input columns with these names are replaced.

    Blank lines and null texts are preserved, and long texts are not truncated. A null site is not
    counted, but its documents are still cleaned. Rows with a null or duplicate ``doc_id`` are each
    cleaned, and duplicates do not increase the site count. Empty input returns no rows.
    """
    occurrences = materialize(explode_lines(docs, site))
    boilerplate = materialize(
        find_boilerplate_lines(occurrences, min_sites, sketch_bits)
    )
    removals = (
        occurrences.join(
            replicate_per_salt(boilerplate), ["line_hash", "salt"], "left_semi"
        )
        .groupBy("key")
        .agg(F.collect_set("line_number").alias("removed"))
    )
    keyed_docs = docs.select(
        pack_other_columns(docs, "text", "n_lines", "n_removed"),
        row_key().alias("key"),
        "text",
    )
    lines = F.col("lines")
    removed = F.coalesce("removed", F.array())
    with_line_counts = (
        keyed_docs.join(hint_shuffle_hash(materialize(removals)), "key", "left")
        .withColumn("lines", _split_lines())
        .withColumn(
            "n_lines",
            F.array_size(F.filter(lines, lambda line: _trim_line(line) != "")),
        )
    )
    if spare_mirrors:
        removed = F.when(F.size(removed) < F.col("n_lines"), removed).otherwise(
            F.array()
        )
    retained = F.array_except(F.sequence(F.lit(0), F.array_size(lines) - 1), removed)
    cleaned = with_line_counts.select(
        "others",
        F.array_join(F.transform(retained, lambda index: lines[index]), "\n").alias(
            "text"
        ),
        F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
        F.size(removed).cast("long").alias("n_removed"),
    )
    return unpack_other_columns(cleaned)


def explode_lines(docs: DataFrame, site: str | Column = "source") -> DataFrame:
    """Return one row per non-blank line, salted with `add_salt`.

    Each row has ``key``, ``site``, ``line_number`` and ``line_hash``.
    """
    site = F.col(site) if isinstance(site, str) else site
    lines = docs.select(
        row_key().alias("key"),
        site.cast("string").alias("site"),
        _split_lines().alias("lines"),
    ).select("key", "site", F.posexplode_outer("lines").alias("line_number", "line"))
    line = _trim_line(F.col("line"))
    hashed = lines.filter(line != "").withColumn("line_hash", F.xxhash64(line))
    return add_salt(hashed.drop("line"), "key")


def find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int = MIN_SITES, sketch_bits: int = SKETCH_BITS
) -> DataFrame:
    """Return each ``line_hash`` from `explode_lines` that appears on at least ``min_sites`` sites.

    ``sites`` is the distinct site count, ``exact`` is false where that count is an estimate, and
    ``salts`` is the salt bitmask for joining back to the occurrences.
    """
    if min_sites < 2:
        raise ValueError("a line on fewer than two sites has not spread")
    margin = min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    # Hash the sites first, because sketches ignore empty strings.
    sketch = F.hll_sketch_agg(
        F.when(F.isnotnull("site"), F.xxhash64("site")), sketch_bits
    )
    estimates = materialize(
        occurrences.groupBy("line_hash")
        .agg(F.hll_sketch_estimate(sketch).alias("sites"), salt_bitmask())
        .filter(F.col("sites") >= math.floor(min_sites - margin))
    )
    is_above_margin = F.col("sites") > math.ceil(min_sites + margin)
    exact_counts = (
        occurrences.join(
            replicate_per_salt(estimates.filter(~is_above_margin)),
            ["line_hash", "salt"],
            "left_semi",
        )
        .groupBy("line_hash")
        .agg(F.count_distinct("site").alias("sites"), salt_bitmask())
        .filter(F.col("sites") >= min_sites)
    )
    return exact_counts.withColumn("exact", F.lit(True)).unionByName(
        estimates.filter(is_above_margin).withColumn("exact", F.lit(False))
    )


def _split_lines() -> Column:
    return F.split(F.col("text").cast("string"), "\n")


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r"))
