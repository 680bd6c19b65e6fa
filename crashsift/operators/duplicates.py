"""Duplicate row detection. Comparisons are null-safe, NaN counts as null, and 0.0 equals -0.0."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashsift.operators.selection import (
    column_named,
    floating_columns,
    nan_as_null,
    select_required,
)

# One salt per bit of a long, so a group's salts can be aggregated into a fixed-size bitmask.
_SALTS = 64

# Maximum number of copies of one row that a task generates per batch.
COPIES_PER_RUN = 10_000


def count_duplicates(
    df: DataFrame, columns: Sequence[str], *, by_digest: bool = False
) -> DataFrame:
    """Count duplicate groups on ``columns``, their rows, and the rows beyond each group's first.

    Returns a single row. ``by_digest`` compares SHA-256 digests of the values. Use it for wide
    rows to shuffle 32 bytes per row instead of the whole table.
    """
    selected_df = select_required(df, columns)
    group_keys = [_row_digest(selected_df)] if by_digest else map(column_named, columns)
    group_size = F.col("group_size")
    return (
        selected_df.groupBy(*group_keys)
        .agg(F.count("*").alias("group_size"))
        .filter(group_size > 1)
        .agg(
            F.count("*").alias("repeated_groups"),
            F.zeroifnull(F.sum(group_size)).alias("member_rows"),
            F.zeroifnull(F.sum(group_size - 1)).alias("extra_rows"),
        )
    )


def find_duplicate_rows(
    df: DataFrame, columns: Sequence[str], id_column: str = "row_id"
) -> DataFrame:
    """Return all rows duplicated on ``columns``, with ``group_size`` and the group's minimum ID.

    Group sizes are aggregated with map-side combine and joined back on a salted key, so skewed
    groups are spread across many tasks. Each group is replicated only for the salts its rows use,
    which keeps the small side of the join no larger than the result.
    """
    first_id_column = f"first_{id_column}"
    salted_df = nan_as_null(df).withColumn(
        "salt", F.pmod(F.xxhash64(id_column), _SALTS).cast("int")
    )
    salt_bit = F.call_function("shiftleft", F.lit(1).cast("long"), "salt")
    all_salts = F.sequence(F.lit(0), F.lit(_SALTS - 1))
    used_salts = F.filter(all_salts, lambda salt: F.bit_get("salt_bits", salt) == 1)
    groups_df = (
        salted_df.groupBy(*columns)
        .agg(
            F.count("*").alias("group_size"),
            F.min(id_column).alias(first_id_column),
            F.bit_or(salt_bit).alias("salt_bits"),
        )
        .filter(F.col("group_size") > 1)
        .withColumn("salt", F.explode(used_salts))
    )
    join_conditions = [
        F.equal_null(f"member.{name}", f"group.{name}") for name in (*columns, "salt")
    ]
    return (
        salted_df.alias("member")
        .join(groups_df.alias("group"), join_conditions)
        .select("member.*", "group_size", first_id_column)
        .drop("salt")
    )


def replicate_rows(df: DataFrame, count: Column) -> DataFrame:
    """Replicate each row ``count`` times, adding a zero-based ``copy`` index.

    Rows with very large counts are replicated across many tasks; other rows are not shuffled.
    """
    batch_start = F.col("first_copy")
    batch_starts = F.explode(F.sequence(F.lit(0), count - 1, F.lit(COPIES_PER_RUN)))
    batches_df = df.filter(count > 0).withColumn("first_copy", batch_starts)
    batches_df = batches_df.filter(batch_start == 0).union(
        batches_df.filter(batch_start > 0).repartition(*batches_df.columns)
    )
    copy_indices = F.explode(
        F.sequence(batch_start, F.least(batch_start + COPIES_PER_RUN, count) - 1)
    )
    return batches_df.withColumn("copy", copy_indices).drop("first_copy")


def _row_digest(df: DataFrame) -> Column:
    # Adding zero normalizes -0.0 to 0.0.
    normalized_floats = {
        name: column_named(name) + 0.0 for name in floating_columns(df)
    }
    values = (normalized_floats.get(name, column_named(name)) for name in df.columns)
    fields = (value.alias(str(position)) for position, value in enumerate(values))
    return F.unhex(F.sha2(F.to_json(F.struct(*fields)), 256))
