"""Salted joins that attach group aggregates to rows without sending a skewed key to a single task.

Each row is assigned one of 64 salts. The aggregation records which salts occur in each group, and
the group's aggregates are replicated only for those, so the many small groups add no extra cost.
Joining on key and salt also lets Spark split any partition that is still too large.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashsift.llm.tables import hint_shuffle_hash

_NUM_SALTS = 64


def add_salt(df: DataFrame, by: str) -> DataFrame:
    """Add a deterministic ``salt`` column computed from a hash of the column ``by``."""
    return df.withColumn("salt", F.pmod(F.xxhash64(by), _NUM_SALTS).cast("int"))


def salt_bitmask() -> Column:
    """Aggregate a group's ``salt`` values into a bitmask named ``salts``, with one bit per salt."""
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), "salt")).alias(
        "salts"
    )


def replicate_per_salt(groups: DataFrame) -> DataFrame:
    """Replicate each group's row once for every ``salt`` set in its `salt_bitmask`."""
    exploded = groups.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(_NUM_SALTS - 1)))
    )
    return hint_shuffle_hash(
        exploded.filter(F.bit_get("salts", "salt") == 1).drop("salts")
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    *agg_exprs: Column,
    having: Column | str = "true"
) -> DataFrame:
    """Add group aggregates to each row, keeping groups that satisfy ``having``. Requires ``doc_id``."""
    df = add_salt(df, "doc_id")
    groups = df.groupBy(*keys).agg(salt_bitmask(), *agg_exprs).filter(having)
    return df.join(replicate_per_salt(groups), [*keys, "salt"]).drop("salt")


def join_salted(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], by: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join ``df`` to a ``lookup`` table, using salting to handle skewed join keys."""
    df = add_salt(df, by)
    lookup_with_salts = (
        df.groupBy(*keys).agg(salt_bitmask()).join(lookup, list(keys), how)
    )
    return df.join(replicate_per_salt(lookup_with_salts), [*keys, "salt"]).drop("salt")
