"""Random splits, folds and samples of exact size.

Rows are ranked by a seeded hash of their ID and split at exact ranks. Once the boundary keys are
known, the split assignment is a row-level expression. The table is therefore never sorted or
shuffled, and the result does not depend on row order or file layout. IDs must be unique.

Finding the boundary keys takes a few passes, so cache the IDs beforehand.
"""

from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashsift.errors import InputError
from crashsift.functions.values import (
    first_match,
    level_at,
    encode_ordinal,
    shuffle_key,
)
from crashsift.operators.ranking import OrderStatistics
from crashsift.rules import COLLISION_TYPES, SEED

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
NUM_FOLDS = 5

_LOWEST_KEY, _HIGHEST_KEY = -(2**63), 2**63 - 1


@dataclass(frozen=True)
class SplitAssignment:
    """An expression that assigns each row to a split, with the row count of each split."""

    name: str
    sizes: Mapping[Hashable, int]
    part: Column

    def apply(self, df: DataFrame) -> DataFrame:
        """Add the split column ``name`` to the rows that the assignment was computed for."""
        return df.withColumn(self.name, self.part)


def random_split(
    df: DataFrame,
    *,
    id_column: str = "row_id",
    test_percent: int = 20,
    validation_percent: int = 20,
    seed: int = SEED,
) -> SplitAssignment:
    """Hold out a test set, then a validation set from the remainder; both sizes are rounded up."""
    if not (0 <= test_percent <= 100 and 0 <= validation_percent <= 100):
        raise InputError(
            "the shares of test and validation rows must lie within 0..100 percent"
        )
    key = shuffle_key(id_column, seed, "split")
    order_stats = _key_order_statistics(df, key, F.lit("all"), ["all"])
    total = order_stats.sizes["all"]
    num_test = _ceil_percent(total, test_percent)
    num_validation = _ceil_percent(total - num_test, validation_percent)
    sizes = {
        TEST: num_test,
        VALIDATION: num_validation,
        TRAIN: total - num_test - num_validation,
    }
    (boundaries,) = _split_boundaries(order_stats, {"all": list(sizes.values())})
    return SplitAssignment(
        "split", sizes, _split_for_key(key, F.lit(boundaries), list(sizes))
    )


def assign_stratified_folds(
    df: DataFrame,
    label_column: str = "collision_type",
    classes: Sequence = COLLISION_TYPES,
    *,
    folds: int = NUM_FOLDS,
    id_column: str = "row_id",
    seed: int = SEED,
) -> SplitAssignment:
    """Assign rows to folds 1..``folds`` whose sizes differ by at most one, overall and per class.

    Rows with a label outside ``classes`` get no fold.
    """
    if folds < 2:
        raise InputError("cross-validation needs at least two folds")
    key = shuffle_key(id_column, seed, "fold")
    order_stats = _key_order_statistics(df, key, F.col(label_column), classes)
    quotas, num_assigned = {}, 0
    for label, size in order_stats.sizes.items():
        # Continue the round-robin from the previous class to balance the overall fold sizes.
        offsets = [(fold - num_assigned) % folds for fold in range(folds)]
        quotas[label] = [len(range(offset, size, folds)) for offset in offsets]
        num_assigned += size
    boundaries = level_at(
        encode_ordinal(label_column, classes) - 1,
        _split_boundaries(order_stats, quotas),
    )
    sizes = dict(enumerate(map(sum, zip(*quotas.values(), strict=True)), 1))
    return SplitAssignment("fold", sizes, _split_for_key(key, boundaries, list(sizes)))


def balanced_replication_counts(
    df: DataFrame,
    label_column: str,
    classes: Sequence,
    target_size_fn: Callable[[Iterable[int]], int],
    *,
    id_column: str = "row_id",
    seed: int = SEED,
) -> Column:
    """Return per-row replication counts that resample every non-empty class to the same size.

    ``target_size_fn`` computes that size from the non-empty class sizes. All rows of a class get
    the same count, except for a random subset that gets one extra copy.
    """
    key = shuffle_key(id_column, seed, "resample")
    order_stats = _key_order_statistics(df, key, F.col(label_column), classes)
    target_size = target_size_fn(
        [size for size in order_stats.sizes.values() if size] or [0]
    )
    replication = {
        label: divmod(target_size, size) if size else (0, 0)
        for label, size in order_stats.sizes.items()
    }
    boundaries = _split_boundaries(
        order_stats,
        {label: [remainder] for label, (_, remainder) in replication.items()},
    )
    class_index = encode_ordinal(label_column, classes) - 1
    extra_copy = F.when(
        key <= F.get(level_at(class_index, boundaries), 0), 1
    ).otherwise(0)
    return (
        level_at(class_index, [copies for copies, _ in replication.values()]).cast(
            "long"
        )
        + extra_copy
    )


def sample_fraction(
    df: DataFrame, fraction: float, *, id_column: str = "row_id", seed: int = SEED
) -> DataFrame:
    """Sample about ``fraction`` of the rows. Unlike ``sample``, this is independent of partitioning."""
    if fraction >= 1:
        return df
    return df.filter(
        shuffle_key(id_column, seed, "sample") < _LOWEST_KEY + int(fraction * 2**64)
    )


def sample_exact(
    df: DataFrame, size: int, *, id_column: str = "row_id", seed: int = SEED
) -> DataFrame:
    """Return a uniform sample of exactly ``size`` rows, or all rows if there are fewer.

    A pre-filter keeps well over twice the required number of rows, so the final sort stays
    small regardless of the number of upstream tasks.
    """
    fraction = (2 * size + 200) / max(df.count(), 1)
    candidates_df = sample_fraction(df, fraction, id_column=id_column, seed=seed)
    return candidates_df.orderBy(shuffle_key(id_column, seed, "sample")).limit(size)


def _ceil_percent(count: int, percent: int) -> int:
    return (count * percent + 99) // 100


def _key_order_statistics(
    df: DataFrame, key: Column, group: Column, groups: Sequence
) -> OrderStatistics:
    keys_df = df.select(key.alias("key"), group.alias("group"))
    return OrderStatistics(
        keys_df, "key", "group", dict.fromkeys(groups, (_LOWEST_KEY, _HIGHEST_KEY))
    )


def _split_boundaries(
    order_stats: OrderStatistics, quotas: Mapping[Hashable, list[int]]
) -> list[list]:
    """Return each split's inclusive upper boundary key, by group; None for leading empty splits."""
    last_ranks = {
        group: [end - 1 for end in accumulate(quotas[group])] for group in quotas
    }
    keys = order_stats.at(
        (group, rank) for group in quotas for rank in last_ranks[group] if rank >= 0
    )
    return [[keys.get((group, rank)) for rank in last_ranks[group]] for group in quotas]


def _split_for_key(key: Column, boundaries: Column, splits: Sequence) -> Column:
    return first_match(
        (key <= F.get(boundaries, i), split) for i, split in enumerate(splits)
    )
