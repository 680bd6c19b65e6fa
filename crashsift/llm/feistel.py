"""A keyed Feistel permutation of bounded integers, as a Spark SQL expression."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 10


def bounded_field(value: Column, low: Column | int, size: Column | int) -> Column:
    """Build a struct holding an integer and its allowed range, ``[low, low + size)``."""
    parts = {"value": value, "low": low, "size": size}
    return F.struct(
        *(F.lit(part).cast("int").alias(name) for name, part in parts.items())
    )


def permute(
    fields: Column, key: Column, tweak: Column, *, inverse: bool = False
) -> Column:
    """Map an array of `bounded_field` values bijectively to values within the same ranges.

    The fields at even and odd indices form the two halves of the network. Each round computes the
    SHA-256 of the key, the tweak and one half, and uses it to shift every field of the other half
    within its own range. All results are therefore in range, and no cycle walking is needed.
    """
    rounds = range(ROUNDS)[::-1] if inverse else range(ROUNDS)
    direction = -1 if inverse else 1

    def apply_round(values: Column, round_number: Column) -> Column:
        def is_fixed(index: Column) -> Column:
            return (index + round_number) % 2 == 0

        def shift_field(digest: Column, value: Column, index: Column) -> Column:
            low = fields[index]["low"]
            size = fields[index]["size"]
            shift = F.pmod(F.xxhash64(digest, index), size).cast("int") * direction
            return F.when(is_fixed(index), value).otherwise(
                low + F.pmod(value - low + shift, size)
            )

        fixed_half = F.filter(values, lambda _, index: is_fixed(index)).cast(
            "array<string>"
        )
        round_params = (F.size(values).cast("string"), round_number.cast("string"))
        return once(
            F.sha2(F.concat_ws("|", key, tweak, *round_params, fixed_half), 256),
            lambda digest: F.transform(
                values, lambda value, index: shift_field(digest, value, index)
            ),
        )

    initial_values = F.transform(fields, lambda field: field["value"]).cast(
        "array<int>"
    )
    return F.aggregate(F.lit(list(rounds)), initial_values, apply_round)


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once; in a lambda Spark would recompute it."""
    return F.transform(F.array(value), lambda computed: func(computed))[0]
