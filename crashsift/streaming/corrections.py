"""Convert a stream of report versions into count deltas using Spark's keyed state."""

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from crashsift.operators.versions import REPORT_ID
from crashsift.streaming.deliveries import deduplicate_within_batches

# Length of two hex-encoded 64-bit integers.
_PRECEDENCE_DIGITS = 32


def count_changes(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Emit count deltas by ``keys`` for each message that becomes its report's latest version.

    The ``accidents`` delta is +1 for the new version's ``keys`` and -1 for the superseded version's.
    Duplicates and older versions are ignored. The state holds one small entry per report, and a
    micro-batch only accesses the entries for the reports it contains.
    """
    # One string that sorts by precedence is much cheaper to pass to Python per report than separate columns.
    precedence = (
        _to_epoch_microseconds(F.col("precedence.sent_at")),
        F.col("precedence.serial"),
    )
    version = F.concat(*map(_to_sortable_hex, precedence), F.to_json(F.struct(*keys)))
    encoded_versions = versions.select(REPORT_ID, version.alias("version"))
    transitions = (
        deduplicate_within_batches(encoded_versions, [REPORT_ID], highest="version")
        .groupBy(REPORT_ID)
        .applyInPandasWithState(
            _update_version_state,
            "move string",
            "version string",
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    group_keys = F.from_json(
        "move", f"array<struct<{versions.select(*keys).schema.toDDL()}>>"
    )
    changes = transitions.select(F.posexplode(group_keys).alias("place", "cell"))
    return changes.select(
        "cell.*", (1 - 2 * F.col("place")).cast("long").alias("accidents")
    )


def _update_version_state(
    _report: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Store the latest version; if its group key changed, yield a JSON array of the new and any old key."""
    (current,) = state.getOption or ("",)
    latest = max(max(batch.to_numpy()[:, -1]) for batch in batches)
    if latest > current:
        state.update((latest,))
        new_key = latest[_PRECEDENCE_DIGITS:]
        old_key = current[_PRECEDENCE_DIGITS:]
        if new_key != old_key:
            yield pd.DataFrame(
                {"move": [f"[{new_key},{old_key}]" if old_key else f"[{new_key}]"]}
            )


def _to_epoch_microseconds(timestamp: Column) -> Column:
    """Convert a wall-clock timestamp to epoch microseconds, regardless of the session time zone."""
    elapsed = timestamp - F.lit("1970-01-01").cast("timestamp_ntz")
    return (elapsed.cast("decimal(19, 6)") * 1_000_000).cast("long")


def _to_sortable_hex(number: Column) -> Column:
    return F.lpad(F.hex(number.bitwiseXOR(-(2**63))), _PRECEDENCE_DIGITS // 2, "0")
