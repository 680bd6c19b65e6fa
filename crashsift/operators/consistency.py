"""Cross-field consistency checks for reports whose individual values pass validation."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashsift.functions.times import (
    parse_validated_timestamp,
    is_standard_timestamp,
    parse_standard_timestamp,
)
from crashsift.operators.selection import require_columns
from crashsift.rules import ROAD_USERS, SEVERITIES, UTC_OFFSET_HOURS

_CASUALTY_TYPES = ("killed", "injured")


def find_casualty_conflicts(reports: DataFrame) -> DataFrame:
    """Return reports whose casualty counts do not match their totals or their severity.

    Adds ``implied_severity`` and ``conflicts``, an array of the inconsistent column names. Null
    counts and unknown severities are not treated as conflicts.
    """
    count_columns = [
        f"{casualty_type}_{group}"
        for casualty_type in _CASUALTY_TYPES
        for group in (*ROAD_USERS, "total")
    ]
    require_columns(reports, ["severity", *count_columns])
    killed = F.col("killed_total")
    injured = F.col("injured_total")
    severity = F.col("severity")
    implied_severity = (
        F.when(killed > 0, "Fatal")
        .when((killed == 0) & (injured > 0), "Injury")
        .when((killed == 0) & (injured == 0), "Property")
    )
    conflicts = F.array(
        F.when(killed != _sum_over_road_users("killed"), "killed_total"),
        F.when(injured != _sum_over_road_users("injured"), "injured_total"),
        F.when(severity.isin(*SEVERITIES) & (severity != implied_severity), "severity"),
    )
    new_columns = {
        "implied_severity": implied_severity,
        "conflicts": F.array_compact(conflicts),
    }
    return reports.withColumns(new_columns).filter(F.size("conflicts") > 0)


def find_timestamp_conflicts(
    reports: DataFrame, utc_offset_hours: float = UTC_OFFSET_HOURS
) -> DataFrame:
    """Return reports whose standard-format local timestamp does not match their UTC date and time.

    Adds ``expected_utc``, a string derived from the local timestamp, and ``seconds_off``, the
    reported minus the expected UTC time (null if the reported time is missing or unparseable).
    """
    require_columns(reports, ["datetime_pst", "date_utc", "time_utc"])
    offset = F.make_dt_interval(mins=F.lit(round(60 * utc_offset_hours)))
    expected_utc = parse_validated_timestamp("datetime_pst") - offset
    reported_utc = parse_standard_timestamp(
        F.concat("date_utc", F.lit(" "), "time_utc")
    )
    return (
        reports.filter(is_standard_timestamp("datetime_pst"))
        .withColumn("expected_utc", expected_utc.cast("string"))
        .withColumn("seconds_off", (reported_utc - expected_utc).cast("long"))
        .filter(~F.col("seconds_off").eqNullSafe(0))
    )


def _sum_over_road_users(casualty_type: str) -> Column:
    return reduce(
        add, (F.col(f"{casualty_type}_{group}").cast("long") for group in ROAD_USERS)
    )
