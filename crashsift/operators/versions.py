"""Deduplication of reports to the latest version per report ID.

Feed messages take precedence over archive rows. Messages are ranked by latest ``sent_at``, then
highest ``message_id``; archive rows by highest ``row_id``. This sort key is stored with each version
as ``precedence``, so versions can be re-merged, incrementally or in any order, with the same result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashsift.operators.selection import require_columns
from crashsift.operators.validation import filter_valid_rows, with_validation_error
from crashsift.rules import DEFAULT_RULES, StudyRules

REPORT_ID = "incidentdetails_id"
REPORT_VALUE_COLUMNS = ("occurred_at", "severity", "x", "y", "collision_type")


def archive_versions(
    reports: DataFrame, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Build versions from the archive rows that have a report ID and pass validation."""
    null_sent_at = F.lit(None).cast("timestamp_ntz")
    return _build_versions(
        reports, from_feed=False, sent_at=null_sent_at, serial="row_id", rules=rules
    )


def feed_versions(feed_df: DataFrame, rules: StudyRules = DEFAULT_RULES) -> DataFrame:
    """Build versions from the feed messages that have a report ID and pass validation."""
    sent_at = F.col("sent_at")
    return _build_versions(
        feed_df, from_feed=True, sent_at=sent_at, serial="message_id", rules=rules
    )


def get_rejected_messages(
    feed_df: DataFrame, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Return distinct rejected messages; ``fault`` is the error code or ``missing_identifier``."""
    reason = F.coalesce("fault", F.when(F.isnull(REPORT_ID), "missing_identifier"))
    validated_df = with_validation_error(feed_df, rules).withColumn("fault", reason)
    return validated_df.filter(F.isnotnull("fault")).distinct()


def get_latest_versions(versions_df: DataFrame) -> DataFrame:
    """Return the latest version of each report. Each task shuffles only one row per report."""
    return (
        versions_df.groupBy(REPORT_ID)
        .agg(
            F.bool_or("archived").alias("archived"),
            F.max(_version_struct()).alias("winner"),
        )
        .select(REPORT_ID, "archived", "winner.*")
    )


def get_changed_versions(current_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Return the merged rows that upserting ``updates_df`` into ``current_df`` inserts or updates.

    ``formerly`` is the report's previous accident time in ``current_df``. Both sides have one row
    per report, so the join cannot be skewed.
    """
    old_df = current_df.select(
        REPORT_ID,
        F.col("archived").alias("was_archived"),
        _version_struct().alias("old"),
    )
    new_df = updates_df.select(REPORT_ID, "archived", _version_struct().alias("new"))
    is_newer = F.isnull("old") | (F.col("new") > F.col("old"))
    return (
        new_df.join(old_df, REPORT_ID, "left")
        .filter(is_newer | (F.col("archived") & ~F.col("was_archived")))
        .withColumn("winner", F.greatest("old", "new"))
        .withColumn("archived", F.greatest("archived", "was_archived"))
        .select(
            REPORT_ID,
            "archived",
            "winner.*",
            F.col("old.occurred_at").alias("formerly"),
        )
    )


def with_upsert_outcome(current_df: DataFrame) -> DataFrame:
    """Add ``outcome``: whether the feed has ``kept``, ``updated`` or ``inserted`` a report."""
    feed_outcome = F.when(F.col("archived"), "updated").otherwise("inserted")
    outcome = F.when(F.col("precedence.from_feed"), feed_outcome).otherwise("kept")
    return current_df.withColumn("outcome", outcome)


def _version_struct() -> Column:
    return F.struct("precedence", *REPORT_VALUE_COLUMNS)


def _build_versions(
    df: DataFrame, *, from_feed: bool, sent_at: Column, serial: str, rules: StudyRules
) -> DataFrame:
    require_columns(df, [REPORT_ID, serial])
    precedence = F.struct(
        F.lit(from_feed).alias("from_feed"),
        sent_at.alias("sent_at"),
        F.col(serial).alias("serial"),
    )
    return filter_valid_rows(df.filter(F.isnotnull(REPORT_ID)), rules).select(
        REPORT_ID,
        F.lit(not from_feed).alias("archived"),
        precedence.alias("precedence"),
        *REPORT_VALUE_COLUMNS,
    )
