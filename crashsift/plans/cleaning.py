"""Jobs that clean raw accident reports into study tables."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crashsift.errors import ValidationError
from crashsift.functions.addresses import is_non_blank, standardize_address
from crashsift.functions.free_form_times import (
    parse_free_form_timestamp,
    detect_timestamp_format,
)
from crashsift.functions.times import is_standard_timestamp, parse_standard_timestamp
from crashsift.functions.values import encode_ordinal
from crashsift.operators import validation, versions
from crashsift.operators.selection import select_required, exclude_label
from crashsift.operators.versions import REPORT_ID, REPORT_VALUE_COLUMNS
from crashsift.plans.inputs import CLEAN_COLUMNS
from crashsift.rules import DEFAULT_RULES, SEVERITIES, STUDY_COLUMNS, StudyRules
from crashsift.session import cached, run_concurrently, create_small_dataframe
from crashsift.sources.editions import RETAINED_SNAPSHOTS, SnapshotTable
from crashsift.sources.exports import read_export
from crashsift.sources.outputs import OutputFolder
from crashsift.sources.tables import (
    repartition_table,
    is_export,
    read_reports,
    read_table,
    table_path,
)

_TIME_FIELDS = ("occurred_at", "year", "hour", "time_bin")


def clean_accidents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Build the study table: validate reports, derive the hour and drop unstated collision types.

    Writes ``clean_accidents``, ``rejected_accidents`` and ``cleaning_report`` (counts of rows read,
    rejected, unstated and kept), plus ``overlong_records`` for a CSV export. With ``strict``, the
    first failed check raises and nothing is written.
    """
    if is_export(data_dir):
        raw_df, overlong_df = read_export(spark, str(data_dir))
        if strict and (malformed_count := overlong_df.count()):
            raise ValidationError("malformed", malformed_count, [])
        tables = {"overlong_records": overlong_df}
    else:
        raw_df, tables = read_reports(spark, data_dir), {}
    reports_df = select_required(raw_df, ["row_id", *STUDY_COLUMNS])
    if strict:
        validation.require_valid(reports_df, rules)
    observation = Observation()
    validated_df = validation.with_validation_error(reports_df, rules)
    validated_df = validated_df.observe(observation, *validation.cleaning_counts(rules))
    tables["rejected_accidents"] = validated_df.filter(F.isnotnull("fault"))
    clean_df = validation.clean_rows(reports_df, rules)
    tables["clean_accidents"] = clean_df.select("row_id", *CLEAN_COLUMNS)
    output = OutputFolder(spark, output_dir, "clean_accidents")
    clean_df = output.write_all(tables)["clean_accidents"]
    schema = ", ".join(f"{name} bigint" for name in observation.get)
    output.write(
        "cleaning_report", create_small_dataframe(spark, [observation.get], schema)
    )
    return clean_df


def rejected_accidents(
    spark: SparkSession, data_dir: str, *, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Return each invalid report with its first validation error, so it can be fixed upstream."""
    invalid_df = validation.faulty_rows(_read_study_columns(spark, data_dir), rules)
    return invalid_df.select("row_id", "fault", *STUDY_COLUMNS)


def known_collision_rows(
    spark: SparkSession, data_dir: str, *, rules: StudyRules = DEFAULT_RULES
) -> DataFrame:
    """Select the study columns, dropping only reports whose collision type is labeled unstated."""
    return exclude_label(_read_study_columns(spark, data_dir), label=rules.unstated)


def parse_accident_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse local accident timestamps in standard formats and derive year, hour and time bin."""
    reports_df = select_required(
        read_reports(spark, data_dir), ["row_id", "datetime_pst"]
    )
    status = (
        F.when(F.isnull("datetime_pst"), "missing")
        .when(F.isnull("occurred_at"), "unparseable")
        .otherwise("parsed")
    )
    parsed_df = validation.with_time_fields(
        reports_df, parse_standard_timestamp("datetime_pst")
    )
    return parsed_df.select("row_id", status.alias("status"), *_TIME_FIELDS)


def parse_free_form_times(
    spark: SparkSession, data_dir: str, *, tasks: int | None = None
) -> DataFrame:
    """Parse accident timestamps in non-standard formats, such as those with month names.

    Returns one row per report. ``status`` is ``standard``, ``recovered``, ``unparseable`` or
    ``missing``; ``layout`` is the date field order used to parse a recovered value. Set ``tasks``
    to repartition the input when it has too few files to use all cores.
    """
    raw_df = repartition_table(read_reports(spark, data_dir), tasks)
    reports_df = select_required(raw_df, ["row_id", "datetime_pst"])
    status = (
        F.when(F.isnull("datetime_pst"), "missing")
        .when(F.isnull("occurred_at"), "unparseable")
        .when(is_standard_timestamp("datetime_pst"), "standard")
        .otherwise("recovered")
    )
    layout = F.when(
        F.col("status") == "recovered", detect_timestamp_format("datetime_pst")
    )
    return (
        validation.with_time_fields(
            reports_df, parse_free_form_timestamp("datetime_pst")
        )
        .withColumn("status", status)
        .select(
            "row_id", "datetime_pst", "status", layout.alias("layout"), *_TIME_FIELDS
        )
    )


def clean_address_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tasks: int | None = None,
) -> DataFrame:
    """Build the address study table: standardized address, hour, time bin and ordinal severity.

    Reports without an address are dropped; nothing else is validated. Writes ``address_records``.
    Set ``tasks`` to repartition the input when it has too few files to use all cores.
    """
    raw_df = repartition_table(read_reports(spark, data_dir), tasks)
    reports_df = select_required(raw_df, ["row_id", "address", *STUDY_COLUMNS])
    with_address_df = reports_df.filter(is_non_blank("address"))
    records_df = validation.with_time_fields(
        with_address_df, parse_standard_timestamp("datetime_pst")
    ).select(
        "row_id",
        standardize_address("address").alias("address"),
        "hour",
        "time_bin",
        encode_ordinal("severity", SEVERITIES).alias("severity_num"),
        "x",
        "y",
        "collision_type",
    )
    output = OutputFolder(spark, output_dir, "clean_address_records")
    return output.write("address_records", records_df)


def upsert_accident_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    keep_editions: int = RETAINED_SNAPSHOTS,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert new and corrected reports and return the latest version of each report.

    Each run merges the archive and then the feed into ``current_reports``. Only changed year
    partitions are rewritten, alongside the last ``keep_editions`` snapshots, so an interrupted run
    cannot corrupt the table and reprocessing the same input is a no-op. Messages that fail
    validation or have no identifier go to ``quarantined_messages``.
    """
    output = OutputFolder(spark, output_dir, "upsert_accident_reports")
    table = SnapshotTable(
        spark, table_path(output.path, "current_reports"), keep_editions
    )
    archive_df = versions.archive_versions(read_reports(spark, data_dir), rules)
    feed_df = read_table(spark, data_dir, "report_feed")

    def merge_reports() -> None:
        for incoming_df in (archive_df, versions.feed_versions(feed_df, rules)):
            _upsert_reports(table, versions.get_latest_versions(incoming_df))

    def quarantine_messages() -> None:
        output.write(
            "quarantined_messages", versions.get_rejected_messages(feed_df, rules)
        )

    run_concurrently(spark, [merge_reports, quarantine_messages])
    merged_df = table.read(archive_df.schema)
    return versions.with_upsert_outcome(merged_df).select(
        REPORT_ID, "outcome", *REPORT_VALUE_COLUMNS
    )


def _upsert_reports(table: SnapshotTable, incoming_df: DataFrame) -> None:
    """Upsert reports by rewriting the old and new year partitions of each changed report."""
    year = F.year("occurred_at")
    if not table.folders():
        table.replace_parts(incoming_df, year, [])
        return
    current_df = table.read(incoming_df.schema)
    with cached(versions.get_changed_versions(current_df, incoming_df)) as changed_df:
        affected_years_df = (
            changed_df.select(F.explode(F.array(year, F.year("formerly"))))
            .dropna()
            .distinct()
        )
        years = [affected_year for (affected_year,) in affected_years_df.collect()]
        if years:
            unchanged_df = table.read(incoming_df.schema, years).join(
                changed_df, REPORT_ID, "left_anti"
            )
            table.replace_parts(
                unchanged_df.union(changed_df.drop("formerly")), year, years
            )


def _read_study_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return select_required(read_reports(spark, data_dir), ["row_id", *STUDY_COLUMNS])
