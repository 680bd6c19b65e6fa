"""Ingestion jobs for uploaded CSV exports.

Both jobs are incremental. A run processes the uploads not yet listed in its ledger table, writes
one numbered batch to each output table, and writes the ledger last. An interrupted run is
therefore retried with the same batch ID, which overwrites any partial output.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashsift.functions.values import first_match, level_at, encode_ordinal
from crashsift.operators import validation
from crashsift.operators.validation import ERROR_CODES, LABEL_ERROR_COLUMNS
from crashsift.plans.inputs import CLEAN_COLUMNS
from crashsift.rules import DEFAULT_RULES, STUDY_COLUMNS, StudyRules
from crashsift.session import cached, run_concurrently
from crashsift.sources.exports import EXPORT_COLUMNS, parse_uploads, read_upload_folder
from crashsift.sources.outputs import OutputFolder
from crashsift.sources.tables import repartition_table, read_table

_FILE = ("file_id", "file_name")
_RECORD = ("file_id", "record_no")


def load_accident_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_folder: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Load uploaded CSV exports into one typed accident table, using each file's own header.

    Uploads come from the table ``accident_files`` or, with ``csv_folder``, from the CSV files in
    ``data_dir``. Writes ``loaded_accidents``, ``overlong_records`` (more fields than their header),
    ``refused_files`` (with all their missing study columns) and the ledger ``loaded_uploads``.
    Set ``tasks`` to repartition the uploads when there are too few input files to use all cores.
    """
    batch = _UploadBatch(
        OutputFolder(spark, output_dir, "load_accident_files"), "loaded_uploads"
    )
    with cached(
        parse_uploads(batch.new_uploads(data_dir, csv_folder, tasks))
    ) as parsed:
        is_rejected = F.size("missing_columns") > 0
        is_overlong = F.isnotnull("overlong_record")
        records = parsed.filter(~is_rejected & F.isnotnull("record_no"))
        files = parsed.filter(F.isnull("record_no") | (F.col("record_no") == 1))
        tables = {
            "loaded_accidents": records.filter(~is_overlong).select(
                *_RECORD, *EXPORT_COLUMNS
            ),
            "overlong_records": records.filter(is_overlong).select(
                *_RECORD, "overlong_record"
            ),
            "refused_files": files.filter(is_rejected).select(
                *_FILE, "empty", "missing_columns"
            ),
            "loaded_uploads": files.select(*_FILE),
        }
        return batch.commit(tables)["loaded_accidents"]


def clean_accident_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    csv_folder: bool = False,
    tasks: int | None = None,
    rules: StudyRules = DEFAULT_RULES,
) -> DataFrame:
    """Validate and clean each CSV export, rejecting the whole file on its first failed check.

    Uploads are read as in `load_accident_files`. Writes ``clean_file_rows`` for the accepted files
    and the ledger ``file_verdicts``. Rejected files appear only in the ledger.
    """
    batch = _UploadBatch(
        OutputFolder(spark, output_dir, "clean_accident_files"), "file_verdicts"
    )
    parsed = parse_uploads(
        batch.new_uploads(data_dir, csv_folder, tasks), STUDY_COLUMNS
    )
    with cached(parsed) as records, cached(_validate_files(records, rules)) as verdicts:
        accepted = verdicts.filter(F.col("verdict") == "accepted")
        clean_df = validation.clean_rows(records, rules).join(
            accepted, "file_id", "left_semi"
        )
        tables = {
            "clean_file_rows": clean_df.select(*_RECORD, *CLEAN_COLUMNS),
            "file_verdicts": verdicts,
        }
        return batch.commit(tables)["file_verdicts"].drop("file_name")


class _UploadBatch:
    """The batch of uploads processed by one incremental run."""

    def __init__(self, output: OutputFolder, ledger_name: str):
        self._output, self._ledger = output, ledger_name
        self._done = output.batches(ledger_name).finished()
        self._number = max(self._done, default=-1) + 1

    def new_uploads(
        self, data_dir: str, csv_folder: bool, tasks: int | None
    ) -> DataFrame:
        """Return the uploads that are not part of any committed batch."""
        spark = self._output.spark
        if csv_folder:
            uploads = read_upload_folder(spark, str(data_dir))
        else:
            uploads = read_table(spark, data_dir, "accident_files")
        if not self._done:
            return repartition_table(uploads, tasks)
        ledger = self._output.batches(self._ledger)
        processed_ids = ledger.read(self._done, uploads.select("file_id").schema)
        return repartition_table(
            uploads.join(processed_ids, "file_id", "left_anti"), tasks
        )

    def commit(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write this batch to each table, the ledger last, and return the full tables."""
        targets = {name: self._output.batches(name) for name in tables}
        writes = {
            name: partial(targets[name].write, self._number, tables[name])
            for name in tables
        }
        write_ledger = writes.pop(self._ledger)
        run_concurrently(self._output.spark, writes.values())
        write_ledger()
        batch_ids = [*self._done, self._number]
        return {
            name: targets[name].read(batch_ids, tables[name].schema) for name in tables
        }


def _validate_files(records: DataFrame, rules: StudyRules) -> DataFrame:
    error_rank = F.when(F.isnotnull("record_no"), encode_ordinal("fault", ERROR_CODES))
    by_file = validation.with_validation_error(records, rules).groupBy(
        *_FILE, "empty", "missing_columns"
    )
    file_stats = by_file.agg(
        F.count("record_no").alias("records"),
        F.count("overlong_record").alias("overlong"),
        F.count_if(F.col("collision_type") != rules.unstated).alias("stated"),
        level_at(F.min(error_rank) - 1, ERROR_CODES).alias("first_fault"),
        *(
            validation.collect_invalid_labels(code, F.col("fault") == code).alias(code)
            for code in LABEL_ERROR_COLUMNS
        ),
    )
    first_failure = (
        F.when(F.col("empty"), "empty")
        .when(F.col("overlong") > 0, "malformed")
        .when(F.size("missing_columns") > 0, "missing_columns")
        .otherwise(F.col("first_fault"))
    )
    verdict = F.col("verdict")
    detail_columns = ("missing_columns", *LABEL_ERROR_COLUMNS)
    error_details = first_match(
        (verdict == name, F.col(name)) for name in detail_columns
    )
    return file_stats.withColumn(
        "verdict", F.coalesce(first_failure, F.lit("accepted"))
    ).select(
        *_FILE,
        verdict,
        error_details.otherwise(F.array()).alias("offenders"),
        "records",
        F.when(verdict == "accepted", F.col("stated")).otherwise(0).alias("clean_rows"),
    )
