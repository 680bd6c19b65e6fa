"""Input table readers. Each table is a ``<name>.parquet`` file or folder inside a data folder."""

from pyspark.sql import DataFrame, SparkSession

from crashsift.sources.editions import SnapshotTable
from crashsift.sources.exports import read_export
from crashsift.sources.files import is_file

# Explicit schemas for the tables that are also read as streams.
STREAM_SCHEMAS = {
    "report_feed": (
        "message_id bigint, sent_at timestamp_ntz, incidentdetails_id string, "
        "datetime_pst string, severity string, x double, y double, collision_type string"
    ),
    "submitted_scores": (
        "row_id bigint, model_name string, scored_at timestamp_ntz, actual_type string, "
        "probabilities array<double>"
    ),
}


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in a data or output folder."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema, so that missing columns can be reported.

    For a snapshot table maintained by a job, read the latest committed snapshot.
    """
    path = table_path(data_dir, name)
    return spark.read.parquet(*SnapshotTable(spark, path).folders() or [path])


def is_export(data_dir: str) -> bool:
    """Return whether the path refers to CSV exports rather than a data folder."""
    return str(data_dir).lower().endswith(".csv")


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw report archive. A path ending in ``.csv`` is read as a CSV export."""
    if is_export(data_dir):
        return read_export(spark, str(data_dir)).reports
    return read_table(spark, data_dir, "accident_reports")


def repartition_table(df: DataFrame, num_partitions: int | None) -> DataFrame:
    """Repartition ``df`` if ``num_partitions`` is set, for inputs with too few files or row groups."""
    return df.repartition(num_partitions) if num_partitions else df


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, picking up new files as they arrive."""
    reader = spark.readStream.schema(STREAM_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(data_dir, name)
    if is_file(spark, path):
        # The file source requires a directory or a glob, so match a single file with a glob.
        path = table_path(data_dir, f"{{{name}}}")
    return reader.parquet(path)
