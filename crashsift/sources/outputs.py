"""Storage for job output tables and progress checkpoints."""

import hashlib
import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import Any
from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crashsift.errors import InputError
from crashsift.session import run_concurrently, create_small_dataframe
from crashsift.sources import files
from crashsift.sources.tables import table_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchTable:
    """A table written in numbered batches, each in its own ``batch=<batch_id>`` directory.

    Rewriting a batch ID overwrites that batch, so an interrupted step can safely be retried.
    """

    spark: SparkSession
    path: str

    def finished(self) -> list[int]:
        """Return the sorted IDs of completed batches (those with a ``_SUCCESS`` marker)."""
        paths = files.glob_paths(self.spark, self.path, "batch=*/_SUCCESS")
        return sorted(
            int(path.removeprefix("batch=").removesuffix("/_SUCCESS")) for path in paths
        )

    def write(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write one batch and read it back."""
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.parquet(self._folder(batch_id), mode="overwrite")
        return self.read([batch_id], df.schema)

    def read(self, batch_ids: list[int], schema: StructType) -> DataFrame:
        """Read the given batches."""
        if not batch_ids:
            return create_small_dataframe(self.spark, [], schema.toDDL())
        return self.spark.read.schema(schema).parquet(*map(self._folder, batch_ids))

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id}"


@dataclass(frozen=True)
class ProgressStore:
    """A JSON key-value store of completed work, used to resume a restarted job.

    A key should include everything the work depends on, so that changed inputs or settings never
    match a stale entry.
    """

    spark: SparkSession
    path: str

    def recall(self, key: object) -> Any:
        """Return the value stored under ``key``, or None."""
        file_path = self._file(key)
        if not files.exists(self.spark, file_path):
            return None
        return json.loads(files.read_text(self.spark, file_path))

    def record(self, key: object, value: Any) -> None:
        """Store ``value`` under ``key``, which must not exist yet."""
        files.create_text(self.spark, self._file(key), json.dumps(value))

    def pin(self, key: str, value: Any) -> None:
        """Store ``value`` on the first run, and raise if a later run passes a different value."""
        stored_value = self.recall(key)
        if stored_value is None:
            self.record(key, value)
        elif stored_value != value:
            raise InputError(f"the output folder was started with another {key}")

    def _file(self, key: object) -> str:
        return f"{self.path}/{hashlib.sha256(repr(key).encode()).hexdigest()}.json"


class OutputFolder:
    """A job's output directory, laid out like a data directory so other jobs can read from it.

    Without a ``location``, the job uses a new scratch directory, deleted on application exit.
    ``apart_from`` is an input directory that is rejected as output to avoid overwriting its tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None,
        job: str,
        *,
        apart_from: str | None = None,
    ):
        if location and apart_from and files.is_same_path(spark, location, apart_from):
            raise InputError(
                f"the output folder must not be {apart_from}, which holds the input"
            )
        self.spark = spark
        self.path = (
            str(location).rstrip("/")
            if location
            else files.create_scratch_dir(spark, job)
        )
        self.progress = ProgressStore(spark, f"{self.path}/_progress")
        if not location:
            log.info(
                "%s keeps its tables in %s until the application ends", job, self.path
            )

    def holds(self, df: DataFrame) -> bool:
        """Return whether ``df`` has input files and all of them are under this directory."""
        prefix = f"{urlsplit(files.qualify_path(self.spark, self.path)).path}/"
        paths = [unquote(urlsplit(uri).path) for uri in df.inputFiles()]
        return bool(paths) and all(path.startswith(prefix) for path in paths)

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to the table ``name`` in overwrite mode and read it back."""
        df.write.parquet(table_path(self.path, name), mode="overwrite")
        return self.read(name, df.schema)

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write independent tables concurrently and read them back."""
        writes = (partial(self.write, name, df) for name, df in tables.items())
        return dict(zip(tables, run_concurrently(self.spark, writes), strict=True))

    def read(self, name: str, schema: StructType) -> DataFrame:
        """Read the table ``name`` from this directory."""
        return self.spark.read.schema(schema).parquet(table_path(self.path, name))

    def batches(self, name: str) -> BatchTable:
        """Return the table ``name`` as a `BatchTable`."""
        return BatchTable(self.spark, table_path(self.path, name))
