"""Snapshot-versioned tables that can be overwritten while they are being read.

Each snapshot is written to a slot directory that no retained snapshot uses, then committed by
writing its manifest. Readers follow the latest manifest, so they never see a missing or partially
written table, and an interrupted write is harmless. Slots are reused, so expired snapshots do not
accumulate.
"""

import json
from collections.abc import Collection
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from crashsift.errors import InputError
from crashsift.session import create_small_dataframe
from crashsift.sources import files

RETAINED_SNAPSHOTS = 2

_DEFAULT_PARTITION = "all"


@dataclass(frozen=True)
class SnapshotTable:
    """A table at ``path`` that retains its last ``keep`` snapshots while the next is written."""

    spark: SparkSession
    path: str
    keep: int = RETAINED_SNAPSHOTS

    def __post_init__(self) -> None:
        if self.keep < 1:
            raise InputError("at least the current edition of a table must be kept")

    def edition(self) -> int:
        """Return the current snapshot version (0-based), or -1 if there is none."""
        return max(self._records(), default=-1)

    def folders(self, partitions: Collection | None = None) -> list[str]:
        """Return the current snapshot's data directories, optionally only for ``partitions``."""
        names = None if partitions is None else set(map(str, partitions))
        layout = self._current_layout()
        return [
            self._inside(layout[name])
            for name in layout
            if names is None or name in names
        ]

    def read(
        self, schema: StructType, partitions: Collection | None = None
    ) -> DataFrame:
        """Read the current snapshot or the given ``partitions``; empty if there is no snapshot."""
        if paths := self.folders(partitions):
            return self.spark.read.schema(schema).parquet(*paths)
        return create_small_dataframe(self.spark, [], schema.toDDL())

    def publish(self, df: DataFrame) -> None:
        """Write ``df`` and commit it as the next snapshot."""
        slot = self._idle_slot()
        self._writer(df).parquet(self._inside(slot))
        self._switch(slot, {_DEFAULT_PARTITION: slot})

    def replace_parts(
        self, df: DataFrame, by: Column, partitions: Collection[int]
    ) -> None:
        """Commit a new snapshot in which ``df`` replaces the given ``partitions``.

        ``by`` is the partition expression. The other partitions are not rewritten.
        """
        slot = self._idle_slot()
        replaced = set(map(str, partitions))
        self._writer(df.withColumn("part", by)).partitionBy("part").parquet(
            self._inside(slot)
        )
        dirs = files.glob_paths(self.spark, self._inside(slot), "part=*")
        layout = {
            key: path
            for key, path in self._current_layout().items()
            if key not in replaced
        }
        self._switch(
            slot,
            layout | {name.removeprefix("part="): f"{slot}/{name}" for name in dirs},
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.mode("overwrite").option("partitionOverwriteMode", "static")

    def _switch(self, slot: str, layout: dict[str, str]) -> None:
        manifest_path = f"{slot}/_edition-{self.edition() + 1}.json"
        files.create_text(self.spark, self._inside(manifest_path), json.dumps(layout))

    def _idle_slot(self) -> str:
        manifests = self._newest_records(self.keep)
        in_use = [
            *manifests,
            *(path for file in manifests for path in self._layout(file).values()),
        ]
        used_slots = {path.split("/")[0] for path in in_use}
        return next(
            slot for slot in map("slot-{}".format, count()) if slot not in used_slots
        )

    def _current_layout(self) -> dict[str, str]:
        return next(map(self._layout, self._newest_records(1)), {})

    def _layout(self, manifest_path: str) -> dict[str, str]:
        return json.loads(files.read_text(self.spark, self._inside(manifest_path)))

    def _newest_records(self, limit: int) -> list[str]:
        return [
            manifest_path
            for _, manifest_path in sorted(self._records().items())[-limit:]
        ]

    def _records(self) -> dict[int, str]:
        manifests = files.glob_paths(
            self.spark, f"{self.path}/_editions", "slot-*/_edition-*.json"
        )
        return {
            int(path.removesuffix(".json").rpartition("-")[2]): path
            for path in manifests
        }

    def _inside(self, relative_path: str) -> str:
        return f"{self.path}/_editions/{relative_path}"
