"""Plain Parquet tables with idempotent writes.

A write is staged in a hidden directory and is committed once its manifest is in place. The files it replaces are then
archived, and the staged files are moved into the table. Any Parquet reader can therefore read the directory without
seeing duplicate or uncommitted rows. If a job stops between those moves, the next access to the table completes them.
No files are deleted. Concurrent writers are not supported.
"""

import json
import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from scanloom.filesystem import (
    create_small_file,
    exists,
    get_file_sizes,
    list_names,
    move_all,
    read_small_file,
)

_SCHEMA = "_schema.json"
_PENDING = "_pending.json"
_DATA = "{part-*,*=*}"


@dataclass(frozen=True)
class Table:
    """A Parquet table at `path`. If `key` is set, appends are upserts that replace all rows with matching keys."""

    spark: SparkSession
    path: str
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        self._publish()
        return exists(self.spark, f"{self.path}/{_SCHEMA}")

    def has(self, label: str) -> bool:
        """Return whether a commit with this label exists."""
        if not re.fullmatch(r"[-\w]+", label):
            raise ValueError(f"The label {label!r} can't be a file's name")
        return self.exists() and exists(self.spark, f"{self.path}/_commits/{label}")

    def parts(self) -> list[str]:
        """List the table's partition directories, or its data files if it is unpartitioned."""
        return list_names(self.spark, self.path, _DATA) if self.exists() else []

    def replace(
        self, rows: DataFrame, label: str = "", parts: Sequence[str] | None = None
    ) -> "Table":
        """Overwrite the whole table, or only the files and partitions in `parts`."""
        if not (label and self.has(label)):
            self._commit(
                rows, [*self.parts(), _SCHEMA] if parts is None else parts, label
            )
        return self

    def append(self, rows: DataFrame, label: str = "") -> bool:
        """Append the rows unless this label is already committed. Return whether they were written."""
        if label and self.has(label):
            return False
        self._commit(rows, [], label, upsert=bool(self.key) and self.exists())
        return True

    def retire(self, parts: Sequence[str]) -> None:
        if parts:
            self.replace(self.read([]), parts=parts)

    def compact(self) -> None:
        """Rewrite the table into evenly sized files. Existing labels remain committed."""
        self.replace(self.read().hint("rebalance", *self.partition_by))

    def read(self, parts: Sequence[str] | None = None) -> DataFrame:
        """Read the committed rows, optionally limited to `parts`. The result is valid until its files are replaced."""
        if not self.exists():
            raise FileNotFoundError(f"Nothing is committed at {self.path}")
        schema = StructType.fromJson(
            json.loads(read_small_file(self.spark, f"{self.path}/{_SCHEMA}"))
        )
        paths = (
            [str(self.path)]
            if parts is None
            else [f"{self.path}/{part}" for part in parts]
        )
        return (
            self.spark.read.schema(schema)
            .option("basePath", str(self.path))
            .parquet(*paths)
            .select(schema.names)
        )

    def files_of(self, label: str) -> list[str]:
        """List the files added by the commit with this label."""
        return json.loads(read_small_file(self.spark, f"{self.path}/_commits/{label}"))[
            "new"
        ]

    def read_commit(self, label: str) -> DataFrame:
        return self.read(self.files_of(label))

    def obsolete_folders(self) -> list[str]:
        """List directories of replaced and orphaned files. They are safe to delete while no job is using the table."""
        self._publish()
        return [
            f"{self.path}/_writes/{name}"
            for name in list_names(self.spark, f"{self.path}/_writes")
        ]

    def _commit(
        self, rows: DataFrame, old: Sequence[str], label: str, upsert: bool = False
    ) -> None:
        if not self.exists():
            old = []
            if list_names(self.spark, self.path, _DATA):
                raise FileExistsError(
                    f"{self.path} holds data that wasn't written as this table"
                )
        write_id = uuid.uuid4().hex
        staging_dir = f"{self.path}/_writes/{write_id}/new"
        rows.write.parquet(staging_dir, partitionBy=list(self.partition_by))
        if upsert:
            changes = self.spark.read.schema(rows.schema).parquet(staging_dir)
            old = self._carry_over(
                self._store_keys(changes, f"{self.path}/_writes/{write_id}/keys"),
                staging_dir,
            )
        if _SCHEMA in old or not self.exists():
            create_small_file(
                self.spark, f"{staging_dir}/{_SCHEMA}", rows.schema.json()
            )
        old_files = list(get_file_sizes(self.spark, self.path, old))
        new_files = list(get_file_sizes(self.spark, staging_dir))
        manifest = {
            "token": write_id,
            "label": label or write_id,
            "old": old_files,
            "new": new_files,
        }
        create_small_file(self.spark, f"{staging_dir}/{_PENDING}", json.dumps(manifest))
        move_all(
            self.spark, self.path, [(f"_writes/{write_id}/new/{_PENDING}", _PENDING)]
        )
        self._publish()

    def _store_keys(self, changes: DataFrame, path: str) -> DataFrame:
        """Materialize the distinct changed keys, so Spark knows their size and can broadcast them if small enough."""
        keys = changes.select(*self.key).distinct()
        keys.write.parquet(path)
        return (
            self.spark.read.schema(keys.schema)
            .parquet(path)
            .select(struct(*self.key).alias("_changed"))
        )

    def _carry_over(self, keys: DataFrame, staging_dir: str) -> list[str]:
        """Return the files containing a changed key and stage their unchanged rows. No other files are rewritten."""
        join_condition = struct(*self.key) == col("_changed")
        affected_paths = (
            self.read()
            .select(*self.key, "_metadata.file_path")
            .join(keys, join_condition, "semi")
            .select("file_path")
        )
        depth = len(self.partition_by) + 1
        files = [
            "/".join(unquote(uri).split("/")[-depth:])
            for (uri,) in affected_paths.distinct().collect()
        ]
        if files:
            self.read(files).join(keys, join_condition, "anti").write.parquet(
                staging_dir, "append", list(self.partition_by)
            )
        return files

    def _publish(self) -> None:
        if exists(self.spark, f"{self.path}/{_PENDING}"):
            manifest = json.loads(
                read_small_file(self.spark, f"{self.path}/{_PENDING}")
            )
            moves = [
                (name, f"_writes/{manifest['token']}/old/{name}")
                for name in manifest["old"]
            ]
            moves += [
                (f"_writes/{manifest['token']}/new/{name}", name)
                for name in (*manifest["new"], _SCHEMA)
            ]
            move_all(
                self.spark,
                self.path,
                [*moves, (_PENDING, f"_commits/{manifest['label']}")],
            )
