"""A Parquet table that supports overwrite, append and upsert with snapshot isolation for readers.

Parquet has no ``MERGE``, and overwriting a folder breaks concurrent reads. Each write therefore
goes to a new folder and is then committed by a small pointer file listing the table's folders::

    _versions/00000001.json, 00000002.json, ...
    data/write=00000001-<random>/[month=2024-01-01/], ...

A failed write is never committed, so it is never visible, and a read is a plain scan. The pointer
also stores the writer's ``progress``, which tells a restarted job where to resume. Concurrent
writers are not supported.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillbook.functions.dates import month_start
from tillbook.operators.joins import matching, split_anti_join
from tillbook.operators.keyed import union_by_name, upsert
from tillbook.operators.skew import input_bytes, is_small, small_broadcasts
from tillbook.session import empty_frame
from tillbook.storage.files import Folder
from tillbook.storage.scratch import COMPRESSION, materialize, scratch_scope

MONTH_COLUMN = "month"

# Spark's partition name for null values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Every upsert adds small files. Above this many per month, the affected partitions are compacted.
_SMALL_FILES_PER_MONTH = 12
_TARGET_FILE_BYTES = 8 * 1024**2

Audit = Callable[[DataFrame], None]


class ColumnMismatch(ValueError):
    """Raised when a batch's columns or types do not match the target table's schema."""


@dataclass(frozen=True)
class _VersionPointer:
    number: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    by_month: str | None = None
    progress: Any = None


class Table:
    """A versioned Parquet table stored at ``path``. Only the path is required to read it.

    ``keys`` are the upsert key columns, compared with null-safe equality. If a ``schema`` (DDL) is
    given, a table that has never been written reads as empty. ``by_month`` is the date or
    timestamp column used to partition the table by month.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str] = (),
        schema: str | None = None,
        by_month: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self._by_month = by_month
        self._pointers = Folder(spark, f"{self.path}/_versions")
        self._data = Folder(spark, f"{self.path}/data")
        declared_schema = schema and StructType.fromDDL(schema).jsonValue()
        self._seen = _VersionPointer(schema=declared_schema, by_month=by_month)
        # Maps each folder written by this instance to the last version that referenced it.
        self._made: dict[str, int] = {}

    @property
    def version(self) -> int:
        """The current version, equal to the number of commits so far."""
        return self._latest().number

    @property
    def progress(self) -> Any:
        """The progress marker stored by the latest commit: any JSON-serializable value."""
        return self._latest().progress

    def exists(self) -> bool:
        return self.version > 0

    def read(self) -> DataFrame:
        """Return a snapshot of the current version, unaffected by later writes."""
        pointer = self._latest()
        return self._rows(pointer, pointer.folders)

    def scan(self, without: Sequence[date | None] = ()) -> DataFrame:
        """Like ``read``, but include a partitioned table's ``month`` column for partition pruning.

        The months in ``without`` are excluded before file listing.
        """
        pointer = self._latest()
        excluded = set(self._folders_of(without))
        return self._scan(
            pointer, [name for name in pointer.folders if name not in excluded]
        )

    def live_folders(self) -> list[str]:
        return [f"{self.path}/data/{folder}" for folder in self._latest().folders]

    def stale_folders(self) -> list[str]:
        """Return the data folders used only by older versions or orphaned by failed writes."""
        all_folders = {
            name
            for write_dir in self._data.folders()
            for name in self._leaves(write_dir) or [write_dir]
        }
        return [
            f"{self.path}/data/{name}"
            for name in sorted(all_folders - set(self._latest().folders))
        ]

    def discard_superseded(self, keep_versions: int = 1) -> None:
        """Delete the folders written by this instance that no retained version references."""
        min_version = self.version - keep_versions + 1
        expired = {
            name
            for name, last_version in self._made.items()
            if last_version < min_version
        }
        for folder in expired - set(self._latest().folders):
            self._data.remove(folder)
            del self._made[folder]
            write_dir = folder.partition("/")[0]
            if not any(name.startswith(write_dir) for name in self._made):
                self._data.remove(write_dir)

    def register(self, name: str) -> None:
        """Register ``scan()`` as the catalog view ``name``, for readers without this library.

        A table spanning multiple writes is compacted first. The view does not reflect later writes.
        """
        if self._whole_write() is None and self._latest().folders:
            self._write(self.read(), self._latest().by_month, [], self.progress)
        if write_dir := self._whole_write():
            query = f"SELECT * FROM parquet.`{self.path}/data/{write_dir}`"
        else:
            query = f"SELECT inline(CAST(NULL AS array<{self.scan().schema.simpleString()}>))"
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")

    def check_columns(self, df: DataFrame) -> None:
        """Raise if ``df`` does not match the table's schema, ignoring column order."""
        schema = self._latest().schema
        if schema is None:
            return
        expected = {
            col.name: col.dataType.simpleString() for col in StructType.fromJson(schema)
        }
        if dict(df.dtypes) != expected:
            raise ColumnMismatch(
                f"{self.path} has {expected}; the batch has {dict(df.dtypes)}"
            )

    def replace(
        self, df: DataFrame, progress: Any = None, audit: Audit | None = None
    ) -> None:
        """Overwrite the table with ``df``. The schema may change.

        ``audit`` is called with the written rows before the commit and can raise to abort it.
        """
        self._write(df, self._by_month, [], progress, audit)

    def append(self, df: DataFrame, progress: Any = None) -> None:
        self.check_columns(df)
        pointer = self._latest()
        self._write(self._in_order(df), pointer.by_month, pointer.folders, progress)

    def upsert(
        self, df: DataFrame, progress: Any = None, replaced: DataFrame | None = None
    ) -> None:
        """Upsert ``df``, replacing all existing rows with a matching key and inserting the rest.

        ``replaced`` optionally specifies the keys to replace. It must contain every key in ``df``;
        rows for any additional keys are deleted. For a large partitioned table, only the affected
        month partitions are rewritten.
        """
        if not self.keys:
            raise ValueError(f"{self.path} needs keys to be upserted")
        pointer = self._latest()
        if not pointer.folders:
            return self.append(df, progress)
        self.check_columns(df)
        replaced = (df if replaced is None else replaced).select(self.keys)
        existing_df = self.read()
        if not pointer.by_month or is_small(existing_df):
            merged_df = upsert(existing_df, df, self.keys, replaced)
            return self._write(
                merged_df, self._by_month or pointer.by_month, [], progress
            )
        with scratch_scope(), small_broadcasts(existing_df):
            replaced = materialize(replaced.distinct())
            months = _distinct_values(df.select(month_start(pointer.by_month)))
            # Partitions with incoming rows are rewritten anyway, so only search the others.
            other_months_df = self.scan(without=months).select(*self.keys, MONTH_COLUMN)
            months += _distinct_values(
                matching(other_months_df, replaced, nulls_match=True).select(
                    MONTH_COLUMN
                )
            )
            affected_folders = self._folders_of(months)
            existing_df = self._rows(pointer, affected_folders)
            in_place, shuffled_df = split_anti_join(
                existing_df, replaced, nulls_match=True
            )
            to_rebalance = [shuffled_df, self._in_order(df)]
            small_file_count = (
                len(existing_df.inputFiles())
                - input_bytes(existing_df) // _TARGET_FILE_BYTES
            )
            if small_file_count > _SMALL_FILES_PER_MONTH * len(months):
                to_rebalance, in_place = [in_place, *to_rebalance], None
            merged_df = union_by_name(part for part in to_rebalance if part is not None)
            retained_folders = sorted(set(pointer.folders) - set(affected_folders))
            self._write(
                merged_df,
                pointer.by_month,
                retained_folders,
                progress,
                in_place=in_place,
            )

    def replace_months(
        self, months: Sequence[date | None], df: DataFrame, progress: Any
    ) -> None:
        """Overwrite the given month partitions with ``df``, whose rows must fall within them."""
        self.check_columns(df)
        pointer = self._latest()
        retained_folders = sorted(set(pointer.folders) - set(self._folders_of(months)))
        self._write(self._in_order(df), pointer.by_month, retained_folders, progress)

    def record(self, progress: Any) -> None:
        """Commit the progress of a batch that changed no rows, without rewriting any data."""
        pointer = self._latest()
        self._publish(replace(pointer, number=pointer.number + 1, progress=progress))

    def _folders_of(self, months: Sequence[date | None]) -> list[str]:
        suffixes = tuple(
            f"/{MONTH_COLUMN}={month or _NULL_PARTITION}" for month in months
        )
        return [
            folder for folder in self._latest().folders if folder.endswith(suffixes)
        ]

    def _latest(self) -> _VersionPointer:
        # Versions are consecutive, so exponential search finds the latest without listing files.
        version, step = self._seen.number, 1
        while step:
            if self._pointers.contains(_version_file_name(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version != self._seen.number:
            self._seen = _VersionPointer(
                **json.loads(self._pointers.read_text(_version_file_name(version)))
            )
        return self._seen

    def _in_order(self, df: DataFrame) -> DataFrame:
        schema = self._latest().schema
        return df.select(StructType.fromJson(schema).names) if schema else df

    def _scan(self, pointer: _VersionPointer, folders: list[str]) -> DataFrame:
        if pointer.schema is None:
            raise FileNotFoundError(f"There is no table at {self.path}")
        schema = StructType.fromJson(pointer.schema)
        if pointer.by_month:
            schema.add(MONTH_COLUMN, "date")
        if not folders:
            return empty_frame(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", f"{self.path}/data")
        df = reader.parquet(*(f"{self.path}/data/{name}" for name in folders))
        return df.select(schema.names)

    def _rows(self, pointer: _VersionPointer, folders: list[str]) -> DataFrame:
        df = self._scan(pointer, folders)
        return df.drop(MONTH_COLUMN) if pointer.by_month else df

    def _leaves(self, write_dir: str) -> list[str]:
        return [f"{write_dir}/{month}" for month in self._data.folders(write_dir)]

    def _whole_write(self) -> str | None:
        """Return the write directory containing exactly the table's current files, if any."""
        folders = self._latest().folders
        write_dir = folders and folders[0].partition("/")[0]
        return (
            write_dir
            if write_dir and sorted(folders) in ([write_dir], self._leaves(write_dir))
            else None
        )

    def _write(
        self,
        df: DataFrame,
        by_month: str | None,
        retained_folders: list[str],
        progress: Any,
        audit: Audit | None = None,
        in_place: DataFrame | None = None,
    ) -> None:
        """Write ``df`` and commit a new version.

        ``in_place`` holds additional rows read directly from month partitions, which need no shuffle.
        """
        version = self.version + 1
        write_dir = f"write={version:08d}-{uuid4().hex[:12]}"
        output_path = f"{self.path}/data/{write_dir}"
        if by_month:
            # Adaptive query execution splits each month into evenly sized files.
            partitioned_df = df.withColumn(MONTH_COLUMN, month_start(by_month)).hint(
                "rebalance", MONTH_COLUMN
            )
            if in_place is not None:
                partitioned_df = in_place.withColumn(
                    MONTH_COLUMN, month_start(by_month)
                ).unionByName(partitioned_df)
                df = partitioned_df.drop(MONTH_COLUMN)
            partitioned_df.write.parquet(
                output_path, partitionBy=MONTH_COLUMN, compression=COMPRESSION
            )
            new_folders = self._leaves(write_dir)
        else:
            df.write.parquet(output_path, compression=COMPRESSION)
            new_folders = [write_dir]
        pointer = _VersionPointer(
            version,
            df.schema.jsonValue(),
            retained_folders + new_folders,
            by_month,
            progress,
        )
        if audit:
            audit(self._rows(pointer, new_folders))
        self._publish(pointer, new_folders)

    def _publish(
        self, pointer: _VersionPointer, new_folders: Sequence[str] = ()
    ) -> None:
        self._pointers.publish_text(
            _version_file_name(pointer.number), json.dumps(asdict(pointer))
        )
        self._seen = pointer
        owned_folders = (self._made.keys() & pointer.folders) | {*new_folders}
        self._made |= dict.fromkeys(owned_folders, pointer.number)


def _distinct_values(column_df: DataFrame) -> list:
    return [value for (value,) in column_df.distinct().collect()]


def _version_file_name(version: int) -> str:
    return f"{version:08d}.json"
