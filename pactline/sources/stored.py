"""Versioned Parquet tables with atomic commits, so a failed job never exposes a partial write."""

import json
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable
from dataclasses import asdict, dataclass, field
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pactline.session import key_buckets
from pactline.sources.files import Folder
from pactline.sources.scratch import create_scratch_folder

_BUCKET_COLUMN = "key_bucket"
_MAX_TRACKED_STEPS = 100
_FOLDERS_PER_DAY = 8


@dataclass(frozen=True)
class _Version:
    number: int = 0
    schema: dict[str, Any] | None = None
    kept: list[str] = field(default_factory=list)
    written: list[str] = field(default_factory=list)
    steps: list[str] = field(default_factory=list)
    buckets: int | None = None

    @property
    def folders(self) -> list[str]:
        return [*self.kept, *self.written]


class StoredTable:
    """A result table at ``path``, optionally partitioned by ``day_column`` or a hash of ``key``.

    Each write goes to a new folder under ``data`` and is committed atomically by creating a
    manifest under ``versions`` that lists the table's current folders.
    A commit may be labelled with a ``step``, such as the name of a delivery. The label is saved
    in the manifest so that a restarted job can tell which steps are already committed.

    Files are never overwritten or deleted; see ``unused_folders``. Concurrent writers are not
    supported. ``catalog.publish_table`` makes the table readable without this class.

    Rows are rebalanced by partition column on write. Set ``laid_out`` to skip that shuffle when
    the input is already clustered so that each task holds long runs of a few days.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        day_column: str | None = None,
        key: str | None = None,
        laid_out: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.day_column = day_column
        self.key = key
        self.laid_out = laid_out
        self.data_folder = f"{path}/data"
        self._versions = Folder(spark, f"{path}/versions")
        self._latest = _Version()

    def exists(self) -> bool:
        """Return whether any version, even an empty one, has been committed."""
        return self._current().number > 0

    def steps(self) -> list[str]:
        """Return the last 100 committed step labels, oldest first."""
        return self._current().steps

    def folders(self) -> list[str]:
        """Return the paths of the current version's data folders."""
        return self._paths(self._current().folders)

    def partitions(self) -> list[dict[str, str]]:
        """Return the partition spec (column to value) of each current folder in ``data_folder``."""
        folders = self._current().folders
        return [
            dict(segment.split("=") for segment in folder.split("/"))
            for folder in folders
        ]

    def days(self) -> set[date]:
        """Return the days that contain data."""
        return set(map(self._day_of, self._current().folders))

    def last_written_days(self) -> set[date]:
        """Return the days written by the latest commit."""
        return set(map(self._day_of, self._current().written))

    def unused_folders(self) -> list[str]:
        """Return superseded and uncommitted data folders for a retention job to delete."""
        write_dirs = Folder(self.spark, self.data_folder).names()
        folders = {
            folder for write_dir in write_dirs for folder in self._folders_of(write_dir)
        }
        return self._paths(sorted(folders.difference(self._current().folders)))

    def read(
        self, days: Collection[date] | None = None, with_folder_columns: bool = False
    ) -> DataFrame:
        """Read the current version, optionally only ``days``, isolated from later commits."""
        version = self._current()
        if version.schema is None:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        folders = [
            f for f in version.folders if days is None or self._day_of(f) in days
        ]
        return self._read(
            StructType.fromJson(version.schema), folders, with_folder_columns
        )

    def with_stored(self, rows: DataFrame) -> DataFrame:
        """Union ``rows`` with the table's existing rows, if any."""
        return self.read().unionByName(rows) if self.exists() else rows

    def replace(self, rows: DataFrame, step: str | None = None) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        base = self._current()
        num_buckets = key_buckets(self.spark) if self.key else None
        self._commit(
            base, rows.schema, [], self._write(rows, num_buckets), step, num_buckets
        )

    def replace_days(
        self, rows: DataFrame, days: Collection[date] = (), step: str | None = None
    ) -> None:
        """Overwrite the day partitions present in ``rows`` and clear any others in ``days``."""
        base = self._current()
        new_folders = self._write(rows)
        replaced_days = {*days, *map(self._day_of, new_folders)}
        retained_folders = [
            folder
            for folder in base.folders
            if self._day_of(folder) not in replaced_days
        ]
        self._commit(base, rows.schema, retained_folders, new_folders, step)

    def merge(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        step: str | None = None,
        keys: DataFrame | None = None,
    ) -> None:
        """Write ``merge_fn(existing_df, rows)``, reading and rewriting only the affected buckets.

        Buckets are derived from ``keys``, which defaults to ``rows`` and must cover all its keys.
        """
        base = self._current()
        num_buckets = base.buckets or key_buckets(self.spark)
        bucket_ids = (
            (rows if keys is None else keys)
            .select(self._bucket(num_buckets))
            .distinct()
        )
        affected_buckets = {
            f"{_BUCKET_COLUMN}={bucket_id}" for (bucket_id,) in bucket_ids.collect()
        }
        retained_folders = [
            f
            for f in base.folders
            if base.buckets and f.partition("/")[2] not in affected_buckets
        ]
        existing_df = self._read(
            rows.schema, sorted({*base.folders} - {*retained_folders})
        )
        merged_df = merge_fn(existing_df, rows)
        self._commit(
            base,
            merged_df.schema,
            retained_folders,
            self._write(merged_df, num_buckets),
            step,
            num_buckets,
        )

    def append(self, rows: DataFrame, step: str | None = None) -> None:
        """Append ``rows`` to a day-partitioned table, compacting days with too many folders."""
        base = self._current()
        folder_counts = Counter(map(self._day_of, base.folders))
        retained_folders = [
            f for f in base.folders if folder_counts[self._day_of(f)] < _FOLDERS_PER_DAY
        ]
        if folders_to_compact := sorted({*base.folders} - {*retained_folders}):
            compacted_df = self._read(rows.schema, folders_to_compact)
            if self.laid_out:
                compacted_df = compacted_df.hint("rebalance", self.day_column)
            rows = rows.unionByName(compacted_df)
        self._commit(base, rows.schema, retained_folders, self._write(rows), step)

    def _read(
        self, schema: StructType, folders: list[str], with_folder_columns: bool = False
    ) -> DataFrame:
        if not folders:
            null_columns = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
            return self.spark.range(0).select(null_columns)
        reader = self.spark.read.schema(schema).option("basePath", self.data_folder)
        df = reader.parquet(*self._paths(folders))
        return df if with_folder_columns else df.select(schema.fieldNames())

    def _write(self, rows: DataFrame, num_buckets: int | None = None) -> list[str]:
        write_dir = f"write=w{uuid.uuid4().hex}"
        partition_column = self.day_column
        if num_buckets:
            rows = rows.withColumn(_BUCKET_COLUMN, self._bucket(num_buckets))
            partition_column = _BUCKET_COLUMN
        # Rebalance to write one file per small partition and split large partitions across tasks.
        if partition_column and not self.laid_out:
            rows = rows.hint("rebalance", partition_column)
        path = f"{self.data_folder}/{write_dir}"
        rows.write.parquet(
            path,
            partitionBy=partition_column,
            compression=_compression_codec(self.spark),
        )
        return self._folders_of(write_dir)

    def _commit(
        self,
        base: _Version,
        schema: StructType,
        retained_folders: list[str],
        new_folders: list[str],
        step: str | None,
        num_buckets: int | None = None,
    ) -> None:
        """Commit a new version, failing if another writer has committed since ``base`` was read."""
        steps = (
            base.steps if step is None else [*base.steps, step][-_MAX_TRACKED_STEPS:]
        )
        version = _Version(
            base.number + 1,
            schema.jsonValue(),
            retained_folders,
            new_folders,
            steps,
            num_buckets,
        )
        self._versions.create_text(
            _version_file_name(version.number), json.dumps(asdict(version))
        )
        self._latest = version

    def _current(self) -> _Version:
        """Return the latest committed version.

        Version numbers are contiguous, so exponential search finds it without listing the folder.
        """
        number, stride = self._latest.number, 1
        while self._versions.has(_version_file_name(number + stride)):
            number, stride = number + stride, 2 * stride
        while stride := stride // 2:
            number += stride * self._versions.has(_version_file_name(number + stride))
        if number != self._latest.number:
            self._latest = _Version(
                **json.loads(self._versions.read_text(_version_file_name(number)))
            )
        return self._latest

    def _folders_of(self, write_dir: str) -> list[str]:
        """List a write's data folders: one per partition, or ``write_dir`` if unpartitioned."""
        names = Folder(self.spark, f"{self.data_folder}/{write_dir}").names()
        return sorted(
            {f"{write_dir}/{name}" if "=" in name else write_dir for name in names}
        )

    def _paths(self, folders: Iterable[str]) -> list[str]:
        return [f"{self.data_folder}/{folder}" for folder in folders]

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(num_buckets))

    def _day_of(self, folder: str) -> date:
        if "/" not in folder or f"/{_BUCKET_COLUMN}=" in folder:
            raise ValueError(f"The table at {self.path} is not partitioned by day")
        return date.fromisoformat(folder.rpartition("=")[2])


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output``, or a new scratch folder for a trial run with no output path."""
    return output or f"{create_scratch_folder(spark)}/output"


def overwrite_table(
    rows: DataFrame, output: str | None, day_column: str | None = None
) -> DataFrame:
    """Overwrite the table at ``output`` with ``rows`` and read it back."""
    table = StoredTable(
        rows.sparkSession, resolve_output_folder(rows.sparkSession, output), day_column
    )
    table.replace(rows)
    return table.read()


def write_plain_parquet(rows: DataFrame, output: str) -> DataFrame:
    """Write ``rows`` to ``output`` as a plain folder that any Parquet reader can load.

    The files are written to a sibling staging folder first. Any existing output is renamed to
    ``<output>.replaced-<id>`` rather than deleted.
    """
    spark = rows.sparkSession
    output = output.rstrip("/")
    write_id = uuid.uuid4().hex
    staging = Folder(spark, f"{output}.draft-{write_id}")
    target = Folder(spark, output)
    rows.write.parquet(staging.path, compression=_compression_codec(spark))
    if target.has("."):
        target.move_to(f"{output}.replaced-{write_id}")
    staging.move_to(output)
    return spark.read.schema(rows.schema).parquet(output)


def _compression_codec(spark: SparkSession) -> str:
    """Return the session's Parquet compression codec, defaulting to zstd.

    Ids are unique within a day, and snappy compresses them poorly.
    """
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def _version_file_name(number: int) -> str:
    return f"{number:010d}.json"
