"""Versioned Parquet tables that support append, upsert and overwrite without a table service.

Each write is staged in a hidden directory and then renamed to ``table_version=<n>``, so commits are
atomic and an interrupted job leaves the table unchanged. A table supports one writer at a time
and, like Spark's streaming checkpoints, requires a file system with atomic renames.

Files are never modified or deleted. Superseded versions are moved to ``_superseded``, and
compacted copies are stored in ``_merged``. Plain Parquet readers and streams ignore both, so they
see each written row once; for a keyed table, that includes each key's outdated rows.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shopwatch.files import Location

VERSION_COLUMN = "table_version"
MERGE_EVERY = 32
"""Fan-in for tiered compaction: a stream merges this many versions into one at each tier."""

_METADATA_FILE = "_version.json"


class BatchId(NamedTuple):
    """Identifies a micro-batch of a streaming query. A table applies each one at most once."""

    query: str
    number: int


@dataclass(frozen=True)
class VersionMetadata:
    """Commit metadata for one write. Versions `first_live` through `number` make up the table."""

    number: int
    first_live: int
    schema: dict
    key: list[str]
    partition_by: list[str]
    query: str | None
    batch: int | None

    @property
    def live(self) -> range:
        return range(self.first_live, self.number + 1)

    @property
    def writer(self) -> BatchId | None:
        return BatchId(self.query, self.batch) if self.query else None

    def includes(self, batch: BatchId | None) -> bool:
        return (
            batch is not None
            and self.query == batch.query
            and self.batch >= batch.number
        )


class Table:
    """A versioned result table at `path`.

    If `batch` is set, writes are idempotent per micro-batch: a replay after a restart is a no-op
    that returns False, and the first write of a new streaming query overwrites the table. If
    `set_aside` is False, superseded versions are left in place instead of being archived.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        batch: BatchId | None = None,
        set_aside: bool = True,
    ) -> None:
        self._spark = spark
        self._root = Location(spark, path)
        self._merged = self._root / "_merged"
        self._superseded = self._root / "_superseded"
        self._batch = batch
        self._set_aside = set_aside

    def exists(self) -> bool:
        return self.latest() is not None

    def latest(self) -> VersionMetadata | None:
        """Return the latest version, or None if nothing has been written yet."""
        name = self._root.last_match(f"{VERSION_COLUMN}=*")
        return (
            _read_version_metadata(self._root, _parse_version_number(name))
            if name
            else None
        )

    def belongs_to_another_run(self) -> bool:
        """Return whether the latest write came from outside the current streaming query."""
        latest = self.latest()
        return latest is not None and latest.query != self._batch.query

    def before_batch(self) -> VersionMetadata | None:
        """Return the latest version written by an earlier micro-batch of the same query."""
        version = self._without(self._batch)
        return version if version and version.query == self._batch.query else None

    def read(self, version: VersionMetadata | None = None) -> DataFrame:
        """Read the table snapshot as of `version`, defaulting to the latest."""
        version = version or self._required()
        return self._rows(version, self._parts(version))

    def read_last_write(self) -> DataFrame:
        """Read only the rows written in the latest version."""
        version = self._required()
        return self._rows(version, {version.number: self._root})

    def stream(self, **options: str) -> DataFrame:
        """Stream the current rows and all later writes. Intended for append-only tables."""
        version = self._required()
        reader = self._spark.readStream.schema(_stored_schema(version)).options(
            **options
        )
        rows = reader.parquet(str(self._root)).filter(
            F.col(VERSION_COLUMN) >= version.first_live
        )
        return rows.select(_column_names(version))

    def replace(
        self, rows: DataFrame, key: Sequence[str] = (), partition_by: Sequence[str] = ()
    ) -> bool:
        """Overwrite the table with `rows`. Specify `key` to allow later upserts."""
        return self._write(rows, key, partition_by, supersede=True)

    def append(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> bool:
        """Append `rows` to the table."""
        return self._write(rows, (), partition_by, supersede=False)

    def upsert(
        self, rows: DataFrame, key: Sequence[str], partition_by: Sequence[str] = ()
    ) -> bool:
        """Upsert `rows`, replacing all existing rows with a matching `key`."""
        return self._write(rows, key, partition_by, supersede=False)

    def append_new(
        self, rows: DataFrame, key: Sequence[str], partition_by: Sequence[str] = ()
    ) -> None:
        """Append only the `rows` whose `key` is not already in the table."""
        if self.exists():
            rows = rows.join(self.read().select(*key), list(key), "left_anti").select(
                rows.columns
            )
        self.append(rows, partition_by)

    def compact(self) -> None:
        """Compact live versions into one copy for `read`. Streaming reads and writes are unaffected."""
        self._merge(self._required())

    def superseded_folders(self) -> list[str]:
        """List directories that neither readers nor a restarted stream need, for retention cleanup."""
        latest = self._required()
        recovery_version = self._without(latest.writer) or latest
        segments = self._parts(latest)
        obsolete = {
            self._root: [
                number
                for number in _numbers(self._root)
                if number < recovery_version.first_live
            ],
            self._merged: [
                number for number in _numbers(self._merged) if number not in segments
            ],
            self._superseded: _numbers(self._superseded),
        }
        return [
            str(_folder(base_dir, number))
            for base_dir, numbers in obsolete.items()
            for number in numbers
        ]

    def _parts(self, version: VersionMetadata) -> dict[int, Location]:
        """Return the fewest segments covering the live versions, as {number: base directory}."""
        compacted = set(_numbers(self._merged))
        segments = {}
        number = version.number
        while number >= version.first_live:
            start = (
                _read_version_metadata(self._merged, number).first_live
                if number in compacted
                else -1
            )
            use_compacted = start >= version.first_live
            segments[number] = self._merged if use_compacted else self._root
            number = (start if use_compacted else number) - 1
        return segments

    def _rows(
        self, version: VersionMetadata, segments: dict[int, Location]
    ) -> DataFrame:
        def read_segments(base_dir: Location) -> DataFrame:
            paths = (
                str(_folder(base_dir, number))
                for number in segments
                if segments[number] is base_dir
            )
            reader = self._spark.read.schema(_stored_schema(version))
            return reader.option("basePath", str(base_dir)).parquet(*paths)

        rows = reduce(
            DataFrame.unionByName, map(read_segments, dict.fromkeys(segments.values()))
        )
        if version.key and len(segments) > 1:
            latest_first = Window.partitionBy(version.key).orderBy(
                F.desc(VERSION_COLUMN)
            )
            rows = rows.withColumn("_age", F.rank().over(latest_first)).filter(
                "_age = 1"
            )
        return rows.select(_column_names(version))

    def _merge(self, version: VersionMetadata) -> None:
        if len(version.live) > 1 and not _folder(self._merged, version.number).exists():
            _commit_version(self.read(version), version, self._merged)

    def _tidy(self, version: VersionMetadata) -> None:
        """Run post-commit archival and compaction. Rerunning after a crash completes the work."""
        if self._set_aside and _folder(self._root, version.first_live - 1).exists():
            self._superseded.make_folder()
            for number in _numbers(self._root):
                if number < version.first_live:
                    _folder(self._root, number).publish_as(
                        _folder(self._superseded, number)
                    )
        compaction_span = 1
        while self._batch and len(version.live) % (compaction_span * MERGE_EVERY) == 0:
            compaction_span *= MERGE_EVERY
        self._merge(replace(version, first_live=version.number - compaction_span + 1))

    def _without(self, batch: BatchId | None) -> VersionMetadata | None:
        version = self.latest()
        while version and version.includes(batch):
            previous = version.number - 1
            version = (
                _read_version_metadata(self._root, previous)
                if _folder(self._root, previous).exists()
                else None
            )
        return version

    def _write(
        self,
        rows: DataFrame,
        key: Sequence[str],
        partition_by: Sequence[str],
        supersede: bool,
    ) -> bool:
        latest = self.latest()
        if latest and latest.includes(self._batch):
            self._tidy(latest)
            return False
        number = latest.number + 1 if latest else 0
        if (
            not latest
            or supersede
            or (self._batch and self._batch.query != latest.query)
        ):
            first_live = number
        elif (latest.key, latest.partition_by) == (list(key), list(partition_by)):
            first_live = latest.first_live
        else:
            raise ValueError(
                f"{self._root} has key {latest.key} and partitions {latest.partition_by}, "
                f"not key {list(key)} and partitions {list(partition_by)}."
            )
        schema = StructType(
            [StructField(field.name, field.dataType) for field in rows.schema]
        )
        table_spec = (schema.jsonValue(), [*key], [*partition_by])
        batch_id = self._batch or (None, None)
        version = VersionMetadata(number, first_live, *table_spec, *batch_id)
        _commit_version(rows, version, self._root)
        self._tidy(version)
        return True

    def _required(self) -> VersionMetadata:
        version = self.latest()
        if version is None:
            raise FileNotFoundError(f"No table has been written at {self._root}.")
        return version


def _commit_version(
    rows: DataFrame, version: VersionMetadata, base_dir: Location
) -> None:
    staging_dir = base_dir.draft()
    rows.write.partitionBy(*version.partition_by).parquet(str(staging_dir))
    (staging_dir / _METADATA_FILE).write_text(json.dumps(asdict(version)))
    staging_dir.publish_as(_folder(base_dir, version.number))


def _folder(base_dir: Location, number: int) -> Location:
    return base_dir / f"{VERSION_COLUMN}={number:010d}"


def _parse_version_number(name: str) -> int:
    return int(name.partition("=")[2])


def _numbers(base_dir: Location) -> list[int]:
    return [
        _parse_version_number(name)
        for name in base_dir.names()
        if name.startswith(f"{VERSION_COLUMN}=")
    ]


def _read_version_metadata(base_dir: Location, number: int) -> VersionMetadata:
    return VersionMetadata(
        **json.loads((_folder(base_dir, number) / _METADATA_FILE).read_text())
    )


def _stored_schema(version: VersionMetadata) -> StructType:
    return StructType.fromJson(version.schema).add(VERSION_COLUMN, "long")


def _column_names(version: VersionMetadata) -> list[str]:
    return [field["name"] for field in version.schema["fields"]]
