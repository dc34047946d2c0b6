"""Versioned Parquet tables that can be overwritten or merged into during concurrent reads.

Data is written to a new folder first, then committed by a small numbered version file that lists
the table's data folders and the last batch applied. A failed job therefore leaves the previous
version intact, and a batch is never counted twice.

A merge writes only the incoming rows as a new run (one data folder), and runs are merged on read.
Size-tiered compaction keeps both the number of runs and the write amplification logarithmic.
Files are never overwritten or deleted. Concurrent writers are not supported.
"""

import hashlib
import json
import uuid
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyforge.operators.ranking import top_k_per_group
from tallyforge.sources.filesystem import Folder

# A run is compacted with all newer runs once their total size reaches this multiple of its own.
COMPACTION_RATIO = 3


class BatchId(NamedTuple):
    """Identifies an input batch by name, or by stream and micro-batch number."""

    source: str
    sequence: int = 0


@dataclass(frozen=True)
class _TableVersion:
    """Version metadata: run sizes in bytes (oldest first), merge settings and last batch ID."""

    number: int = 0
    schema: dict | None = None
    runs: dict[str, int] = field(default_factory=dict)
    keys: Sequence[str] = ()
    revision: str | None = None
    source: str | None = None
    sequence: int = 0

    def combine(self, rows: DataFrame) -> DataFrame:
        if self.revision:
            latest_df = top_k_per_group(rows, self.keys[0], 1, F.desc(self.revision))
            return latest_df.select(*rows.columns)
        if self.keys:
            sums = [
                F.sum(name).alias(name)
                for name in rows.columns
                if name not in self.keys
            ]
            return rows.groupBy(*self.keys).agg(*sums).select(*rows.columns)
        return rows


def _version_file(number: int) -> str:
    return f"versions/{number:012d}.json"


def _commit_marker_folder(source: str) -> str:
    return f"deliveries/{hashlib.sha256(source.encode()).hexdigest()}"


class StoredTable:
    """A versioned Parquet table at ``path``. Merging an already committed batch is a no-op."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._folder.holds(_version_file(1))

    def holds(self, batch_id: BatchId) -> bool:
        """Return whether ``batch_id``, or a later batch from the same source, is committed."""
        current = self._current()
        if current.source == batch_id.source:
            return current.sequence >= batch_id.sequence
        commit_markers = self._folder.names_in(_commit_marker_folder(batch_id.source))
        return any(int(sequence) >= batch_id.sequence for sequence in commit_markers)

    def read(self) -> DataFrame:
        """Read a snapshot of the current version. Later writes do not change the result."""
        current = self._current()
        if current.schema is None:
            raise FileNotFoundError(f"no table has been stored in {self._folder.path}")
        return self._read_runs(current, list(current.runs))

    def replace(self, rows: DataFrame, batch_id: BatchId | None = None) -> None:
        """Replace the entire contents of the table with ``rows``."""
        current = self._current()
        pending = replace(
            current, schema=rows.schema.jsonValue(), runs=self._write(rows)
        )
        self._publish(pending, batch_id)

    def append(self, rows: DataFrame, batch_id: BatchId) -> None:
        """Append ``rows`` without aggregation or deduplication."""
        self._merge(rows, batch_id)

    def add(self, totals_df: DataFrame, keys: Sequence[str], batch_id: BatchId) -> None:
        """Merge one row of sums per key, incrementing existing totals and inserting new keys."""
        self._merge(totals_df, batch_id, keys)

    def upsert(
        self, rows: DataFrame, key: str, revision: str, batch_id: BatchId
    ) -> None:
        """Upsert one row per key, replacing any existing row with a lower ``revision``."""
        self._merge(rows, batch_id, [key], revision)

    def superseded_folders(self) -> list[str]:
        """List the data folders not referenced by the current version, for cleanup."""
        all_runs = {f"data/{name}" for name in self._folder.names_in("data")}
        return [
            f"{self._folder.path}/{run}"
            for run in sorted(all_runs - {*self._current().runs})
        ]

    def _merge(
        self,
        rows: DataFrame,
        batch_id: BatchId,
        keys: Sequence[str] = (),
        revision: str | None = None,
    ) -> None:
        if self.holds(batch_id):
            return
        current = self._current()
        runs = current.runs | self._write(rows)
        schema = rows.schema.jsonValue()
        merged = replace(
            current, schema=schema, runs=runs, keys=list(keys), revision=revision
        )
        self._publish(self._compact(merged), batch_id)

    def _compact(self, version: _TableVersion) -> _TableVersion:
        """Compact eligible runs, clustering by key so filters on the first key can skip files."""
        runs = list(version.runs)
        sizes = list(version.runs.values())
        for start, size in enumerate(sizes[:-1]):
            if COMPACTION_RATIO * size <= sum(sizes[start + 1 :]):
                df = self._read_runs(version, runs[start:])
                if keys := version.keys:
                    df = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                return replace(
                    version, runs=dict(zip(runs[:start], sizes)) | self._write(df)
                )
        return version

    def _current(self) -> _TableVersion:
        """Find the latest version by binary search, since streaming creates too many to list."""

        def is_missing(number: int) -> bool:
            return not self._folder.holds(_version_file(number))

        upper_bound = next(
            2**exponent for exponent in count() if is_missing(2**exponent)
        )
        latest = bisect_left(range(1, upper_bound), True, key=is_missing)
        if latest == 0:
            return _TableVersion()
        return _TableVersion(
            **json.loads(self._folder.read_text(_version_file(latest)))
        )

    def _read_runs(self, version: _TableVersion, runs: Sequence[str]) -> DataFrame:
        paths = [f"{self._folder.path}/{run}" for run in runs]
        df = self._spark.read.schema(StructType.fromJson(version.schema)).parquet(
            *paths
        )
        return version.combine(df) if len(runs) > 1 else df

    def _write(self, rows: DataFrame) -> dict[str, int]:
        run = f"data/{uuid.uuid4().hex}"
        rows.write.parquet(f"{self._folder.path}/{run}")
        return {run: self._folder.bytes_in(run)}

    def _publish(self, pending: _TableVersion, batch_id: BatchId | None) -> None:
        """Commit ``pending``, a modified copy of the current version, as the next version.

        A version records only one batch ID, so when the source changes, a commit marker is first
        written for the previous source's last batch.
        """
        if batch_id is not None:
            if pending.source not in (None, batch_id.source):
                self._folder.mark(
                    f"{_commit_marker_folder(pending.source)}/{pending.sequence}"
                )
            pending = replace(pending, **batch_id._asdict())
        version = replace(pending, number=pending.number + 1)
        self._folder.publish_text(
            _version_file(version.number), json.dumps(asdict(version))
        )


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return the new snapshot."""
    table = StoredTable(rows.sparkSession, path)
    table.replace(rows)
    return table.read()
