"""Parquet tables with atomic writes."""

import re
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallyard.runtime import run_concurrently
from tallyard.sources.folders import get_folder_size, is_write_complete, list_folder

# Minimum number of similarly sized commits required to trigger compaction.
COMPACTION_FAN_IN = 4

_FOLDER_NAME_PATTERN = re.compile(r"(\d{8})-(?:(replace)|append|merge-(\d{8}))")
_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class _Commit(NamedTuple):
    """A commit directory, which supersedes all earlier commits numbered `since` or higher."""

    number: int
    since: int
    path: str


class StoredTable:
    """A table stored as numbered Parquet commit directories under one path.

    Each write goes to a new directory, which becomes visible only once it has a `_SUCCESS` marker. The
    current snapshot is the latest completed `replace` plus the completed `append`s after it, with each
    `merge` superseding the commits it compacted. A failed write therefore has no effect, and a job can
    read the table it is overwriting. Nothing is ever deleted; `superseded` lists the directories that a
    retention policy may remove. Assumes a single writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def exists(self) -> bool:
        return bool(self._current())

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        paths = self.folders()
        if not paths:
            raise FileNotFoundError(f"no finished write under {self.path}")
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            *paths
        )

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the new snapshot."""
        df.write.options(**_SUCCESS_MARKER_OPTIONS).parquet(self.next_folder("replace"))
        return self.read(df.schema)

    def append(self, df: DataFrame) -> DataFrame:
        """Append `df` and return the new snapshot of the whole table."""
        df.write.options(**_SUCCESS_MARKER_OPTIONS).parquet(self.next_folder("append"))
        return self.read(df.schema)

    def compact(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Compact the latest commits into one, applying `transform`, if enough are of similar size.

        A commit is eligible only once the later commits together are at least as large. Each rewrite thus
        doubles the size of a row's commit, so n batches yield about log n directories and rewrites per row.
        """
        candidates, total_bytes = [], 0
        for commit in reversed(self._current()):
            commit_bytes = get_folder_size(self.spark, commit.path)
            candidates.append((commit, commit_bytes <= total_bytes))
            total_bytes += commit_bytes
        num_to_merge = max(
            (n for n, (_, is_eligible) in enumerate(candidates, 1) if is_eligible),
            default=0,
        )
        if num_to_merge >= COMPACTION_FAN_IN:
            to_merge = [commit for commit, _ in candidates[:num_to_merge]]
            df = transform(
                self.spark.read.parquet(*[commit.path for commit in to_merge])
            )
            df.write.options(**_SUCCESS_MARKER_OPTIONS).parquet(
                self.next_folder(f"merge-{to_merge[-1].since:08d}")
            )

    def read_or_build(self, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read the table if it exists, otherwise build and write it. This makes a pipeline stage resumable."""
        return self.read() if self.exists() else self.replace(build_fn())

    def folders(self) -> list[str]:
        """Return the Parquet directories in the current snapshot, oldest first."""
        return [commit.path for commit in self._current()]

    def superseded(self) -> list[str]:
        """Return the directories of superseded or aborted writes, which no new reader will open."""
        snapshot = self._current()
        latest_number = snapshot[-1].number if snapshot else 0
        return [
            c.path
            for c in self._writes()
            if c.number < latest_number and c not in snapshot
        ]

    def next_folder(self, operation: str) -> str:
        """Return the output directory for the next `replace`, `append` or `merge` commit."""
        next_number = max((commit.number for commit in self._writes()), default=0) + 1
        return f"{self.path}/{next_number:08d}-{operation}"

    def _writes(self) -> list[_Commit]:
        matches = filter(
            None,
            map(_FOLDER_NAME_PATTERN.fullmatch, list_folder(self.spark, self.path)),
        )
        return [
            _Commit(int(m[1]), 0 if m[2] else int(m[3] or m[1]), f"{self.path}/{m[0]}")
            for m in matches
        ]

    def _current(self) -> list[_Commit]:
        snapshot = []
        for commit in reversed(self._writes()):
            if (
                not snapshot or commit.number < snapshot[0].since
            ) and is_write_complete(self.spark, commit.path):
                snapshot.insert(0, commit)
        return snapshot


def write_tables(
    output_dir: str, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Overwrite the stored table `<output_dir>/<name>` for each entry and return the new snapshots."""
    spark = next(iter(tables.values())).sparkSession

    def write_table(name: str) -> DataFrame:
        return StoredTable(spark, f"{output_dir}/{name}").replace(tables[name])

    return dict(zip(tables, run_concurrently(spark, write_table, tables)))


def write_table_set(df: DataFrame, path: str, order_by: Sequence[str]) -> DataFrame:
    """Overwrite the stored table at `path` with many small tables in long format.

    `order_by` must start with the table name column. Files are clustered by it, so filtering on
    one name benefits from data skipping without the overhead of a directory per table.
    """
    return StoredTable(df.sparkSession, path).replace(df.orderBy(*order_by))
