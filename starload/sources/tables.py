"""Table storage built on plain Spark writes to a named folder, designed for safe job reruns.

``Table`` and ``PartitionedTable`` hold data that can be rebuilt from its source. They are
overwritten in place, but only in a folder they created. The other types hold data that cannot
be rebuilt: every write goes to a new ``commit=<number>_<label>`` folder, which is committed once
Spark writes its ``_SUCCESS`` marker. Each table supports only one writer at a time.
"""

import math
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.functions import col, input_file_name, regexp_extract
from pyspark.sql.types import StructType

from starload import limits
from starload.errors import IncompleteTableError
from starload.sources.folders import Folder
from starload.sources.formats import ORC, FileFormat
from starload.sources.literals import empty_dataframe

SUCCESS_MARKER = "_SUCCESS"
_COMPACTION_LABEL = "fold"


@dataclass(frozen=True)
class StoredTable(ABC):
    """Base class for tables with a folder under ``root``, a schema and a file format."""

    root: Folder
    name: str
    schema: StructType
    file_format: FileFormat = ORC
    partition_by: str | None = None

    def __post_init__(self) -> None:
        if not self.name.isidentifier():
            raise ValueError(
                f"a table is named by a plain identifier, not {self.name!r}"
            )

    @property
    def folder(self) -> Folder:
        """The table's folder. The table never writes outside it."""
        return self.root / self.name

    def read(self) -> DataFrame:
        """Read the current rows."""
        return self._read(self._current())

    def parts(self) -> dict[str, Folder]:
        """Return the independently written folders that hold the current rows, keyed by name."""
        return {f.path.removeprefix(f"{self.folder.path}/"): f for f in self._current()}

    def location(self) -> str | None:
        """Return a path or glob to the current data for external readers, if any is stored."""
        paths = [folder.path for folder in self._current()]
        if len(paths) < 2:
            return paths[0] if paths else None
        names = ",".join(path.removeprefix(f"{self.folder.path}/") for path in paths)
        return f"{self.folder.path}/{{{names}}}"

    @abstractmethod
    def _current(self) -> list[Folder]:
        """Return the folders that hold the current rows."""

    def _read(self, folders: Collection[Folder]) -> DataFrame:
        spark = self.root.spark
        if not folders:
            return empty_dataframe(spark, self.schema)
        reader = spark.read.option("basePath", self.folder.path)
        return self.file_format.read(
            reader, [folder.path for folder in folders], self.schema
        )

    def _writer(
        self, df: DataFrame, one_partition: bool = False, laid_out: bool = False
    ) -> DataFrameWriter:
        """Return a writer for ``df``, cast to the table schema.

        Set ``laid_out`` to skip the rebalance when ``df`` is already partitioned for writing.
        """
        df = df.selectExpr(
            *(
                f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self.schema
            )
        )
        if one_partition:
            writer = self.file_format.writer(df.drop(self.partition_by))
        elif self.partition_by:
            # Unlike a repartition, a rebalance splits a skewed partition across several tasks.
            partitioned_df = df if laid_out else df.hint("rebalance", self.partition_by)
            writer = self.file_format.writer(partitioned_df).partitionBy(
                self.partition_by
            )
        else:
            writer = self.file_format.writer(df)
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        return writer.option("partitionOverwriteMode", "static")

    def _partitions_of(self, df: DataFrame) -> set[str]:
        return {
            str(value) for (value,) in df.select(self.partition_by).distinct().collect()
        }


class Table(StoredTable):
    """A table that is fully overwritten on each write."""

    def exists(self) -> bool:
        """Return whether the last write completed."""
        return self.folder.has(SUCCESS_MARKER)

    def read(self) -> DataFrame:
        """Read the table. Raise on an incomplete write rather than return partial data."""
        if not self.exists():
            raise IncompleteTableError(
                f"{self.folder.path} holds no completely written table"
            )
        return self._read([self.folder])

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must not read from this table."""
        self._writer(df).save(self.root.claim(self.name).path, mode="overwrite")

    def _current(self) -> list[Folder]:
        return [self.folder] if self.exists() else []


class PartitionedTable(StoredTable):
    """A table whose partitions can be overwritten individually."""

    def partitions(self) -> list[str]:
        """Return the partition values that have a folder, in ascending order."""
        return [
            name.partition("=")[2]
            for (name,) in self.folder.find(f"{self.partition_by}=*")
        ]

    def parts(self) -> dict[str, Folder]:
        """Return the partition folders, keyed by partition value."""
        return {
            value: self.folder / self._folder_name(value) for value in self.partitions()
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all rows, or only the given partitions without listing the others."""
        if partitions is None:
            return self._read([self.folder] if self.root.has(self.name) else [])
        names = [self._folder_name(value) for value in partitions]
        return self._read(
            [self.folder / name for name in names if self.folder.has(name)]
        )

    def read_in_bounded_tasks(
        self, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Like ``read``, but limit rows per task for a memory-intensive aggregation or shuffle.

        Spark splits a scan across cores, and beyond that only by compressed size, so one task
        can receive millions of narrow rows. This method distributes partitions round-robin
        across as many scans as the row count requires. Small inputs use a single scan.
        """
        spark, df = self.root.spark, self.read(partitions)
        values = self.partitions() if partitions is None else sorted(partitions)
        rows_per_scan = (
            limits.get_max_task_rows(spark) * spark.sparkContext.defaultParallelism
        )
        num_scans = min(math.ceil(df.count() / rows_per_scan), len(values))
        if num_scans <= 1:
            return df
        return reduce(
            DataFrame.union, (self.read(values[i::num_scans]) for i in range(num_scans))
        )

    def start_from(self, df: DataFrame) -> None:
        """Initialize the table with ``df``, unless it already holds a completed write."""
        if not self.partitions() or self.folder.has("_temporary"):
            self.replace(df)

    def replace(self, df: DataFrame, laid_out: bool = False) -> None:
        """Overwrite the whole table with ``df``."""
        writer = self._writer(df, laid_out=laid_out)
        writer.save(self.root.claim(self.name).path, mode="overwrite")

    def replace_partition(self, partition: str, df: DataFrame) -> None:
        """Overwrite one partition with ``df``, even if ``df`` is empty."""
        target = self.root.claim(self.name) / self._folder_name(partition)
        self._writer(df, one_partition=True).save(target.path, mode="overwrite")

    def replace_partitions(
        self, partitions: Collection[str], df: DataFrame, laid_out: bool = False
    ) -> None:
        """Overwrite exactly ``partitions``, truncating those that have no rows in ``df``."""
        if not partitions:
            return
        files_before = {
            partition: self._files_of(partition) for partition in partitions
        }
        df = df.filter(col(self.partition_by).isin(*partitions))
        writer = self._writer(df, laid_out=laid_out).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.save(self.root.claim(self.name).path, mode="overwrite")
        # Dynamic partition overwrite skips partitions that have no incoming rows.
        for partition, files in files_before.items():
            if files and files == self._files_of(partition):
                self.replace_partition(
                    partition, empty_dataframe(self.root.spark, self.schema)
                )

    def take_files_of(self, source: "PartitionedTable") -> None:
        """Move the data files of ``source`` into the matching partitions of this table.

        Each file is always in exactly one of the two tables, so an interrupted move can resume.
        """
        target = self.root.claim(self.name)
        for partition, file in source.folder.find(f"{self.partition_by}=*/part-*"):
            (source.folder / partition / file).move_to(target / partition / file)

    def _files_of(self, partition: str) -> list[tuple[str, ...]]:
        return self.folder.find(f"{self._folder_name(partition)}/part-*")

    def _current(self) -> list[Folder]:
        return [self.folder] if self.partitions() else []

    def _folder_name(self, partition: str) -> str:
        if not partition.replace("-", "").isalnum():
            raise ValueError(f"{partition!r} is not a plain partition value")
        return f"{self.partition_by}={partition}"


class _Commit(NamedTuple):
    number: int
    label: str

    @classmethod
    def parse(cls, folder_name: str) -> Self:
        number, _, label = folder_name.removeprefix("commit=").partition("_")
        return cls(int(number), label)

    @property
    def folder_name(self) -> str:
        return f"commit={self.number:06d}_{self.label}"


class _CommitPartition(NamedTuple):
    commit: _Commit
    partition: str
    folder: Folder


class _CommittedTable(StoredTable):
    def labels(self) -> list[str]:
        """Return the labels of completed commits, oldest first."""
        return [commit.label for commit in self._commits()]

    def start_from(self, df: DataFrame) -> None:
        """Initialize the table with ``df``, unless it already has a completed commit."""
        if not self._commits():
            self._commit(df, "start")

    def _commits(self, pattern: str = f"commit=*/{SUCCESS_MARKER}") -> list[_Commit]:
        return sorted(_Commit.parse(names[0]) for names in self.folder.find(pattern))

    def _commit(self, df: DataFrame, label: str, laid_out: bool = False) -> _Commit:
        if not label.replace("-", "").isalnum():
            raise ValueError(
                f"a label consists of letters, digits and hyphens, unlike {label!r}"
            )
        # Incomplete writes keep their commit number, so nothing is ever overwritten.
        number = 1 + max(
            (commit.number for commit in self._commits("commit=*")), default=0
        )
        commit = _Commit(number, label)
        target = self.folder / commit.folder_name
        self._writer(df, laid_out=laid_out).save(target.path, mode="errorifexists")
        return commit

    def _pieces(self) -> list[_CommitPartition]:
        """Return the partitions of all completed commits, oldest first."""
        completed = set(self._commits())
        paths = self.folder.find(f"commit=*/{self.partition_by}=*")
        return [
            _CommitPartition(
                commit, name.partition("=")[2], self.folder / commit.folder_name / name
            )
            for commit, name in sorted(
                (_Commit.parse(parent), child) for parent, child in paths
            )
            if commit in completed
        ]


class VersionedTable(_CommittedTable):
    """A table rewritten from its previous version. Readers see the latest committed version."""

    def publish(self, df: DataFrame, label: str) -> None:
        """Commit ``df`` as the next version. If interrupted, the previous one stays current."""
        self._commit(df, label)

    def read_after(self, num_commits: int) -> DataFrame:
        """Read the table as of the first ``num_commits`` commits listed by ``labels``."""
        return self._read(
            [self.folder / c.folder_name for c in self._commits()[:num_commits][-1:]]
        )

    def version(self) -> int:
        """Return the current version number, or 0 before the first commit."""
        return max((commit.number for commit in self._commits()), default=0)

    def _current(self) -> list[Folder]:
        return [self.folder / commit.folder_name for commit in self._commits()[-1:]]


class AppendTable(_CommittedTable):
    """A table written by appending atomic batches."""

    def read(self, labels: Collection[str] | None = None) -> DataFrame:
        """Read all batches, or only those with the given labels."""
        batches = self.parts()
        selected_labels = (
            batches.keys() if labels is None else batches.keys() & set(labels)
        )
        return self._read([batches[label] for label in sorted(selected_labels)])

    def read_labelled(
        self, column: str, labels: Collection[str] | None = None
    ) -> DataFrame:
        """Like ``read``, but add each row's batch label as ``column``."""
        label = regexp_extract(input_file_name(), "/commit=[0-9]+_([^/]+)/[^/]+$", 1)
        return self.read(labels).withColumn(column, label)

    def read_except(self, label: str) -> DataFrame:
        """Read all batches except ``label``, so a retried batch does not see its own output."""
        return self._read(
            [folder for name, folder in self.parts().items() if name != label]
        )

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append a batch, superseding any with the same label so that retries are idempotent."""
        self._commit(df, label or uuid.uuid4().hex)

    def parts(self) -> dict[str, Folder]:
        """Return the batch folders, keyed by label."""
        return {
            commit.label: self.folder / commit.folder_name for commit in self._commits()
        }

    def _current(self) -> list[Folder]:
        return list(self.parts().values())


class UpsertTable(_CommittedTable):
    """A partitioned table that applies upserts by rewriting only the affected partitions.

    The partition column must have a bounded set of plain, non-null values, such as months.
    """

    def upsert(
        self, changes: DataFrame, label: str, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``changes``, unless a batch with this label is already committed.

        ``merge_fn`` receives the union of the changes and the existing rows of their partitions,
        and reduces it to one row per key. The data and label are committed atomically.
        """
        if label in self.labels():
            return
        if stored := self._newest_partitions():
            affected = [
                stored[value]
                for value in self._partitions_of(changes)
                if value in stored
            ]
            changes = changes.unionByName(self._read(affected))
        self._commit(merge_fn(changes), label)

    def _newest_partitions(self) -> dict[str, Folder]:
        return {part.partition: part.folder for part in self._pieces()}

    def _current(self) -> list[Folder]:
        return list(self._newest_partitions().values())


@dataclass(frozen=True)
class CompactableTable(_CommittedTable):
    """A partitioned table that supports batch appends and partition compaction."""

    _own_commits: set[_Commit] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all rows, or only the given partitions."""
        active, _ = self._live_and_replaced()
        selected = [
            part
            for part in active
            if partitions is None or part.partition in partitions
        ]
        return self._read([part.folder for part in selected])

    def append(self, df: DataFrame, label: str, laid_out: bool = False) -> None:
        """Append a batch. Skip it if its label is already committed, even if since compacted."""
        if label == _COMPACTION_LABEL:
            raise ValueError(f"the label {label!r} is reserved")
        if label not in self.labels():
            self._own_commits.add(self._commit(df, label, laid_out))

    def fold(self, df: DataFrame) -> list[str]:
        """Commit a compaction: atomically replace the partitions in ``df``, without rebalancing.

        Superseded files written by this instance are deleted. Those from earlier runs are no
        longer read, and their folder paths are returned for external cleanup.
        """
        self._own_commits.add(self._commit(df, _COMPACTION_LABEL, laid_out=True))
        _, superseded = self._live_and_replaced()
        for part in superseded:
            if part.commit in self._own_commits:
                part.folder.remove()
        return [
            part.folder.path
            for part in superseded
            if part.commit not in self._own_commits
        ]

    def _live_and_replaced(
        self,
    ) -> tuple[list[_CommitPartition], list[_CommitPartition]]:
        parts = self._pieces()
        last_compaction = {
            p.partition: p.commit.number
            for p in parts
            if p.commit.label == _COMPACTION_LABEL
        }
        active = [
            p for p in parts if p.commit.number >= last_compaction.get(p.partition, 0)
        ]
        return active, [
            p for p in parts if p.commit.number < last_compaction.get(p.partition, 0)
        ]

    def _current(self) -> list[Folder]:
        return [part.folder for part in self._live_and_replaced()[0]]
