"""Tables and views registered in the Spark catalog."""

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from starload import limits
from starload.errors import ForeignTableError
from starload.functions.text import NULL_FIELD, replace_delimiters
from starload.sources.folders import Folder
from starload.sources.formats import QuotedCsv


def _validate_identifier(name: str) -> str:
    if not name.isidentifier():
        raise ValueError(f"{name!r} is not a plain identifier")
    return name


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@dataclass(frozen=True)
class TableDefinition:
    """A catalog table definition: delimited text if ``separator`` is set, otherwise ORC."""

    name: str
    schema: StructType
    separator: str | None = None
    partition_by: str | None = None
    cluster_by: str | None = None
    buckets: int = 1

    def clauses(self) -> str:
        """Build the DDL clauses that follow the table name in ``CREATE TABLE``."""
        clauses = [
            f"({self.schema.toDDL()})",
            "USING csv" if self.separator else "USING orc",
        ]
        if self.separator:
            options = {
                **QuotedCsv.OPTIONS,
                "sep": self.separator,
                "nullValue": self._null_field,
            }
            options_sql = ", ".join(
                f"{name} {_sql_literal(str(value))}" for name, value in options.items()
            )
            clauses.append(f"OPTIONS ({options_sql})")
        if self.partition_by:
            clauses.append(f"PARTITIONED BY ({self.partition_by})")
        if key := self.cluster_by:
            clauses.append(
                f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.buckets} BUCKETS"
            )
        return " ".join(clauses)

    def prepare(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table for insertion. In text, embedded delimiters become spaces."""
        df = df.select(*(col(field.name).cast(field.dataType) for field in self.schema))
        if self.separator:
            string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
            return df.withColumns(
                {c: replace_delimiters(c, self.separator) for c in string_columns}
            )
        if self.cluster_by:
            return _rebalance_by_bucket(
                df, self.cluster_by, self.buckets, self.partition_by
            )
        return df.hint("rebalance", self.partition_by) if self.partition_by else df

    @property
    def _null_field(self) -> str:
        # Stored values never contain the separator, so none can collide with this null marker.
        return NULL_FIELD + self.separator


def _rebalance_by_bucket(
    df: DataFrame, key: str, buckets: int, partition_by: str | None
) -> DataFrame:
    """Rebalance by bucket ID to reduce the file count while still splitting oversized buckets."""
    bucketed_df = df.withColumn("_bucket", pmod(F.hash(key), lit(buckets)))
    return bucketed_df.hint("rebalance", *filter(None, [partition_by, "_bucket"])).drop(
        "_bucket"
    )


def _copy_name(table: TableDefinition, partition: str, source_folder: Folder) -> str:
    """Fingerprint a partition. Spark's file names include a write ID, so a rewrite changes it."""
    hash_inputs = [
        table.clauses(),
        partition,
        *(name for (name,) in source_folder.find("part-*")),
    ]
    return uuid.uuid5(uuid.NAMESPACE_URL, "/".join(hash_inputs)).hex


@dataclass(frozen=True)
class Database:
    """A catalog database whose tables are stored under ``folder``."""

    name: str
    folder: Folder

    @classmethod
    def create(cls, folder: Folder, name: str | None = None) -> Self:
        """Create the database if it does not exist. The default name is derived from its path."""
        name = _validate_identifier(
            name or f"starload_{uuid.uuid5(uuid.NAMESPACE_URL, folder.path).hex}"
        )
        folder.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_sql_literal(folder.path)}"
        )
        return cls(name, folder)

    def replace_view(self, name: str, query: str) -> None:
        """Create or replace the view ``name`` from ``query``."""
        self.folder.spark.sql(
            f"CREATE OR REPLACE VIEW {self.name}.{_validate_identifier(name)} AS {query}"
        )

    def recreate_table(self, table: TableDefinition) -> None:
        """Create an empty table, replacing any version previously created here.

        Each version gets its own external location, so dropping the old table deletes no files.
        """
        qualified_name = self._own_name(table.name)
        self._define(
            qualified_name, table, self.folder.claim(table.name) / uuid.uuid4().hex
        )

    def mirror(
        self,
        table: TableDefinition,
        partitions: Mapping[str, Folder],
        read_partitions: Callable[[list[str]], DataFrame],
    ) -> list[str]:
        """Sync a stored table's ``partitions`` to a catalog table, copying them into its layout.

        An unpartitioned table is passed as a single entry. Each copy is named by a fingerprint of
        its source files, so only new and rewritten partitions are read; their names are returned.
        Safe to rerun after an interruption. Stale copies are not deleted.
        """
        qualified_name = self._own_name(table.name)
        folder = self.folder.claim(table.name)
        copy_names = {
            partition: _copy_name(table, partition, source)
            for partition, source in partitions.items()
        }
        changed_partitions = [
            partition
            for partition, copy_name in copy_names.items()
            if not folder.has(copy_name)
        ]
        if changed_partitions:
            staging_folder = self._write_draft(
                table, read_partitions(changed_partitions), folder
            )
            for partition in changed_partitions:
                staged_copy = (
                    staging_folder / f"{table.partition_by}={partition}"
                    if table.partition_by
                    else staging_folder
                )
                # Spark does not create a directory for an empty partition.
                staged_copy.touch("_created")
                staged_copy.move_to(folder / copy_names[partition])
        if not table.partition_by:
            self._define(
                qualified_name,
                table,
                folder / max(copy_names.values(), default="empty"),
            )
            return changed_partitions
        self._define(qualified_name, table, folder / "empty")
        partition_specs = " ".join(
            f"PARTITION ({table.partition_by} = {_sql_literal(partition)}) "
            f"LOCATION {_sql_literal((folder / copy_name).path)}"
            for partition, copy_name in copy_names.items()
        )
        if partition_specs:
            self.folder.spark.sql(f"ALTER TABLE {qualified_name} ADD {partition_specs}")
        return changed_partitions

    def insert(self, table: TableDefinition, df: DataFrame) -> None:
        """Append ``df`` to a table, keeping only the columns in the table's schema."""
        table.prepare(df).write.insertInto(self._own_name(table.name))

    def replace_bucketed_table(
        self, name: str, df: DataFrame, key: str, buckets: int | None = None
    ) -> DataFrame:
        """Overwrite an ORC table with ``df``, bucketed by ``key``, and return the catalog table.

        Tables with the same bucket count (by default, one per shuffle partition) can be joined
        and grouped on their bucket keys without a shuffle.
        """
        spark = self.folder.spark
        qualified_name = self._own_name(name)
        buckets = buckets or limits.get_shuffle_partitions(spark)
        writer = (
            _rebalance_by_bucket(df, key, buckets, None)
            .write.bucketBy(buckets, key)
            .sortBy(key)
        )
        writer.saveAsTable(
            qualified_name,
            format="orc",
            mode="overwrite",
            path=self.folder.claim(name).path,
        )
        return spark.table(qualified_name)

    def _define(
        self, qualified_name: str, table: TableDefinition, location: Folder
    ) -> None:
        location.touch("_created")
        spark = self.folder.spark
        spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
        spark.sql(
            f"CREATE TABLE {qualified_name} {table.clauses()} LOCATION {_sql_literal(location.path)}"
        )

    def _write_draft(
        self, table: TableDefinition, df: DataFrame, folder: Folder
    ) -> Folder:
        """Write ``df`` via a temporary staging table, since Spark only buckets table writes."""
        staging_name = f"draft_{uuid.uuid4().hex}"
        self._define(f"{self.name}.{staging_name}", table, folder / staging_name)
        try:
            table.prepare(df).write.insertInto(f"{self.name}.{staging_name}")
        finally:
            self.folder.spark.sql(f"DROP TABLE {self.name}.{staging_name}")
        return folder / staging_name

    def _own_name(self, name: str) -> str:
        qualified_name = f"{self.name}.{_validate_identifier(name)}"
        if self.folder.spark.catalog.tableExists(
            qualified_name
        ) and not self.folder.owns(name):
            raise ForeignTableError(
                f"the table {qualified_name} was not created in {self.folder.path}"
            )
        return qualified_name
