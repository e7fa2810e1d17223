"""The ``warc`` format for ``spark.read`` and ``DataFrame.write``.

Files are opened through PyArrow, so a path can be any URI it supports (file, hdfs, s3, gs, abfs).
"""

import io
import logging
import operator
import uuid
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from starload.llm.warc.records import (
    CorruptArchiveError,
    Headers,
    encode_record,
    encode_gzip_member,
    read_records,
    split_http,
)

# Headers exposed as top-level columns. All others go in the ``headers`` map column.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}
_REQUIRED_COLUMNS = ("record_type", "record_id", "date")
_SCHEMA = pa.schema(
    {
        **dict.fromkeys(HEADER_COLUMNS, pa.string()),
        "content_length": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)
_COMPARISONS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}
_BATCH_BYTES = 2**22
_BUFFER_BYTES = 2**20


def register(spark: SparkSession) -> None:
    """Register the format with a session and enable filter pushdown for Python data sources.

    With ``spark.read.format("warc")``, load once per set of filters; ``read_warc`` is safe to reuse.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    # Spark resolves Python data sources in the thread's active session, which no public API sets.
    spark._jsparkSession.setActiveSession(spark._jsparkSession)


def read_warc(
    spark: SparkSession,
    uri: str,
    where: Column | str = "true",
    **options: str | int | bool,
) -> DataFrame:
    """Read records from a file, or from all ``*.warc`` and ``*.warc.gz`` files under a directory.

    Predicates in ``where`` on ``HEADER_COLUMNS`` are pushed down and evaluated before the payload
    is read. Missing headers are null, and a directory without archives yields no rows.

    Options:
        payloads: if false, read only the headers.
        partition_bytes: small files are packed into partitions up to this size; none is split.
        skip_damaged: if true, read a corrupt file up to its last intact record instead of failing.
    """
    register(spark)
    records_df = (
        spark.read.format(WarcSource.name()).options(**options).load(uri).where(where)
    )
    # Spark 4.1 shares one set of pushed predicates across all uses of a loaded Python source, so
    # reuse with different filters returns wrong rows. This condition blocks any further pushdown.
    return records_df.where(spark_partition_id() >= 0)


def write_warc(records_df: DataFrame, uri: str, **options: int) -> None:
    """Append rows in the reader's schema to a directory, as WARC files visible only on job commit.

    ``record_type``, ``record_id`` and ``date`` are required. Other null headers are omitted,
    and a null payload is written as empty.

    Options:
        compression: the gzip level, or 0 for uncompressed files.
        file_bytes: the size at which a task rolls over to a new file.
    """
    register(records_df.sparkSession)
    records_df.write.format(WarcSource.name()).options(**options).save(
        uri, mode="append"
    )


class WarcSource(api.DataSource):
    """Spark data source with one row per WARC record."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return from_arrow_schema(_SCHEMA)

    def reader(self, schema: StructType) -> "WarcReader":
        return WarcReader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError("archives are never overwritten; write to another folder")
        return WarcWriter(self.options)


class WarcReader(api.DataSourceReader):
    """Plans partitions by file size and filters records on headers before reading payloads."""

    def __init__(self, options: Mapping[str, str]):
        self._uri = options["path"]
        self._with_payloads = options.get("payloads", "true").lower() == "true"
        self._skips_damage = options.get("skip_damaged", "false").lower() == "true"
        self._partition_bytes = int(options.get("partition_bytes", 2**24))
        self._filters: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        self._filters = [
            predicate for predicate in filters if _is_header_filter(predicate)
        ]
        return [predicate for predicate in filters if not _is_header_filter(predicate)]

    def partitions(self) -> list[api.InputPartition]:
        file_system, path = FileSystem.from_uri(self._uri)
        files = [file_system.get_file_info(path)]
        if not files[0].is_file:
            entries = file_system.get_file_info(FileSelector(path, recursive=True))
            files = [
                f
                for f in entries
                if f.is_file and f.path.endswith((".warc", ".warc.gz"))
            ]
        file_groups, group_bytes = [[]], 0
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if group_bytes and group_bytes + file.size > self._partition_bytes:
                file_groups.append([])
                group_bytes = 0
            file_groups[-1].append(file.path)
            group_bytes += file.size
        return [api.InputPartition(paths) for paths in file_groups]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        file_system, _ = FileSystem.from_uri(self._uri)
        rows, batch_bytes = [], 0
        for row in chain.from_iterable(
            self._rows(file_system, path) for path in partition.value
        ):
            rows.append(row)
            batch_bytes += row["content_length"] + 1000
            if batch_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
                rows, batch_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _SCHEMA)

    def _rows(self, file_system: FileSystem, path: str) -> Iterator[dict]:
        with io.BufferedReader(
            file_system.open_input_file(path), _BUFFER_BYTES
        ) as file:
            try:
                for headers, block in read_records(
                    file, self._is_wanted, self._with_payloads
                ):
                    yield _to_row(headers, block, path)
            except CorruptArchiveError as error:
                if not self._skips_damage:
                    raise CorruptArchiveError(f"{path} is damaged: {error}") from error
                logging.getLogger(__name__).warning(
                    "skipping the rest of %s: %s", path, error
                )

    def _is_wanted(self, headers: Headers) -> bool:
        return all(_evaluate_filter(predicate, headers) for predicate in self._filters)


def _is_header_filter(predicate: api.Filter) -> bool:
    if isinstance(predicate, api.Not):
        return _is_header_filter(predicate.child)
    supported_types = (
        *_COMPARISONS,
        api.In,
        api.IsNull,
        api.IsNotNull,
        api.EqualNullSafe,
    )
    return (
        isinstance(predicate, supported_types)
        and predicate.attribute[0] in HEADER_COLUMNS
    )


def _evaluate_filter(predicate: api.Filter, headers: Headers) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, where None means unknown."""
    if isinstance(predicate, api.Not):
        child_result = _evaluate_filter(predicate.child, headers)
        return None if child_result is None else not child_result
    value = _get_header_value(headers, predicate.attribute[0])
    if isinstance(predicate, api.IsNull | api.IsNotNull):
        return (value is None) == isinstance(predicate, api.IsNull)
    if isinstance(predicate, api.EqualNullSafe):
        return value == predicate.value
    if value is None or predicate.value is None:
        return None
    if isinstance(predicate, api.In):
        return value in predicate.value or (None if None in predicate.value else False)
    return _COMPARISONS[type(predicate)](value, predicate.value)


def _get_header_value(headers: Headers, column: str) -> str | int | None:
    value = headers.get(HEADER_COLUMNS[column].lower())
    return int(value) if column == "content_length" else value


def _to_row(headers: Headers, block: bytes | None, path: str) -> dict:
    row = {column: _get_header_value(headers, column) for column in HEADER_COLUMNS}
    for name in HEADER_COLUMNS.values():
        headers.pop(name.lower(), None)
    if block is not None and (row["content_type"] or "").lower().startswith(
        "application/http"
    ):
        row["http_headers"], block = split_http(block)
    return {**row, "headers": list(headers.items()), "payload": block, "file": path}


@dataclass
class _WarcCommitMessage(api.WriterCommitMessage):
    paths: list[str]


class WarcWriter(api.DataSourceArrowWriter):
    """Writes temporary ``*.open`` files and renames only those from committed task attempts.

    Failed or duplicate task attempts therefore leave no output visible to readers.
    """

    def __init__(self, options: Mapping[str, str]):
        self._uri = options["path"]
        self._level = int(options.get("compression", 3))
        self._file_bytes = int(options.get("file_bytes", 2**28))

    def write(self, iterator: Iterator[pa.RecordBatch]) -> _WarcCommitMessage:
        file_system, output_dir = FileSystem.from_uri(self._uri)
        file_system.create_dir(output_dir)
        records = (
            self._encode(row) for batch in iterator for row in _iter_batch_rows(batch)
        )
        paths = []
        for first_record in records:
            paths.append(
                f"{output_dir}/{uuid.uuid4().hex}.warc{'.gz' if self._level else ''}"
            )
            with file_system.open_output_stream(
                f"{paths[-1]}.open", None, _BUFFER_BYTES
            ) as file:
                for record in chain([first_record], records):
                    file.write(record)
                    if file.tell() >= self._file_bytes:
                        break
        return _WarcCommitMessage(paths)

    def commit(self, messages: list[_WarcCommitMessage]) -> None:
        file_system, output_dir = FileSystem.from_uri(self._uri)
        file_system.create_dir(output_dir)
        for path in chain.from_iterable(message.paths for message in messages):
            file_system.move(f"{path}.open", path)

    def _encode(self, row: dict) -> bytes:
        if missing := [
            column for column in _REQUIRED_COLUMNS if row.get(column) is None
        ]:
            raise ValueError(f"a record lacks {', '.join(missing)}")
        headers = {name: row.get(column) for column, name in HEADER_COLUMNS.items()}
        headers |= dict(row.get("headers") or ()) | {"Content-Length": None}
        block = row.get("payload") or b""
        if row.get("http_headers") is not None:
            block = f"{row['http_headers']}\r\n\r\n".encode("latin-1") + block
        record = encode_record(
            {k: v for k, v in headers.items() if v is not None}, block
        )
        return encode_gzip_member(record, self._level) if self._level else record


def _iter_batch_rows(batch: pa.RecordBatch, chunk_size: int = 256) -> Iterator[dict]:
    for start in range(0, len(batch), chunk_size):
        yield from batch.slice(start, chunk_size).to_pylist()
