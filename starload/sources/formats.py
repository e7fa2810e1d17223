"""File formats. Each defines its writer and reader together to keep them consistent."""

import uuid
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame, DataFrameReader, DataFrameWriter
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    regexp_replace,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from starload.functions.text import (
    CONTROL_A,
    NULL_FIELD,
    TAB,
    replace_delimiters,
    split_fields,
)


class FileFormat(Protocol):
    """Interface for writing a stored table to files and reading it back."""

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a configured writer for ``df``. The caller sets the save mode and path."""

    def read(
        self, reader: DataFrameReader, paths: list[str], schema: StructType
    ) -> DataFrame:
        """Read ``paths`` into a DataFrame with exactly the columns of ``schema``."""


@dataclass(frozen=True)
class ColumnarFormat:
    """ORC or Parquet."""

    source: str

    def writer(self, df: DataFrame) -> DataFrameWriter:
        return df.write.format(self.source)

    def read(
        self, reader: DataFrameReader, paths: list[str], schema: StructType
    ) -> DataFrame:
        return (
            reader.schema(schema)
            .format(self.source)
            .load(paths)
            .selectExpr(*schema.names)
        )


@dataclass(frozen=True)
class DelimitedText:
    r"""Delimited text with one line per row, unquoted fields and ``\N`` as the null marker.

    Embedded delimiters become spaces; all other text is preserved. Spark's CSV reader cannot
    distinguish an unquoted empty string from null, so lines are joined and split manually. Values
    resembling the null marker (backslashes followed by ``N``) are escaped with an extra backslash.
    """

    separator: str

    def writer(self, df: DataFrame) -> DataFrameWriter:
        line = concat_ws(self.separator, *(self._encode(field) for field in df.schema))
        return df.select(line.alias("value")).write.format("text")

    def read(
        self, reader: DataFrameReader, paths: list[str], schema: StructType
    ) -> DataFrame:
        lines_df = reader.text(paths, lineSep="\n")
        fields_df = lines_df.select(
            split_fields("value", self.separator).alias("fields")
        )
        return fields_df.select(
            *(
                self._decode(get("fields", index), field)
                for index, field in enumerate(schema)
            )
        )

    def _encode(self, field: StructField) -> Column:
        text = col(field.name).cast("string")
        if isinstance(field.dataType, StringType):
            text = regexp_replace(
                replace_delimiters(text, self.separator), r"\A\\+N\z", r"\\$0"
            )
        return coalesce(text, lit(NULL_FIELD))

    @staticmethod
    def _decode(text: Column, field: StructField) -> Column:
        value = when(text != NULL_FIELD, text)
        if isinstance(field.dataType, StringType):
            value = regexp_replace(value, r"\A\\(\\+N)\z", "$1")
        return value.cast(field.dataType).alias(field.name)


@dataclass(frozen=True)
class QuotedCsv:
    """RFC 4180 CSV that round-trips every value losslessly.

    Null is written as an empty field and an empty string as ``""``. Quoted line breaks make a file
    unsplittable, so files are capped at a size that a single task can handle.
    """

    compression: str = "none"

    ROWS_PER_FILE = 1_000_000
    OPTIONS = {
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    }

    def writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.format("csv").option("zlib.compress.level", "BEST_SPEED")
        return writer.options(
            maxRecordsPerFile=self.ROWS_PER_FILE,
            compression=self.compression,
            **self.OPTIONS,
        )

    def read(
        self, reader: DataFrameReader, paths: list[str], schema: StructType
    ) -> DataFrame:
        # Unquoted empty fields are always read as null. Setting a null marker that matches no
        # value prevents quoted empty strings from being read as null too.
        reader = reader.options(
            multiLine=True, nullValue=uuid.uuid4().hex, **self.OPTIONS
        )
        return reader.csv(paths, schema, mode="FAILFAST").selectExpr(*schema.names)


ORC = ColumnarFormat("orc")
PARQUET = ColumnarFormat("parquet")
TAB_TEXT = DelimitedText(TAB)
COMMA_TEXT = DelimitedText(",")
CONTROL_A_TEXT = DelimitedText(CONTROL_A)
QUOTED_CSV = QuotedCsv()
GZIPPED_CSV = QuotedCsv("gzip")
