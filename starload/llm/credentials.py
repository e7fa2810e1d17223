"""Scan text for secrets by matching known patterns and decoding encoded candidates.

All regex matching runs in Spark. Only encoded candidates, not full texts, are parsed in Python.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode_outer,
    length,
    regexp_extract,
    when,
    zeroifnull,
)

from starload.llm.corpus import select_document_texts
from starload.llm.key_formats import CANDIDATE_PATTERN, confirm
from starload.llm.spans import find_spans, summarise_spans
from starload.sources.inputs import read_input

# Patterns reported without decoding: credential assignments, access key ids and long hex strings.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?"""
        r"([A-Za-z0-9+/_.=-]++)"
    ),
    "access": r"AKIA[A-Z0-9]{14,}+",
    "hex": r"[0-9a-f]{16,}+",
}
MIN_ASSIGNED_CHARS = 12
_CONFIRMED_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Return detected secret spans: ``doc_id``, ``kind``, ``start``, ``end`` and ``confirmed``.

    ``SECRET_PATTERNS`` matches are reported without decoding. ASCII-armored blocks, three-part
    tokens and base64 or hex strings are reported only if they decode to a private key or signed
    token with consistent lengths. In that case ``kind`` names the format and ``confirmed`` is
    true. Candidates that decode to public keys, certificates or random data are not reported.

    Null or empty text yields no spans, and text of any length is scanned in full. Spans of
    different kinds may overlap. Null and duplicate ids are handled by ``deduplicate_by_key``.
    """
    kind, value = col("kind"), col("value")
    is_encoded = kind == "encoded"
    parse_udf = arrow_udf(
        _confirm_candidates, "array<struct<kind: string, start: long, end: long>>"
    )
    spans = find_spans(
        select_document_texts(docs), {**SECRET_PATTERNS, "encoded": CANDIDATE_PATTERN}
    )
    parsed = spans.withColumn(
        "parsed", explode_outer(parse_udf(when(is_encoded, value)))
    )
    assigned_chars = length(regexp_extract(value, SECRET_PATTERNS["assign"], 1))
    is_secret = (
        when(is_encoded, col("parsed.kind").isNotNull())
        .when(kind == "assign", assigned_chars >= MIN_ASSIGNED_CHARS)
        .otherwise(True)
    )
    return parsed.filter(is_secret).select(
        "doc_id",
        coalesce("parsed.kind", "kind").alias("kind"),
        (col("start") + zeroifnull("parsed.start")).alias("start"),
        coalesce(col("start") + col("parsed.end"), "end").alias("end"),
        is_encoded.alias("confirmed"),
    )


def _confirm_candidates(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for candidates in batches:
        confirmed_spans = [
            confirm(text) if text else None for text in candidates.to_pylist()
        ]
        yield pa.array(confirmed_spans, pa.list_(_CONFIRMED_SPAN_TYPE))


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the secret spans in each document."""
    docs = read_input(spark, data_dir, "documents")
    return summarise_spans(docs, find_secrets(docs), list(SECRET_PATTERNS))
