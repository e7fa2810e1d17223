"""Document normalization, plus transformations and expressions shared by corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, regexp_extract_all, struct, transform

from starload.runtime import materialize_as_table, ensure_min_parallelism

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def deduplicate_by_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return one row per key, selecting ``key`` (cast to long) and ``columns``.

    Rows with a null key are dropped. Among duplicates, the greatest row ordered by ``columns`` is
    kept. A key-only scan checks for duplicates first, so text is not shuffled for deduplication
    when the keys are already unique.
    """
    df = df.select(col(key).cast("long"), *columns).filter(col(key).isNotNull())
    if df.groupBy(key).count().filter("count > 1").isEmpty():
        return ensure_min_parallelism(df)
    return (
        df.groupBy(key).agg(F.max(struct(*columns)).alias("row")).select(key, "row.*")
    )


def select_document_texts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` per document, replacing null text with an empty string."""
    return deduplicate_by_key(docs, "doc_id", "text").fillna({"text": ""})


def map_and_materialize(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Run ``mapInArrow`` with a 4 MB batch limit and materialize the result.

    With Spark's 64 MB default, each task would hold several times that much outside the JVM heap.
    """
    conf = df.sparkSession.conf
    original_batch_bytes = conf.get(_BATCH_BYTES_CONF)
    conf.set(_BATCH_BYTES_CONF, "4m")
    try:
        return materialize_as_table(df.mapInArrow(func, schema))
    finally:
        conf.set(_BATCH_BYTES_CONF, original_batch_bytes)


def split_words(text: Column | str) -> Column:
    """Split ``text`` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    A named column is not enough: the optimizer may inline it into a filter or a lambda, where it
    is re-evaluated for every array element.
    """
    return transform(array(value), lambda bound: func(bound))[0]
