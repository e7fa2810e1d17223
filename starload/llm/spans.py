"""Regex span extraction using only Spark built-in expressions.

A span has ``doc_id``, ``kind``, ``start`` and ``end``. Offsets are zero-based code point positions,
and ``end`` is exclusive.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    inline,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from starload.llm.corpus import bind_once


def find_spans(
    texts: DataFrame, patterns: Mapping[str, str], context_chars: int = 0
) -> DataFrame:
    """Return the leftmost non-overlapping matches of each kind's pattern as spans with ``value``.

    ``before`` and ``after`` hold up to ``context_chars`` characters, stopping at the adjacent match
    of the same kind. Patterns must not match the empty string. Only the matches are shuffled.
    """
    text = col("text")
    match_arrays = (
        when(
            text.rlike(pattern), _extract_matches(text, kind, pattern, context_chars)
        ).otherwise(array())
        for kind, pattern in patterns.items()
    )
    matches = texts.select("doc_id", inline(concat(*match_arrays))).repartition(
        "doc_id"
    )
    # Spark does not report offsets, so derive them from a running sum of gap and match lengths.
    running_window = Window.partitionBy("doc_id", "kind").orderBy("number")
    end = F.sum(col("gap") + length("value")).over(running_window)
    start = end - length("value")
    return matches.select(
        "doc_id",
        "kind",
        start.alias("start"),
        end.alias("end"),
        "value",
        "before",
        "after",
    )


def _extract_matches(
    text: Column, kind: str, pattern: str, context_chars: int
) -> Column:
    def build_matches(gaps: Column) -> Column:
        return transform(
            regexp_extract_all(text, lit(pattern), 0),
            lambda value, index: struct(
                lit(kind).alias("kind"),
                index.alias("number"),
                length(gaps[index]).alias("gap"),
                value.alias("value"),
                right(gaps[index], lit(context_chars)).alias("before"),
                left(gaps[index + 1], lit(context_chars)).alias("after"),
            ),
        )

    return bind_once(split(text, pattern), build_matches)


def summarise_spans(
    docs: DataFrame, spans: DataFrame, base_kinds: Sequence[str]
) -> DataFrame:
    """Aggregate spans into one row per document.

    ``n_<kind>`` counts the spans of each base kind. ``spans`` is a comma-separated list of
    ``kind:start:end``, sorted by start and then by ``base_kinds`` order, with other kinds last.
    ``base_sha256`` hashes that list for the base kinds only, and ``n_added`` counts the rest.
    """
    kind_rank = array_position(lit(list(base_kinds)), col("kind"))
    is_added = kind_rank == 0
    label = concat_ws(":", "kind", "start", "end").alias("label")
    entry = struct("start", is_added.alias("is_added"), kind_rank.alias("place"), label)

    def concat_labels(entries: Column) -> Column:
        return array_join(sort_array(collect_list(entries))["label"], ",")

    summaries = spans.groupBy("doc_id").agg(
        *(count_if(col("kind") == kind).alias(f"n_{kind}") for kind in base_kinds),
        concat_labels(when(~is_added, entry)).alias("base_spans"),
        concat_labels(entry).alias("spans"),
        count_if(is_added).alias("n_added"),
    )
    doc_ids = docs.select(col("doc_id").cast("long")).dropna().distinct()
    return (
        doc_ids.join(summaries, "doc_id", "left")
        .fillna(0)
        .fillna("")
        .select(
            "doc_id",
            *(f"n_{kind}" for kind in base_kinds),
            sha2("base_spans", 256).alias("base_sha256"),
            "spans",
            "n_added",
        )
    )
