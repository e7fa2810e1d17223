"""Personal data (PII) detection by bootstrapped contextual extraction, using only Spark built-ins.

Strict regexes provide seed entities, and the surrounding words provide lexical patterns such as
``call me _``. If most of a pattern's identifiers are known to be of one kind, that label propagates
to its other identifiers, which yield further patterns in the next pass (after Riloff and Jones,
AAAI 1999). Their token shapes, such as ``<9999/9999999>``, are scored like any other pattern and
detect the new format in unseen contexts (after Collins and Singer, EMNLP 1999).
"""

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    get,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sha2,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from starload.llm.corpus import select_document_texts
from starload.llm.spans import find_spans, summarise_spans
from starload.operators.lookup import lookup_join
from starload.runtime import materialize_as_table
from starload.sources.inputs import read_input

# Seed regexes. Lookbehinds and possessive quantifiers keep matching linear on very long runs.
SEED_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_OCTET_PATTERN = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Candidate identifiers: groups of digits, or a token containing a digit or an at sign.
_CANDIDATE_PATTERN = (
    r"(?<![\w@+./-])(?:"
    r"[+(]?[0-9]++(?:[\x20()./-]{1,2}[0-9]++(?![\w@]))++"
    r"|(?=[A-Za-z_+./-]*+[0-9@])[\w@+]++(?:[./-][\w@+]++)*+)"
)
_CONTEXT_CHARS = 64


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds and limits for bootstrapping from the seed entities.

    Attributes:
        passes: maximum number of passes over the pattern-identifier graph.
        min_support: minimum number of known identifiers of one kind that a pattern must match.
        min_confidence: minimum pattern confidence, computed as the summed confidence of those
            identifiers divided by one more than the pattern's total identifier count.
        min_context_share: minimum fraction of an identifier's contexts that must match accepted
            patterns. It is then treated as known: detected in any context and used to learn
            new patterns.
        min_chars: minimum identifier length.
    """

    passes: int = 3
    min_support: int = 5
    min_confidence: float = 0.6
    min_context_share: float = 0.5
    min_chars: int = 6


def find_personal_data(
    docs: DataFrame, settings: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return personal data spans, each with a ``confidence`` score.

    Seeds have a kind from ``SEED_PATTERNS`` and confidence 1. Identifiers inferred from context
    have the kind ``likely_<kind>`` and never overlap a seed. Confidence ties resolve to the kind
    that sorts last alphabetically. A null or empty text has no spans, and texts are never
    truncated. Duplicate texts add no evidence. Null and duplicate ids are handled as in
    ``deduplicate_by_key``.
    """
    mentions = materialize_as_table(
        _extract_mentions(select_document_texts(docs), settings.min_chars)
    )
    patterns, identifiers = bootstrap(mentions, settings)
    candidates = mentions.filter("kind IS NULL").drop("kind")
    pattern_matches = lookup_join(
        candidates.withColumn("pattern", _explode_context_patterns()),
        patterns,
        ["pattern"],
    )
    identifier_matches = lookup_join(candidates, identifiers, ["identifier"])
    columns = ["doc_id", "kind", "start", "end", "confidence"]
    best_matches = _select_most_confident(
        pattern_matches.select(columns).union(identifier_matches.select(columns)),
        "doc_id",
        "start",
        "end",
    )
    seeds = mentions.filter("kind IS NOT NULL").withColumn("confidence", lit(1.0))
    inferred_spans = best_matches.withColumn("kind", concat(lit("likely_"), "kind"))
    return seeds.select(columns).unionByName(inferred_spans)


def bootstrap(
    mentions: DataFrame, settings: BootstrapConfig
) -> tuple[DataFrame, DataFrame]:
    """Alternately score patterns and identifiers; return those accepted, with kind and confidence.

    ``mentions`` has ``identifier``, ``context`` (an array of patterns) and, for seeds, ``kind``.
    Confidence is frozen once assigned, so a pattern cannot reinforce itself through its matches.
    """
    contexts = materialize_as_table(mentions.select("identifier", "context").distinct())
    edges = contexts.select(
        "identifier", _explode_context_patterns().alias("pattern")
    ).distinct()
    edges = materialize_as_table(edges)
    seeds = mentions.filter("kind IS NOT NULL").withColumn("confidence", lit(1.0))
    identifiers = materialize_as_table(_select_most_confident(seeds, "identifier"))
    patterns = identifiers.withColumnRenamed("identifier", "pattern").filter(lit(False))
    for _ in range(settings.passes):
        scored = _score_patterns(edges, identifiers, settings)
        new_patterns = materialize_as_table(
            scored.join(patterns, "pattern", "left_anti")
        )
        if new_patterns.isEmpty():
            break
        patterns = patterns.union(new_patterns)
        scored = _score_identifiers(contexts, patterns, settings)
        new_identifiers = materialize_as_table(
            scored.join(identifiers, "identifier", "left_anti")
        )
        if new_identifiers.isEmpty():
            break
        identifiers = identifiers.union(new_identifiers)
    return patterns, identifiers


def _score_patterns(
    edges: DataFrame, identifiers: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    stats_by_kind = (
        lookup_join(edges, identifiers, ["identifier"], "left")
        .groupBy("pattern", "kind")
        .agg(count("*").alias("support"), F.sum("confidence").alias("evidence"))
    )
    total_support = F.sum("support").over(Window.partitionBy("pattern"))
    confidence = F.round(col("evidence") / (total_support + 1), 6)
    accepted = stats_by_kind.withColumn("confidence", confidence).filter(
        (col("support") >= settings.min_support)
        & (col("confidence") >= settings.min_confidence)
    )
    return _select_most_confident(accepted, "pattern")


def _score_identifiers(
    contexts: DataFrame, patterns: DataFrame, settings: BootstrapConfig
) -> DataFrame:
    edges = contexts.withColumn("pattern", _explode_context_patterns())
    matched = lookup_join(edges, patterns, ["pattern"], "left")
    stats_by_kind = (
        _select_most_confident(matched, "identifier", "context")
        .groupBy("identifier", "kind")
        .agg(count("*").alias("contexts"), F.max("confidence").alias("confidence"))
    )
    context_share = col("contexts") / F.sum("contexts").over(
        Window.partitionBy("identifier")
    )
    accepted = stats_by_kind.withColumn("share", context_share).filter(
        col("kind").isNotNull() & (col("share") >= settings.min_context_share)
    )
    return _select_most_confident(accepted, "identifier")


def _select_most_confident(df: DataFrame, *keys: str) -> DataFrame:
    best = F.max(struct("confidence", "kind")).alias("best")
    return df.groupBy(*keys).agg(best).select(*keys, "best.kind", "best.confidence")


def _explode_context_patterns() -> Column:
    return explode("context")


def _extract_mentions(texts: DataFrame, min_chars: int) -> DataFrame:
    """Extract seeds, plus candidates (null ``kind``) that overlap no seed, with their contexts."""
    # Prefilter: every pattern requires one of these characters, and most prose has none.
    filtered_texts = texts.filter(col("text").rlike("[0-9@]"))
    spans = find_spans(
        filtered_texts,
        {**SEED_PATTERNS, "candidate": _CANDIDATE_PATTERN},
        _CONTEXT_CHARS,
    )
    spans = spans.filter(_is_valid(col("kind"), col("value"), min_chars))
    is_seed = col("kind") != "candidate"
    doc_window = Window.partitionBy("doc_id")
    prev_seed_end = F.max(when(is_seed, col("end"))).over(doc_window.orderBy("start"))
    next_seed_start = F.min(when(is_seed, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps_seed = (prev_seed_end > col("start")) | (next_seed_start < col("end"))
    # A seed's format is known exactly, so its token shape would only add values the format rejects.
    shape = when(~is_seed, _token_shape(col("value")))
    context = array_append(_build_context_patterns(col("before"), col("after")), shape)
    return (
        spans.withColumn("overlaps", coalesce(overlaps_seed, lit(False)))
        .filter(is_seed | ~col("overlaps"))
        .select(
            *("doc_id", "start", "end"),
            when(is_seed, col("kind")).alias("kind"),
            # Hash identifiers so the persisted graph is not itself a list of personal data.
            sha2(lower("value"), 256).alias("identifier"),
            array_compact(context).alias("context"),
        )
    )


def _is_valid(kind: Column, value: Column, min_chars: int) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    return (
        when(
            kind == "ip", value.rlike(rf"^{_OCTET_PATTERN}(?:\.{_OCTET_PATTERN}){{3}}$")
        )
        .when(kind == "card", length(digits).between(14, 19) & _passes_luhn(digits))
        .when(kind == "phone", length(digits).between(10, 15))
        .when(kind == "candidate", length(value) >= min_chars)
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = (F.ascii(digit) - ord("0")) * (index % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(split(reverse(digits), ""), weight_digit)
    return aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0


def _token_shape(value: Column) -> Column:
    char_classes = "9" * len(string.digits) + "a" * len(string.ascii_letters)
    shape = translate(value, string.digits + string.ascii_letters, char_classes)
    return concat(lit("<"), shape, lit(">"))


def _build_context_patterns(before: Column, after: Column) -> Column:
    """Build the lexical patterns around a mention; each is null if the line has too few words."""

    def tokenize(line: Column) -> Column:
        return regexp_extract_all(lower(line), lit(r"\p{L}+"), 0)

    left = reverse(tokenize(substring_index(before, "\n", -1)))
    right = tokenize(substring_index(after, "\n", 1))
    slot, space = lit("_"), lit(" ")
    return array(
        concat(get(left, 0), space, slot),
        concat(get(left, 1), space, get(left, 0), space, slot),
        concat(get(left, 0), space, slot, space, get(right, 0)),
        concat(slot, space, get(right, 0), space, get(right, 1)),
    )


def personal_data_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and list the personal data spans in each document."""
    docs = read_input(spark, data_dir, "documents")
    return summarise_spans(docs, find_personal_data(docs), list(SEED_PATTERNS))
