"""Rule-based document quality filtering, backed by a table of metrics and failure bitmasks.

Texts are scanned once to build the metrics table. Policies and ablations then use its bitmasks,
so evaluating another policy never rescans the texts. Only Spark built-in expressions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_and,
    bit_or,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    inline,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from starload.llm.corpus import (
    WORD_PATTERN,
    bind_once,
    select_document_texts,
    split_words,
)
from starload.runtime import materialize_as_table
from starload.sources.inputs import read_input

REPEAT_WINDOW = 5

# Failure condition per rule. Append only: a rule's position is its bit in persisted bitmasks.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "repeated_lines": "100 * dup_line_chars > 30 * n_chars",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "few_letters": "100 * n_letters < 50 * word_chars",
    "shouting": "100 * n_capitals > 50 * n_letters",
    "stuttering": "100 * n_doubled_words > 35 * n_words",
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules. A document is rejected if it fails any of them."""

    version: int
    rules: tuple[str, ...]

    def __post_init__(self):
        if unknown := set(self.rules) - RULES.keys():
            raise ValueError(f"unknown rules: {sorted(unknown)}")

    @property
    def mask(self) -> int:
        """Bitmask of this policy's rules."""
        return sum(RULE_BITS[name] for name in set(self.rules))

    def violations(self) -> Column:
        """Return ``failure_bits`` masked to this policy's rules."""
        return col("failure_bits").bitwiseAND(self.mask)

    def accepts(self) -> Column:
        """Return whether a metrics row passes this policy."""
        return self.violations() == 0


MINIMAL_POLICY = QualityPolicy(1, ("too_few_words", "repeated_passages"))
PROSE_POLICY = QualityPolicy(
    2,
    (
        *MINIMAL_POLICY.rules,
        "repeated_lines",
        "many_symbols",
        "odd_word_length",
        "few_letters",
        "shouting",
        "stuttering",
    ),
)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return one row per document: ``doc_id``, its metrics, and ``failure_bits`` for ``RULES``.

    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line, and
    ``dup_line_chars`` counts their characters. ``n_repeat_words`` counts words covered by 5-grams
    that occur more than once, and ``n_doubled_words`` counts words equal to the previous word.

    A null or empty text has all-zero metrics and fails ``too_few_words``. Texts are never
    truncated. Null and duplicate ids are handled as in ``deduplicate_by_key``.
    """
    metrics = select_document_texts(docs).select(
        "doc_id", _measure(col("text")).alias("measurements")
    )
    bitmask_sql = " | ".join(
        f"if({condition}, {RULE_BITS[name]}L, 0L)" for name, condition in RULES.items()
    )
    return metrics.select("doc_id", "measurements.*").withColumn(
        "failure_bits", F.expr(bitmask_sql)
    )


def apply_policy(metrics: DataFrame, policy: QualityPolicy = PROSE_POLICY) -> DataFrame:
    """Add ``kept``, ``policy_version`` and comma-separated ``failed_rules`` to the metrics."""
    failed_rules = (
        when(_fails_rule(policy.violations(), name), name) for name in RULES
    )
    return metrics.withColumns(
        {
            "kept": policy.accepts(),
            "policy_version": lit(policy.version),
            "failed_rules": concat_ws(",", *failed_rules),
        }
    )


def ablate_rules(metrics: DataFrame, policies: Sequence[QualityPolicy]) -> DataFrame:
    """Report what each rule of each policy rejects, and what disabling it would recover.

    ``failing_*`` counts the documents and words that fail the rule, and ``regained_*`` those that
    fail no other rule of the policy. ``sometimes_with`` and ``always_with`` are the bitwise OR and
    AND of the failing documents' violations. Empty input yields zeros.
    """
    bitmask_counts = metrics.groupBy("failure_bits").agg(
        count("*").alias("docs"), F.sum("n_words").alias("words")
    )

    def ablate_rule(policy: QualityPolicy, rule: str) -> Column:
        fails = _fails_rule(col("failure_bits"), rule)
        is_only_failure = policy.violations() == RULE_BITS[rule]
        aggregates = {
            "failing_docs": F.sum(when(fails, col("docs"))),
            "failing_words": F.sum(when(fails, col("words"))),
            "regained_docs": F.sum(when(is_only_failure, col("docs"))),
            "regained_words": F.sum(when(is_only_failure, col("words"))),
            "sometimes_with": bit_or(when(fails, policy.violations())),
            "always_with": bit_and(when(fails, policy.violations())),
        }
        return struct(
            lit(policy.version).alias("policy_version"),
            lit(rule).alias("rule"),
            *(coalesce(expr, lit(0)).alias(name) for name, expr in aggregates.items()),
        )

    ablations = [
        ablate_rule(policy, rule) for policy in policies for rule in policy.rules
    ]
    return bitmask_counts.agg(array(*ablations).alias("ablations")).select(
        inline("ablations")
    )


def _fails_rule(failure_bits: Column, rule: str) -> Column:
    return failure_bits.bitwiseAND(RULE_BITS[rule]) != 0


def _measure(text: Column) -> Column:
    def build_metrics(words: Column, lines: Column) -> Column:
        distinct_lines = array_distinct(lines)
        doubled_words = F.filter(
            words, lambda word, index: word == get(words, index - 1)
        )
        metrics = {
            "n_chars": length(text),
            "n_words": size(words),
            "word_chars": _total_length(words),
            "n_symbols": _count_characters(text, "[#*$%&|<>]"),
            "n_dup_lines": size(lines) - size(distinct_lines),
            "dup_line_chars": _total_length(lines) - _total_length(distinct_lines),
            "n_repeat_words": _count_repeated_words(words),
            "n_doubled_words": size(doubled_words),
            "n_letters": length(regexp_replace(text, r"[^\p{L}\p{M}]+", "")),
            "n_capitals": _count_characters(text, r"\p{Lu}"),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind_once(
        split_words(text),
        lambda words: bind_once(
            non_blank_lines, lambda lines: build_metrics(words, lines)
        ),
    )


def _total_length(strings: Column) -> Column:
    return length(concat_ws("", strings))


def _count_characters(text: Column, character_class: str) -> Column:
    return _total_length(regexp_extract_all(text, lit(f"{character_class}+"), 0))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    Most texts have no duplicate n-gram hashes, so the words are only compared for those that do.
    """
    ngram_count = size(words) - (REPEAT_WINDOW - 1)
    starts = sequence(lit(1), ngram_count)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start, REPEAT_WINDOW))
    )
    ngrams = transform(
        starts,
        lambda start: struct(
            concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)).alias("words"),
            start.alias("start"),
        ),
    )
    return (
        when(ngram_count < 2, 0)
        .when(size(array_distinct(hashes)) == ngram_count, 0)
        .otherwise(
            bind_once(
                bind_once(sort_array(ngrams), _find_repeat_starts), _count_covered_words
            )
        )
    )


def _find_repeat_starts(sorted_windows: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        prev_window = get(sorted_windows, index - 1)
        next_window = get(sorted_windows, index + 1)
        return (window["words"] == prev_window["words"]) | (
            window["words"] == next_window["words"]
        )

    return sort_array(F.filter(sorted_windows, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    def count_new_words(start: Column, index: Column) -> Column:
        return least(start - get(starts, index - 1), lit(REPEAT_WINDOW))

    return aggregate(transform(starts, count_new_words), lit(0), lambda acc, x: acc + x)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize quality metrics for all documents and apply the minimal and prose policies."""
    metrics = materialize_as_table(
        compute_quality_metrics(read_input(spark, data_dir, "documents"))
    )
    return apply_policy(metrics).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        (~MINIMAL_POLICY.accepts()).alias("base_failed"),
        *("kept", "failure_bits", "failed_rules", "policy_version"),
    )


def quality_rule_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of the corpus is rejected solely by each rule, for both policies."""
    metrics = materialize_as_table(
        compute_quality_metrics(read_input(spark, data_dir, "documents"))
    )
    return ablate_rules(metrics, [MINIMAL_POLICY, PROSE_POLICY])
