"""From raw documents to a training mixture, in five stages.

Each stage takes the Spark session, the output of the previous stage, and the input table directory.
Its result is written to Parquet and read back by the next stage, so losing an executor requires
recomputing at most part of one stage.

All stages handle edge cases the same way: rows with a null ``doc_id`` are dropped, the rest are
deduplicated by ``doc_id``, extra columns are dropped, null labels are preserved, and empty input
produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from starload.llm.corpus import deduplicate_by_key
from starload.llm.decontamination import find_benchmark_overlaps
from starload.llm.lines import remove_lines, repeated_lines
from starload.llm.mixing import DEFAULT_TARGETS, mix_documents, profile_documents
from starload.llm.near_duplicates import find_near_duplicate_groups
from starload.llm.quality import apply_policy, compute_quality_metrics
from starload.operators.lookup import lookup_join
from starload.runtime import materialize_as_table
from starload.session import build_session
from starload.sources.inputs import read_input

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the prose quality policy. Null and empty texts are rejected."""
    metrics = materialize_as_table(compute_quality_metrics(docs))
    return _exclude_rejected(docs, apply_policy(metrics).filter("NOT kept"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that become empty.

    ``n_chars`` is recomputed. Documents whose text was already null or empty are kept.
    """
    cleaned = remove_lines(docs, repeated_lines(docs), carry=["lang", "source"])
    return cleaned.filter("NOT emptied").select(
        *COLUMNS[:-1], length("text").cast("long").alias("n_chars")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group that shares 80% of its five-word shingles.

    Null and empty texts never match another document and are kept.
    """
    return _exclude_rejected(docs, find_near_duplicate_groups(docs).filter("NOT kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing at least half of a ``benchmark`` item. Empty texts are kept."""
    return _exclude_rejected(
        docs, find_benchmark_overlaps(docs, read_input(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture, adding ``topic``, ``n_tokens`` and the sampling ``probability``.

    Null and empty texts are never sampled.
    """
    mixture = mix_documents(profile_documents(docs), DEFAULT_TARGETS)
    sampled = mixture.filter("selected").select(
        "doc_id", "topic", "n_tokens", "probability"
    )
    return lookup_join(
        deduplicate_by_key(docs, *COLUMNS), materialize_as_table(sampled), ["doc_id"]
    )


def _exclude_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    rejected_ids = materialize_as_table(rejected.select("doc_id"))
    return lookup_join(
        deduplicate_by_key(docs, *COLUMNS), rejected_ids, ["doc_id"], "left_anti"
    )


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result in the checkpoint directory."""
    docs = read_input(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_as_table(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir", help="holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the mixture")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
