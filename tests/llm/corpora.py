"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "count",
        "kept",
        "kind",
        "start",
        "end",
        "line",
        "digest",
        "words",
        "n_words",
        "star",
    ),
    *(
        "component",
        "seed",
        "item",
        "topic",
        "n_tokens",
        "host",
        "wrapper",
        "position",
        "_salt",
    ),
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate lowercase words from a vocabulary large enough to avoid accidental phrase overlap."""
    rng = random.Random(seed)
    letters = (rng.choices("ghklmnoprstu", k=rng.randint(3, 7)) for _ in range(n_words))
    return " ".join(map("".join, letters))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: create_map(lit(1), lit(2)) for name in CONFLICTING_COLUMN_NAMES}
    )


def make_documents_df(spark: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    """Build a documents DataFrame from texts by ID, with edge cases that must not affect results.

    Adds null labels, an exact duplicate row, a null-text row with a duplicate ID, a row with a
    null ID, and extra columns with conflicting names.
    """
    rows = [
        (doc_id, text, [None, "en"][doc_id % 2], [None, "web", "web"][doc_id % 3], None)
        for doc_id, text in texts.items()
    ]
    if rows:
        doc_id, text, *_ = rows[0]
        rows += [
            rows[0],
            (doc_id, None, None, None, None),
            (None, text, None, None, None),
        ]
    return with_conflicting_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))


def make_texts_by_id(texts: Iterable[str | None]) -> dict[int, str | None]:
    """Append a null, an empty and a whitespace-only text, then assign IDs starting at -2."""
    return dict(enumerate([*texts, None, "", " \n\t\n"], start=-2))
