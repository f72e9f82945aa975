"""Helpers for building small synthetic test corpora."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

from clearway.sources.tables import table_from_rows

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
PYTHON_OPERATOR_PATTERN = re.compile("Python|Pandas|Arrow")


def documents(spark: SparkSession, texts, **constant_columns) -> DataFrame:
    """Build a DataFrame from texts (IDs from 0) or (doc_id, text) pairs, plus constant string columns."""
    pairs = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    rows = [
        {"doc_id": doc_id, "text": text, **constant_columns} for doc_id, text in pairs
    ]
    extra_schema = "".join(f", `{name}` string" for name in constant_columns)
    return table_from_rows(spark, rows, f"doc_id long, text string{extra_schema}")


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate random lowercase words, so separate calls are very unlikely to share a phrase."""
    lengths = (rng.randint(3, 8) for _ in range(n_words))
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=n)) for n in lengths)


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = random_text(rng, 1)
    return " ".join(words)


# Column names that collide with the operators' internal columns, plus one containing a dot.
CONFLICTING_COLUMNS = dict.fromkeys(
    (
        "_key",
        "_salt",
        "_match",
        "_found",
        "_verdict",
        "digest",
        "shard",
        "start",
        "count",
        "a.b",
    ),
    "mine",
)


def assert_conflicting_columns_preserved(result: DataFrame) -> None:
    distinct_rows = (
        result.select(*(f"`{name}`" for name in CONFLICTING_COLUMNS))
        .distinct()
        .collect()
    )
    assert [row.asDict() for row in distinct_rows] == [CONFLICTING_COLUMNS]
