"""Word splitting, text equality and document ordering shared by all text operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract_all,
    sha2,
    substring,
    unhex,
)

from clearway.operators.keys import first_per_key

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Documents with a null id sort last.
NULL_ID_SENTINEL = 2**63 - 1


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def bytes_between(content: Column, start: Column, end: Column) -> Column:
    """Slice a binary value into a string, preserving the bytes even if they are invalid UTF-8."""
    return substring(content, (start + 1).cast("int"), (end - start).cast("int")).cast(
        "string"
    )


def text_digest() -> Column:
    """Return the first 16 bytes of the text's SHA-256 hash, treating null as empty."""
    return unhex(substring(sha2(text_or_empty(), 256), 1, 32))


def sortable_id() -> Column:
    return coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL))


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, returning ``digest``, the minimum ``doc_id`` and ``text``.

    Duplicates are dropped within each task first, so a frequent text does not become a hot key.
    """
    texts = docs.select(
        text_digest().alias("digest"),
        sortable_id().alias("doc_id"),
        text_or_empty().alias("text"),
    )
    return first_per_key(texts, "digest", col("doc_id"))
