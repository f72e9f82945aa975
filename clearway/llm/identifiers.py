"""PII detection: email addresses, IP addresses, card numbers and phone numbers, with offsets."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    exists,
    forall,
    inline,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    substring,
    when,
    zip_with,
)

from clearway.functions.values import any_of
from clearway.llm.columns import let, places, total


class PiiPattern(NamedTuple):
    """A regex with a validator and a normalizer for its leftmost, non-overlapping matches."""

    pattern: str
    is_valid: Callable[[Column], Column]
    canonical: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ipv4_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _passes_luhn(digits: Column) -> Column:
    def checksum_term(index_from_right: Column) -> Column:
        digit = substring(digits, -1 - index_from_right, 1).cast("int")
        return when(index_from_right % 2 == 0, digit).otherwise(
            2 * digit - 9 * (digit > 4).cast("int")
        )

    return total(places(length(digits)), checksum_term) % 10 == 0


def _is_card_number(value: Column) -> Column:
    return let(
        _extract_digits(value),
        lambda d: when(length(d).between(16, 19), _passes_luhn(d)),
    )


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(8, 15)


# The lookbehinds and possessive quantifiers don't change what matches. They keep matching linear
# in time and avoid deep recursion on very long runs of letters or digits.
PII_PATTERNS = {
    "email": PiiPattern(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: lit(True),
        lower,
    ),
    "ip": PiiPattern(
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address, lower
    ),
    "card": PiiPattern(r"[0-9](?:[\x20-]?[0-9])++", _is_card_number, _extract_digits),
    "phone": PiiPattern(
        r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number, _extract_digits
    ),
}


def _find_matches(pattern: str) -> Column:
    """Return each match in ``text`` with its relative end offset.

    The offset is measured from the end of the previous match, in both code points and bytes.
    """

    def build_match_struct(value: Column, gap: Column) -> Column:
        segment = concat(gap, value)
        lengths = length(segment).alias("n_chars"), octet_length(segment).alias(
            "n_bytes"
        )
        return struct(value.alias("value"), *lengths)

    def zip_with_gaps(matches: Column) -> Column:
        gaps = F.slice(split("text", pattern), 1, size(matches))
        return when(size(matches) > 0, zip_with(matches, gaps, build_match_struct))

    return let(regexp_extract_all("text", lit(pattern), 0), zip_with_gaps)


def locate(texts_df: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """Return ``digest``, ``kind``, ``value`` and offsets for every match of the named patterns.

    Offsets are cumulative sums within each text: ``start`` and the exclusive ``end`` are in code
    points, while ``first_byte`` and ``end_byte`` allow slicing the text without scanning it.
    """
    matches_by_kind = [
        struct(lit(kind).alias("kind"), _find_matches(pattern).alias("matches"))
        for kind, pattern in patterns.items()
    ]
    match_arrays_df = texts_df.repartition("digest").select(
        "digest", inline(array(*matches_by_kind))
    )
    matches_df = match_arrays_df.select(
        "digest", "kind", posexplode("matches").alias("place", "match")
    )
    cumulative_window = Window.partitionBy("digest", "kind").orderBy("place")
    value = col("value")
    end = col("end")
    end_byte = col("end_byte")
    end_offsets_df = matches_df.select(
        "digest",
        "kind",
        "match.value",
        F.sum("match.n_chars").over(cumulative_window).alias("end"),
        F.sum("match.n_bytes").over(cumulative_window).alias("end_byte"),
    )
    return end_offsets_df.withColumns(
        {"start": end - length(value), "first_byte": end_byte - octet_length(value)}
    )


def contains_pii() -> Column:
    """Check whether ``text`` contains a valid PII match."""
    return any_of(
        exists(regexp_extract_all("text", lit(rule.pattern), 0), rule.is_valid)
        for rule in PII_PATTERNS.values()
    )


def entity() -> Column:
    """Return the canonical ``kind:value`` key of a located match, or null if it isn't valid PII."""
    value = col("value")
    canonical_values = [
        when(col("kind") == kind, when(rule.is_valid(value), rule.canonical(value)))
        for kind, rule in PII_PATTERNS.items()
    ]
    return concat("kind", lit(":"), coalesce(*canonical_values))
