"""Join helpers for handling skewed keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
FILTER_WORDS = 2**19


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def salt(rows: DataFrame, *salt_by: Column | str) -> Column:
    """Return a deterministic salt that distributes a hot key across all shuffle partitions."""
    return pmod(xxhash64(*salt_by), lit(get_shuffle_partitions(rows))).cast("int")


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {name.lower() for name in rows.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def salted_join(
    rows: DataFrame,
    other: DataFrame,
    on: list[str],
    salt_by: Column | str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting ``rows`` to distribute each join key across tasks.

    Rows of ``other`` are replicated only for the salts that occur with their key, so the replicas
    never outnumber the output rows. ``rows`` is read twice.
    """
    salt_column = unique_column_name(rows, "salt")
    salted = rows.withColumn(salt_column, salt(rows, salt_by))
    replicated = salted.select(*on, salt_column).distinct().join(other, on)
    return salted.join(replicated, [*on, salt_column], how).drop(salt_column)


def split_by_bloom_filter(
    rows: DataFrame, other: DataFrame, on: list[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible key matches in ``other`` and definite non-matches.

    The Bloom filter is broadcast to avoid shuffling ``rows``. Only the possible matches need an
    exact join. The false positive rate rises as ``other`` grows past a few million keys.
    """
    word_column = unique_column_name(rows, "word")
    bits_column = unique_column_name(rows, "bits")
    key_hash = xxhash64(*(col(name).cast(rows.schema[name].dataType) for name in on))
    word_index = pmod(key_hash, lit(FILTER_WORDS))
    mask = lit(0)
    for shift in (40, 46, 52):
        bit_index = (shiftrightunsigned(key_hash, shift) % 64).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("long"), bit_index)
        )
    bloom_filter = other.groupBy(word_index.alias(word_column)).agg(
        bit_or(mask).alias(bits_column)
    )
    probed = rows.join(broadcast(bloom_filter), word_index == col(word_column), "left")
    might_match = col(bits_column).bitwiseAND(mask).eqNullSafe(mask)
    candidates = probed.filter(might_match)
    unmatched = probed.filter(~might_match)
    return candidates.drop(word_column, bits_column), unmatched.drop(
        word_column, bits_column
    )
