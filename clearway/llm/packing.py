"""Sequence packing: combine document chunks into training sequences with little padding.

Uses shortest-pack-first histogram packing (Krell et al., 2021). It operates on the length
histogram, which has at most ``capacity`` entries for any corpus, and produces *patterns*: a list of
lengths plus the number of sequences that use it. Chunks are then assigned to the patterns' slots
by their rank among chunks of the same length.
"""

import heapq
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    bit_count,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from clearway.llm.tokens import TOKEN_DTYPE
from clearway.llm.workspace import keep
from clearway.operators.joins import salt
from clearway.operators.running import with_running_totals
from clearway.operators.sizing import broadcast_if_small, collect_at_most
from clearway.sources.tables import table_from_rows

SEQUENCE_LENGTH = 2048
SLOTS_SCHEMA = (
    "slot_length long, first_rank long, end_rank long, "
    "first_sequence long, first_offset long, repeats long"
)


class Pattern(NamedTuple):
    """Layout of ``n_sequences`` sequences of ``used`` tokens each, as ordered (length, repeats)."""

    used: int
    contents: tuple[tuple[int, int], ...]
    n_sequences: int

    def extended(self, length: int, n_sequences: int) -> "Pattern":
        *prefix, (last_length, repeats) = self.contents
        if last_length == length:
            return Pattern(
                self.used + length, (*prefix, (length, repeats + 1)), n_sequences
            )
        return Pattern(self.used + length, (*self.contents, (length, 1)), n_sequences)


def shortest_pack_first(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Pack lengths in descending order, each into the shortest sequences with enough capacity.

    If none has enough, open new sequences and fill them with as many chunks of that length as fit.
    """
    patterns: list[Pattern] = []
    for length, n_pending in sorted(histogram.items(), reverse=True):
        while n_pending and patterns and patterns[0].used + length <= capacity:
            shortest = heapq.heappop(patterns)
            n_packed = min(n_pending, shortest.n_sequences)
            heapq.heappush(patterns, shortest.extended(length, n_packed))
            if n_unchanged := shortest.n_sequences - n_packed:
                heapq.heappush(patterns, shortest._replace(n_sequences=n_unchanged))
            n_pending -= n_packed
        chunks_per_sequence = capacity // length
        n_full, remainder = divmod(n_pending, chunks_per_sequence)
        for repeats, n_new in ((chunks_per_sequence, n_full), (remainder, 1)):
            if repeats and n_new:
                heapq.heappush(
                    patterns, Pattern(length * repeats, ((length, repeats),), n_new)
                )
    return sorted(patterns, reverse=True)


def pack(
    chunks: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    order_by: Sequence[str] = ("doc_id", "start"),
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to chunks whose ``length`` is between 1 and ``capacity``.

    Sequence ids are consecutive from 0, and each sequence is filled contiguously from offset 0.
    Chunks of equal length are ranked by a hash of ``order_by``, then by ``order_by``; tied chunks
    each get their own slot. Empty input gives empty output. A null or out-of-range length raises
    an error.
    """
    chunk = struct(*(chunks[f"`{name}`"] for name in chunks.columns)).alias("piece")
    stored = keep(chunks.select(col("length").cast("long"), chunk))
    histogram = dict(
        collect_at_most(stored.groupBy("length").count(), capacity, "The histogram")
    )
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")
    slots = list(_iter_slots(shortest_pack_first(histogram, capacity)))
    slots = broadcast_if_small(
        table_from_rows(chunks.sparkSession, slots, SLOTS_SCHEMA)
    )

    keys = [col("piece")[name] for name in order_by]
    ranked = with_running_totals(
        stored, ["length"], keys, salt(stored, *keys), rank=(F.sum, lit(1))
    )
    slot_idx = col("running_rank") - 1 - col("first_rank")
    in_rank_range = (slot_idx >= 0) & (col("running_rank") <= col("end_rank"))
    assigned = ranked.join(slots, (col("length") == col("slot_length")) & in_rank_range)
    sequence_id = col("first_sequence") + call_function("div", slot_idx, col("repeats"))
    offset = col("first_offset") + slot_idx % col("repeats") * col("length")
    packed_chunk = (
        col("piece").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return assigned.select(packed_chunk.alias("piece")).select("piece.*")


def _iter_slots(patterns: Sequence[Pattern]) -> Iterator[dict]:
    """Yield the range of chunk ranks assigned to each length in each pattern."""
    next_rank, first_sequence = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.contents:
            first_rank = next_rank[length]
            next_rank[length] += repeats * pattern.n_sequences
            yield {
                "slot_length": length,
                "first_rank": first_rank,
                "end_rank": next_rank[length],
                "first_sequence": first_sequence,
                "first_offset": offset,
                "repeats": repeats,
            }
            offset += length * repeats
        first_sequence += pattern.n_sequences


def assemble_sequences(
    packed: DataFrame, capacity: int = SEQUENCE_LENGTH, pad_id: int = 0
) -> DataFrame:
    """Concatenate the token ``ids`` of packed chunks into training sequences.

    Each row has ``sequence_id``, ``n_tokens``, ``pieces`` (offset, doc_id, start, length) for
    deriving attention masks, and ``input_ids`` in the same encoding as ``ids``. A sequence is
    padded to ``capacity`` unless its token count is a power of two, which can be batched as is.
    """
    fields = ("offset", "doc_id", "start", "length")
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct(*fields, "ids"))).alias("pieces"),
    )
    n_padding = when(bit_count("n_tokens") == 1, 0).otherwise(
        capacity - col("n_tokens")
    )
    pad_token = lit(pad_id.to_bytes(TOKEN_DTYPE.itemsize, "little"))
    parts = concat(col("pieces")["ids"], array_repeat(pad_token, n_padding.cast("int")))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        transform("pieces", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
        array_join(parts.cast("array<string>"), "").cast("binary").alias("input_ids"),
    )
