"""Exact substring deduplication of a corpus using suffix arrays.

1. Deduplicate identical texts and split long texts into overlapping chunks.
2. Prune windows containing a globally unique anchor, as they cannot repeat. This drops most text.
3. Build a suffix array per shard over the rest. Its LCP array gives the shard's local duplicates.
4. Shuffle each shard's distinct windows, as sorted runs with their bytes, to partitions (``part``)
   so that equal windows are co-located. Each partition merges its runs by binary search.

Phrases with many words but fewer bytes than a window can use the same shards and partitions. Their
suffixes start at word boundaries and are ranked by prefix doubling.

Hashes are used only for pruning and partitioning. Every duplicate is verified by comparing bytes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    count_if,
    get,
    greatest,
    inline,
    lit,
    ltrim,
    octet_length,
    regexp_count,
    rtrim,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
)

from clearway.llm.arrays import flatten_bytes, mix64, run_bounds, split_batch_by_size
from clearway.llm.columns import let, places
from clearway.llm.passages import ANCHOR_BYTES, Passages, Widths, Windows
from clearway.llm.phrases import WHITE_SPACE, merge_phrases, extract_phrases
from clearway.llm.shards import (
    MAX_COUNT,
    SHARD_BYTES,
    CorpusCounts,
    Shards,
    group_round_robin,
)
from clearway.llm.skew import salted_lookup
from clearway.llm.suffix_arrays import (
    WORD_BYTES,
    build_lcp_array,
    merge_suffixes,
    build_suffix_array,
    words_at,
)
from clearway.llm.texts import (
    WORD_PATTERN,
    bytes_between,
    distinct_texts,
    text_digest,
    text_or_empty,
)
from clearway.llm.workspace import Workspace, keep

SPAN_SCHEMA = "digest binary, start long, end long"
# Each shard emits one row with its local duplicate spans, plus one sorted-run row per partition.
SHARD_OUTPUT_SCHEMA = (
    f"spans array<struct<{SPAN_SCHEMA}>>, part int, suffixes binary, "
    "passages array<struct<digest binary, start long, content binary>>"
)
SHARD_OUTPUT_ARROW_SCHEMA = pa.schema(
    {
        "spans": pa.list_(pa.struct({"digest": "binary", "start": "i8", "end": "i8"})),
        "part": "i4",
        "suffixes": "binary",
        "passages": pa.list_(
            pa.struct({"digest": "binary", "start": "i8", "content": "binary"})
        ),
    }
)


@dataclass(frozen=True)
class SubstringDedup:
    """Removes every byte covered by a ``width``-byte substring that occurs more than once.

    All occurrences are removed, including the first. Matches are found in the original input. They
    may overlap or share a document, but never cross a document boundary. Texts are UTF-8 bytes of
    any length, and null is treated as empty. Each row is a document regardless of its id, so
    repeated rows count as duplicates. Empty input produces empty output.

    Windows sharing an anchor are salted across one partition per ``anchors_per_part`` occurrences.

    A passage of many short words can be smaller than ``width``. If ``phrase_words`` is set, phrases
    of that many whole words that repeat with identical whitespace are reported but not removed.
    """

    width: int = 400
    shard_bytes: int = SHARD_BYTES
    anchors_per_part: int = 2048
    phrase_words: int | None = None

    def __post_init__(self) -> None:
        if self.width < ANCHOR_BYTES:
            raise ValueError(f"The width must be at least {ANCHOR_BYTES} bytes")
        if self._shortest_repeat < ANCHOR_BYTES:
            raise ValueError(f"A phrase must have more than {ANCHOR_BYTES // 2} words")

    @property
    def _shortest_repeat(self) -> int:
        if self.phrase_words is None:
            return self.width
        return min(self.width, 2 * self.phrase_words - 1)

    @property
    def _piece_step(self) -> int:
        return max(self.width, self.shard_bytes // 16)

    def remove_repeats(self, docs: DataFrame) -> DataFrame:
        """Add ``removed_spans`` and ``kept_bytes`` to the documents.

        Spans are the maximal removed byte ranges, sorted and end-exclusive. ``kept_bytes`` is
        binary because a span may split a multi-byte character. Setting ``phrase_words`` also adds
        ``repeated_spans``: the maximal ranges that are removed or covered by a duplicate phrase.
        """
        long_docs = docs.filter(octet_length("text") >= self._shortest_repeat)
        has_window = octet_length("text") >= self.width
        with Workspace() as workspace:
            chunks = workspace.store("index", self._pieces(distinct_texts(long_docs)))
            index = workspace.store("index", self._shard_indexes(chunks))
            spans = self._repeats(workspace, index).union(
                _duplicate_text_spans(docs.filter(has_window))
            )
            spans_by_text = _merge_spans(spans)
            if self.phrase_words:
                short_text_spans = _duplicate_phrase_spans(
                    long_docs.filter(~has_window), self.phrase_words
                )
                spans = spans.union(
                    self._repeats(workspace, index, of_phrases=True)
                ).union(short_text_spans)
                repeated_spans = _merge_spans(spans).withColumnRenamed(
                    "spans", "repeated"
                )
                spans_by_text = repeated_spans.join(spans_by_text, "digest", "left")
            spans_by_text = keep(spans_by_text)
        return salted_lookup(
            docs, text_digest(), spans_by_text, "doc_id", self._added_columns
        )

    def _added_columns(self, match: Column) -> dict[str, Column]:
        if not self.phrase_words:
            return _span_removal_columns(match)
        return {
            **_span_removal_columns(match),
            "repeated_spans": coalesce(match["repeated"], array()),
        }

    def _repeats(
        self, workspace: Workspace, index: DataFrame, of_phrases: bool = False
    ) -> DataFrame:
        """Return the spans of windows (or phrases) duplicated within or across shards."""
        index = index.filter(col("of_phrases") == of_phrases).drop("of_phrases")
        within_shards = index.filter(col("part").isNull()).select(inline("spans"))
        partitions = group_round_robin(
            index.filter(col("part").isNotNull()).drop("spans"), "part"
        )
        across_shards = partitions.applyInArrow(self._merger(of_phrases), SPAN_SCHEMA)
        return within_shards.union(
            workspace.store("phrases" if of_phrases else "merged", across_shards)
        )

    def _pieces(self, texts: DataFrame) -> DataFrame:
        """Split texts into overlapping chunks so that each window is in exactly one chunk.

        Chunk size is capped so that a long text cannot skew a shard.
        """
        stride = self._piece_step
        size = self._piece_step + self.width - 1
        last_window_start = greatest(octet_length("text") - self.width, lit(0))
        starts = sequence(lit(0), last_window_start, lit(stride))

        def build_chunk(start: Column) -> Column:
            content = substring(col("text").cast("binary"), start + 1, size + 1)
            return struct(start.cast("long").alias("start"), content.alias("content"))

        chunks = texts.select("digest", inline(transform(starts, build_chunk)))
        chunks = chunks.withColumn("next_byte", substring("content", size + 1, 1))
        chunks = chunks.withColumn("content", substring("content", 1, size))
        return chunks.withColumn("n_bytes", octet_length("content"))

    def _shard_indexes(self, chunks: DataFrame) -> DataFrame:
        shards = Shards(chunks, ["digest", "start"], self.shard_bytes)
        n_parts = shards.count

        def build_index(shard: pa.Table, corpus_counts: CorpusCounts) -> pa.Table:
            tables = [self._index_shard(Passages.of(shard), corpus_counts, n_parts)]
            if self.phrase_words:
                tables.append(self._index_phrases(shard, corpus_counts, n_parts))
            index = pa.concat_tables(tables)
            return index.append_column(
                "of_phrases", [np.arange(len(index)) >= len(tables[0])]
            )

        return shards.apply_with_counts(
            lambda shard: Passages.of(shard).anchors()[1],
            build_index,
            f"{SHARD_OUTPUT_SCHEMA}, of_phrases boolean",
        )

    def _index_shard(
        self, shard: Passages, corpus_counts: CorpusCounts, n_parts: int
    ) -> pa.Table:
        anchors, fingerprints = shard.anchors()
        passages = Passages.of(
            shard.between(anchors[corpus_counts(fingerprints) == 1], self.width)
        )

        suffixes = build_suffix_array(passages.data)
        is_group_start = (
            build_lcp_array(passages.data, suffixes, self.width) < self.width
        )
        is_window = passages.fits(self.width)[suffixes]
        windows = suffixes[is_window]
        group_bounds = run_bounds(np.cumsum(is_group_start)[is_window])
        group_sizes = np.diff(group_bounds)
        spans = passages.spans(
            windows[np.repeat(group_sizes > 1, group_sizes)], self.width
        )

        distinct = windows[group_bounds[:-1]]
        part_ids = self._routes(passages, distinct, corpus_counts) % n_parts
        return _build_shard_output(passages, spans, distinct, self.width, part_ids)

    def _index_phrases(
        self, chunks: pa.Table, corpus_counts: CorpusCounts, n_parts: int
    ) -> pa.Table:
        shard, phrases, widths = self._short_phrases(chunks)
        anchors, fingerprints = shard.anchors()
        unique_anchors = np.append(
            anchors[corpus_counts(fingerprints) == 1], len(shard.data)
        )
        is_candidate = (
            unique_anchors[np.searchsorted(unique_anchors, phrases)] + ANCHOR_BYTES
            > phrases + widths
        )
        excerpts, phrases = shard.around(phrases[is_candidate], widths[is_candidate])
        passages = Passages.of(excerpts)

        distinct, duplicates = merge_phrases(passages, phrases, self.phrase_words)
        part_ids = self._phrase_routes(passages, *distinct, corpus_counts) % n_parts
        return _build_shard_output(
            passages, passages.spans(*duplicates), *distinct, part_ids
        )

    def _short_phrases(
        self, chunks: pa.Table
    ) -> tuple[Passages, np.ndarray, np.ndarray]:
        """Extract phrases shorter than a window. Window matching already covers longer ones.

        Chunks overlap and may split a word. Each phrase is owned by the last chunk containing the
        byte before it. With its ``next_byte``, that chunk also contains the byte after the phrase.
        """
        content = pc.binary_join_element_wise(
            chunks["content"], chunks["next_byte"], b""
        )
        shard = Passages.of(
            chunks.drop_columns("content").append_column("content", content)
        )
        phrases, widths = extract_phrases(shard, self.phrase_words)
        chunk_idx = np.searchsorted(shard.bounds, phrases, "right") - 1
        offset = phrases - shard.bounds[chunk_idx]
        is_first = shard.starts == 0
        is_last = pc.binary_length(chunks["next_byte"]).to_numpy() == 0
        is_owned = (is_first[chunk_idx] | (offset > 0)) & (
            is_last[chunk_idx] | (offset <= self._piece_step)
        )
        is_selected = is_owned & (widths < self.width)
        return shard, phrases[is_selected], widths[is_selected]

    def _routes(
        self, passages: Passages, windows: np.ndarray, corpus_counts: CorpusCounts
    ) -> np.ndarray:
        """Compute a partition key for each window that depends only on its content.

        The key comes from the window's rarest anchor, so adjacent windows are co-located and share
        their bytes in the shuffle. If even that anchor is frequent, or the window has no anchor,
        the key is salted with a hash of the whole window.
        """
        anchors, fingerprints = passages.anchors()
        rarest_keys = np.full(len(passages.data), MAX_COUNT << 32)
        rarest_keys[anchors] = corpus_counts(fingerprints) << 32 | fingerprints.astype(
            np.uint32
        )
        n_covered = 1
        n_positions = self.width - ANCHOR_BYTES + 1
        while n_covered < n_positions:
            step = min(n_covered, n_positions - n_covered)
            rarest_keys = np.minimum(rarest_keys[:-step], rarest_keys[step:])
            n_covered = n_covered + step
        return self._salted(rarest_keys[windows], passages, windows, self.width)

    def _phrase_routes(
        self,
        passages: Passages,
        phrases: np.ndarray,
        widths: np.ndarray,
        corpus_counts: CorpusCounts,
    ) -> np.ndarray:
        """Compute partition keys like ``_routes``, for variable-width phrases in position order."""
        anchors, fingerprints = passages.anchors()
        anchor_keys = np.append(
            corpus_counts(fingerprints) << 32 | fingerprints.astype(np.uint32), 0
        )
        anchor_ranges = np.searchsorted(
            anchors, [phrases, phrases + widths - ANCHOR_BYTES + 1]
        )
        rarest_keys = np.minimum.reduceat(anchor_keys, anchor_ranges.T.ravel())[::2]
        rarest_keys = np.where(
            anchor_ranges[0] < anchor_ranges[1], rarest_keys, MAX_COUNT << 32
        )
        return self._salted(rarest_keys, passages, phrases, widths)

    def _salted(
        self, keys: np.ndarray, passages: Passages, windows: np.ndarray, width: Widths
    ) -> np.ndarray:
        prefix_sums = np.cumulative_sum(
            mix64(words_at(passages.data)), include_initial=True
        )
        hashes = (
            prefix_sums[windows + width - WORD_BYTES + 1] - prefix_sums[windows]
        ).view(np.int64)
        return keys + hashes % (1 + (keys >> 32) // self.anchors_per_part)

    def _merger(
        self, of_phrases: bool = False
    ) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        def merge_runs(
            passages: Passages, runs: list[np.ndarray]
        ) -> tuple[Windows, Windows]:
            if of_phrases:
                return merge_phrases(passages, np.concatenate(runs), self.phrase_words)
            merged, duplicates = merge_suffixes(passages.data, runs, self.width)
            return (merged, self.width), (duplicates, self.width)

        # A phrase carries about as many payload bytes as four windows.
        slice_bytes = max(1, self.shard_bytes // 4) if of_phrases else self.shard_bytes

        def merge_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            """Merge runs incrementally and yield duplicate spans.

            Only distinct windows are retained, regardless of how many shards emit a frequent one.
            """
            passages, merged = None, None
            for batch in batches:
                for sub_batch in split_batch_by_size(batch, "suffixes", slice_bytes):
                    if passages:
                        accumulated = [_pack_sorted_run(passages, *merged)]
                        accumulated = pa.RecordBatch.from_pylist(
                            accumulated, sub_batch.schema
                        )
                        sub_batch = pa.concat_batches([sub_batch, accumulated])
                    passages, sorted_runs = _concat_runs(sub_batch)
                    merged, duplicates = merge_runs(passages, sorted_runs)
                    yield from passages.spans(*duplicates).to_batches()

        return merge_partition


def _build_shard_output(
    passages: Passages,
    spans: pa.Table,
    distinct: np.ndarray,
    width: Widths,
    part_ids: np.ndarray,
) -> pa.Table:
    rows = [{"spans": spans.to_pylist()}]
    order = np.argsort(part_ids, kind="stable")
    widths = np.broadcast_to(width, len(distinct))
    for start, end in pairwise(run_bounds(part_ids[order])):
        indices = order[start:end]
        rows.append(
            {
                "part": part_ids[indices[0]],
                **_pack_sorted_run(passages, distinct[indices], widths[indices]),
            }
        )
    return pa.Table.from_pylist(rows, SHARD_OUTPUT_ARROW_SCHEMA)


def _pack_sorted_run(passages: Passages, suffixes: np.ndarray, width: Widths) -> dict:
    """Serialize sorted suffixes with only the bytes their windows cover."""
    excerpts, rebased_suffixes = passages.around(suffixes, width)
    return {
        "suffixes": rebased_suffixes.astype(np.int32).tobytes(),
        "passages": excerpts.to_pylist(),
    }


def _concat_runs(runs: pa.RecordBatch) -> tuple[Passages, list[np.ndarray]]:
    """Concatenate the runs' passages and rebase each run's suffix offsets onto the result."""
    passages = Passages.of(pa.Table.from_struct_array(runs["passages"].flatten()))
    passage_offsets = runs["passages"].offsets.to_numpy()
    base_offsets = passages.bounds[passage_offsets - passage_offsets[0]]
    packed, bounds = flatten_bytes(runs["suffixes"])
    suffixes = np.split(packed.view(np.int32), bounds[1:-1] // 4)
    return passages, [run + offset for run, offset in zip(suffixes, base_offsets)]


def _duplicate_text_spans(docs: DataFrame) -> DataFrame:
    """Return a full-length span for each text that appears in multiple rows."""
    end = octet_length("text").cast("long").alias("end")
    text_counts = docs.groupBy(text_digest().alias("digest"), end).count()
    return text_counts.filter(col("count") > 1).select(
        "digest", lit(0).alias("start"), "end"
    )


def _duplicate_phrase_spans(docs: DataFrame, n_words: int) -> DataFrame:
    """Return the whitespace-trimmed span of each duplicate text with at least ``n_words`` words."""
    duplicates = docs.groupBy("text").count().filter(col("count") > 1)
    start = octet_length("text") - octet_length(ltrim("text", lit(WHITE_SPACE)))
    end = octet_length(rtrim("text", lit(WHITE_SPACE)))
    duplicates = duplicates.filter(regexp_count("text", lit(WORD_PATTERN)) >= n_words)
    return duplicates.select(
        text_digest().alias("digest"), start.alias("start"), end.alias("end")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into a sorted array per text."""
    text_window = Window.partitionBy("digest").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        text_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = coalesce(col("start") > prev_max_end, lit(True))
    numbered = spans.withColumn("is_apart", is_run_start)
    numbered = numbered.withColumn("run", count_if("is_apart").over(text_window))
    merged_span = struct(F.min("start").alias("start"), F.max("end").alias("end"))
    runs = numbered.groupBy("digest", "run").agg(merged_span.alias("span"))
    return runs.groupBy("digest").agg(sort_array(collect_list("span")).alias("spans"))


def _span_removal_columns(match: Column) -> dict[str, Column]:
    spans = coalesce(match["spans"], array())

    def get_gap_before(content: Column, span_idx: Column) -> Column:
        start = coalesce(get(spans, span_idx - 1)["end"], lit(0))
        end = coalesce(get(spans, span_idx)["start"], octet_length(content))
        return bytes_between(content, start, end)

    gaps = let(
        text_or_empty().cast("binary"),
        lambda content: transform(
            places(F.size(spans) + 1), lambda i: get_gap_before(content, i)
        ),
    )
    return {"removed_spans": spans, "kept_bytes": array_join(gaps, "").cast("binary")}
