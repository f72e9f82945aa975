import hashlib
import os
import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clearway.llm import queries, suffix_arrays
from clearway.llm.passages import Passages
from clearway.llm.substring_dedup import SubstringDedup
from clearway.sources.tables import read_table
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    assert_conflicting_columns_preserved,
    documents,
    apply_random_edits,
    random_text,
)

FRAGMENTS = [b"\0", b"a", b"\xff", b"ab" * 9, b"\0" * 70]
repetitive_bytes = st.lists(st.sampled_from(FRAGMENTS)).map(b"".join)


def brute_force(texts, width):
    """Return the expected removed spans and remaining bytes for each text."""
    contents = [(text or "").encode() for text in texts]
    counts = Counter(
        c[pos : pos + width] for c in contents for pos in range(len(c) - width + 1)
    )
    results = []
    for content in contents:
        removed = np.zeros(len(content), bool)
        for pos in range(len(content) - width + 1):
            if counts[content[pos : pos + width]] > 1:
                removed[pos : pos + width] = True
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(content)), removed.item)
            if is_removed
        ]
        kept_bytes = np.frombuffer(content, np.uint8)[~removed].tobytes()
        results.append(([(run[0], run[-1] + 1) for run in runs], kept_bytes))
    return results


def brute_force_repeats(texts, width, n_words):
    """Return each text's spans that are removed or part of a repeated phrase of any byte length."""
    contents = [(text or "").encode() for text in texts]
    phrases = [
        [
            slice(first.start(), last.end())
            for first, last in zip(words, words[n_words - 1 :])
        ]
        for words in (
            list(re.finditer(rb"[^\x20\x09-\x0D]+", content)) for content in contents
        )
    ]
    counts = Counter(
        content[phrase]
        for content, doc_phrases in zip(contents, phrases)
        for phrase in doc_phrases
    )
    results = []
    for content, doc_phrases, (removed, _) in zip(
        contents, phrases, brute_force(texts, width)
    ):
        repeated = np.zeros(len(content), bool)
        for span in [
            *(slice(*s) for s in removed),
            *(p for p in doc_phrases if counts[content[p]] > 1),
        ]:
            repeated[span] = True
        runs = [
            list(run)
            for is_repeated, run in groupby(range(len(content)), repeated.item)
            if is_repeated
        ]
        results.append([(run[0], run[-1] + 1) for run in runs])
    return results


def random_short_words(rng, n_words):
    return " ".join(word[:3] for word in random_text(rng, n_words).split())


def collect_results(docs):
    rows = docs.orderBy("doc_id").collect()
    return [
        ([tuple(span) for span in row.removed_spans], bytes(row.kept_bytes))
        for row in rows
    ]


@settings(deadline=None)
@given(repetitive_bytes, st.integers(1, 200))
def test_suffix_and_lcp_arrays_match_brute_force(content, limit):
    data = np.frombuffer(content, np.uint8)
    suffixes = suffix_arrays.build_suffix_array(data)
    assert suffixes.tolist() == sorted(
        range(len(content)), key=lambda pos: content[pos:]
    )
    prefixes = [b"", *(content[pos : pos + limit] for pos in suffixes)]
    expected = [len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])]
    assert suffix_arrays.build_lcp_array(data, suffixes, limit).tolist() == expected


def test_chunked_merge_finds_duplicate_windows_across_runs(monkeypatch):
    monkeypatch.setattr(suffix_arrays, "MERGE_CHUNK", 7)
    content = bytes(random.Random(3).choices(b"\0a\xff", k=600))
    run_offsets = [
        {content[pos : pos + 5]: pos for pos in range(start, 596, 5)}
        for start in range(5)
    ]
    runs = [np.array([run[window] for window in sorted(run)]) for run in run_offsets]
    merged, repeated = suffix_arrays.merge_suffixes(
        np.frombuffer(content, np.uint8), runs, 5
    )
    counts = Counter(window for run in run_offsets for window in run)
    assert [content[pos : pos + 5] for pos in merged] == sorted(counts)
    assert set(repeated) == {
        pos for run in run_offsets for w, pos in run.items() if counts[w] > 1
    }


def test_merges_runs_across_batches():
    rng, dedup = random.Random(11), SubstringDedup()
    shared = random_text(rng, 100)[:450]
    texts = [
        f"<{shared}>",
        random_text(rng, 100),
        random_text(rng, 100),
        f"[[{shared}]",
    ]

    def build_run(doc_id, text):
        shard = pa.table(
            {"digest": [bytes([doc_id])], "start": [0], "content": [text.encode()]}
        )
        index = dedup._index_shard(
            Passages.of(shard), lambda keys: np.full(len(keys), 2), 1
        )
        return index.drop_columns("spans").slice(1).to_batches()[0]

    spans = dedup._merger()(build_run(*doc) for doc in enumerate(texts))
    actual = {tuple(span.values()) for batch in spans for span in batch.to_pylist()}
    assert actual == {(b"\0", 1, 451), (b"\3", 2, 452)}


@pytest.mark.parametrize(
    "dedup",
    [
        SubstringDedup(),
        SubstringDedup(shard_bytes=16_000, anchors_per_part=4),
        SubstringDedup(width=32, shard_bytes=50_000),
    ],
)
def test_removed_spans_match_brute_force(spark, dedup):
    rng = random.Random(4)
    passage = random_text(rng, 150)
    at_threshold = "é" * 200
    too_short = random_text(rng, 99)[:399]
    texts = [None, "", "short", "short", "a" * 400, "b" * 401, "xy" * 700, "\0" * 900]
    texts += [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{too_short}>",
        f"[{too_short}]",
    ]
    texts += [
        f"{random_text(rng, 80)} {passage} {random_text(rng, n)}" for n in range(40)
    ]
    texts += [apply_random_edits(rng, texts[-1], 3) for _ in range(10)]
    repeated = random_text(rng, 90)
    duplicate = random_text(rng, 90)
    very_long = random_text(rng, 50_000)
    texts += [
        f"{repeated} and {repeated}",
        duplicate,
        duplicate,
        very_long,
        very_long[262_000:262_600],
    ]
    first = random_text(rng, 70)
    second = random_text(rng, 70)
    texts += [first + second, f"{first}!", f"?{second}", f"é{random_text(rng, 3)}"]
    docs = dedup.remove_repeats(documents(spark, texts))
    assert collect_results(docs) == brute_force(texts, dedup.width)


@pytest.mark.parametrize(
    "dedup",
    [
        SubstringDedup(phrase_words=51),
        SubstringDedup(shard_bytes=6_400, anchors_per_part=4, phrase_words=51),
        SubstringDedup(width=68, shard_bytes=9_000, phrase_words=17),
    ],
)
def test_repeated_phrases_match_brute_force(spark, dedup):
    rng = random.Random(12)
    phrase, embedded, spaced, duplicate, repeated = (
        random_short_words(rng, 51) for _ in range(5)
    )
    texts = [None, "", " " * 500, "a " * 51, "b " * 52, "é " * 300, phrase]
    texts += [
        f"{random_text(rng, n)}\n{phrase}\t{random_text(rng, n % 9)}" for n in range(70)
    ]
    texts += [
        embedded,
        f"x{embedded}",
        f"{embedded}x",
        spaced,
        spaced.replace(" ", "\n", 1),
    ]
    texts += [
        f"\n {duplicate}\r\n",
        random_short_words(rng, 50),
        f" {random_text(rng, 90)} ",
    ] * 2
    texts += [f"{repeated} and {repeated}", random_short_words(rng, 3_000)]
    texts += [apply_random_edits(rng, texts[-1], 50) for _ in range(3)] + [
        random_short_words(rng, 3_000)
    ]
    # Phrases one byte shorter than a window, standalone or in longer words, near a chunk boundary.
    for pos in range(397, 403):
        for prefix, suffix in ((" ", ""), (" ", " y"), (" ", "y"), ("y", " ")):
            padded_phrase = random_short_words(rng, 51).ljust(399, "z")
            texts += [
                padded_phrase,
                f"{random_text(rng, 99)[:pos]}{prefix}{padded_phrase}{suffix}",
            ]
    docs = dedup.remove_repeats(documents(spark, texts))
    actual = [
        [tuple(s) for s in row.repeated_spans]
        for row in docs.orderBy("doc_id").collect()
    ]
    assert actual == brute_force_repeats(texts, dedup.width, dedup.phrase_words)
    assert collect_results(docs) == brute_force(texts, dedup.width)


@pytest.mark.parametrize("texts", [[], [" " * 200], ["one-long-word" * 20]])
def test_corpus_without_phrases_has_no_repeated_spans(spark, texts):
    docs = SubstringDedup(phrase_words=51).remove_repeats(documents(spark, texts))
    assert [row.repeated_spans for row in docs.collect()] == [[] for _ in texts]


def test_query_reports_repeats_over_50_words_below_removal_threshold(spark, tmp_path):
    rng = random.Random(13)
    shared = [random_short_words(rng, 51)] * 2 + [random_short_words(rng, 50)] * 2
    texts = [
        f"{random_text(rng, 60)} {passage} {random_text(rng, 60)}" for passage in shared
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.repeated_substrings(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(row.n_removed, row.n_repeated) for row in rows] == [
        (0, 203),
        (0, 203),
        (0, 0),
        (0, 0),
    ]


def test_matches_do_not_cross_document_boundaries(spark):
    full_text = random_text(random.Random(5), 200)[:1000]
    halves = [
        random_text(random.Random(6), 99) + full_text[150:500],
        full_text[500:850] + random_text(random.Random(7), 99),
    ]
    docs = SubstringDedup().remove_repeats(documents(spark, [*halves, full_text]))
    assert [spans for spans, _ in collect_results(docs)] == [[], [], []]


def test_removal_can_split_multibyte_character(spark):
    shared = random_text(random.Random(8), 80)
    docs = SubstringDedup().remove_repeats(
        documents(spark, [f"{shared}é", f"{shared}è"])
    )
    assert [kept_bytes for _, kept_bytes in collect_results(docs)] == [b"\xa9", b"\xa8"]


def test_repeated_rows_count_as_duplicates_regardless_of_id(spark):
    text = random_text(random.Random(9), 80)
    unique_text = random_text(random.Random(10), 80)
    docs = documents(
        spark, [(1, text), (1, text), (None, unique_text)], **CONFLICTING_COLUMNS
    )
    docs = SubstringDedup().remove_repeats(docs)
    assert [kept_bytes for _, kept_bytes in collect_results(docs)] == [
        unique_text.encode(),
        b"",
        b"",
    ]
    assert_conflicting_columns_preserved(docs)


def test_handles_empty_input(spark):
    assert SubstringDedup().remove_repeats(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, small_sample_dir):
    docs = read_table(spark, small_sample_dir, "documents").orderBy("doc_id").collect()
    expected = [
        (
            doc.doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc, (spans, kept_bytes) in zip(
            docs, brute_force([doc.text for doc in docs], 400)
        )
        for size in [len(doc.text.encode())]
    ]
    repeats = brute_force_repeats([doc.text for doc in docs], 400, 51)
    expected = [
        (*row, sum(end - start for start, end in spans))
        for row, spans in zip(expected, repeats)
    ]
    assert (
        sorted(queries.repeated_substrings(spark, small_sample_dir).collect())
        == expected
    )
