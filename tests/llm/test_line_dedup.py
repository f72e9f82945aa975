import os
import random

import pytest

from clearway.llm import line_dedup, queries
from clearway.llm.line_dedup import remove_repeated_lines
from clearway.llm.line_suffixes import build_line_suffix_array
from clearway.llm.workspace import Workspace
from clearway.sources.tables import read_table
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    WORD_PATTERN,
    assert_conflicting_columns_preserved,
    documents,
)


def brute_force(texts, min_chars=0, min_lines=1):
    seen_runs, results = set(), []
    for text in texts:
        lines, removed_indices = text.split("\n"), set()
        for start in range(len(lines)):
            for end in range(start + 1, len(lines) + 1):
                run = tuple(lines[start:end])
                meets_min_length = (
                    len(run) >= min_lines and sum(map(len, run)) >= min_chars
                )
                if (
                    run in seen_runs
                    and meets_min_length
                    and any(map(WORD_PATTERN.search, run))
                ):
                    removed_indices.update(range(start, end))
                seen_runs.add(run)
        results.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed_indices)
        )
    return results


def collect_texts(docs):
    return [row.text for row in docs.orderBy("doc_id").collect()]


def test_suffix_array_is_sorted_with_correct_lcp_values(spark):
    rng = random.Random(1)
    docs = [rng.choices("abc", (8, 3, 1), k=rng.randint(1, 14)) for _ in range(60)]
    lines = [
        (doc_id, line_no, line)
        for doc_id, doc_lines in enumerate(docs)
        for line_no, line in enumerate(doc_lines)
    ]
    with Workspace() as ws:
        lines_df = ws.store(
            "lines", spark.createDataFrame(lines, "doc int, line_no int, line string")
        )
        rows = build_line_suffix_array(lines_df, ws).orderBy("rank").collect()
    suffixes = ["".join(docs[row.doc][row.line_no :]) for row in rows]
    assert suffixes == sorted(
        "".join(docs[doc_id][line_no:]) for doc_id, line_no, _ in lines
    )
    adjacent_pairs = zip(["", *suffixes], suffixes)
    assert [row.lcp for row in rows] == [
        len(os.path.commonprefix(pair)) for pair in adjacent_pairs
    ]


@pytest.mark.parametrize(
    ("range_bits", "limits"),
    [
        (line_dedup.RANGE_BITS, {}),
        (line_dedup.RANGE_BITS, {"min_chars": 40}),
        ((2, 33, 63), {"min_chars": 5, "min_lines": 5}),
    ],
)
def test_deduplication_matches_brute_force(spark, monkeypatch, range_bits, limits):
    monkeypatch.setattr(line_dedup, "RANGE_BITS", range_bits)
    rng = random.Random(2)
    boilerplate_lines = [
        "",
        "ok",
        "Read more",
        "Share this page now",
        "All rights reserved. " * 2,
    ]

    def generate_line():
        return (
            rng.choice(boilerplate_lines) if rng.random() < 0.9 else str(rng.random())
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randint(1, 16)))
        for _ in range(150)
    ]
    texts += [texts[3], "\n".join(["ok"] * 30)]
    docs = remove_repeated_lines(documents(spark, texts), **limits)
    assert collect_texts(docs) == brute_force(texts, **limits)


def test_removes_short_duplicates_and_preserves_isolated_blank_lines(spark):
    texts = [
        "a\nRead more\nb\n\nc\n \t\nd",
        "e\nRead more\nf\n\ng\n \t\nh",
        "i\n*\nj\n*",
        "",
        "",
    ]
    rows = remove_repeated_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.text for row in rows] == [
        texts[0],
        "e\nf\n\ng\n \t\nh",
        "i\n*\nj",
        "",
        "",
    ]
    assert [row.removed_runs for row in rows] == [[], [(1, 2)], [(3, 4)], [], []]


def test_min_chars_removes_short_lines_only_within_long_duplicate_runs(spark):
    notice = "This notice is long enough to count on its own."
    texts = [
        f"Yes\n{notice}\nBye",
        f"Hello\nYes\n{notice}\nBye\nEnd",
        "Yes\nother\nBye",
        None,
        "",
    ]
    rows = (
        remove_repeated_lines(documents(spark, texts), min_chars=40)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == [texts[0], "Hello\nEnd", texts[2], None, ""]
    assert [row.n_removed_lines for row in rows] == [0, 3, 0, 0, 0]
    assert [row.removed_runs for row in rows] == [[], [(1, 4)], [], [], []]


def test_long_duplicate_is_removed_as_one_maximal_run(spark):
    lines = "\n".join(map(str, range(2000)))
    docs = remove_repeated_lines(documents(spark, [f"{lines}\nx", f"y\n{lines}\nz"]))
    deduplicated_doc = docs.filter("doc_id = 1").first()
    assert (deduplicated_doc.text, deduplicated_doc.removed_runs) == (
        "y\nz",
        [(1, 2001)],
    )


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    line = "x" * 40
    docs = documents(
        spark, [(None, f"{line}\nlast"), (5, line), (5, line)], **CONFLICTING_COLUMNS
    )
    docs = remove_repeated_lines(docs)
    assert collect_texts(docs) == ["last", line, line]
    assert_conflicting_columns_preserved(docs)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, small_sample_dir):
    texts = collect_texts(read_table(spark, small_sample_dir, "documents"))
    assert collect_texts(
        queries.deduplicated_lines(spark, small_sample_dir)
    ) == brute_force(texts)
