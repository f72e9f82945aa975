"""All names, addresses and numbers in these tests are synthetic."""

import hashlib
import math
import random
import re
from collections import Counter

import pytest

from clearway.llm import pii, queries, skew
from clearway.llm.pii import PiiSanitiser
from clearway.llm.texts import distinct_texts
from clearway.llm.workspace import Workspace
from clearway.operators import joins
from clearway.sources.tables import read_table
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    assert_conflicting_columns_preserved,
    documents,
    random_text,
)


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    )
    return 16 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def assert_matches_reference_rules(spark, data_dir):
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    rows = queries.personal_data_spans(spark, data_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = [
            f"{pii_type}:{match.start()}:{match.end()}"
            for pii_type, (pattern, is_valid) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, texts[row.doc_id] or "")
            if is_valid(match[0])
        ]
        assert re.sub("(^|,)term:.*", "", row.spans) == ",".join(spans)
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row[1:5] == tuple(
            sum(s.startswith(pii_type) for s in spans) for pii_type in REFERENCE_RULES
        )
    return rows


def sanitise_texts(spark, texts, min_texts=3, **options):
    sanitiser = PiiSanitiser(min_texts=min_texts, **options)
    rows = sanitiser.sanitise(documents(spark, texts)).orderBy("doc_id").collect()
    return [row.sanitised_text for row in rows]


def test_query_matches_reference_rules_on_random_text(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "a",
        "@",
        ".",
        "-",
        "_",
        " ",
        "+",
        "1",
        "25",
        "256",
        "007",
        "😀",
        "é",
        "(",
        "x@y.z",
    ]
    fragments += ["1.2.3.4", "4111 1111 1111 1111", "+1 555 010", "\n"]
    texts = [None, "", *("".join(rng.choices(fragments, k=25)) for _ in range(1500))]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    assert_matches_reference_rules(spark, str(tmp_path))


def test_query_matches_reference_rules_on_sample_data(spark, sample_dir):
    rows = assert_matches_reference_rules(spark, sample_dir)
    assert any(row.n_terms for row in rows)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(2)
    pii_texts = [
        f"Ask Zuberbühler of Parkhurst at zb@example.org today {n}" for n in range(20)
    ]
    clean_texts = [
        f"Ask of the park at noon today {random_text(rng, 4)}" for _ in range(300)
    ]
    return [
        pii_texts[0],
        "Zuberbühler left",
        "Quixwell: qx@example.org",
        *pii_texts[1:],
        *clean_texts,
    ]


def test_disclosing_terms_are_generalised_or_removed(spark, corpus):
    texts = sanitise_texts(spark, corpus)
    assert texts[0] == "Ask [REMOVED] of par* at [EMAIL] today 0"
    assert texts[1:3] == ["[REMOVED] left", "Quixwell: [EMAIL]"]
    assert texts[22:] == corpus[22:]


@pytest.mark.parametrize("broadcast_rows", [skew.BROADCAST_ROWS, 0])
def test_query_masks_terms_where_their_identifier_is_absent(
    spark, tmp_path, monkeypatch, corpus, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    terms_only = "😀 ZUBERBÜHLER, not Zuberbühlers: zuberbühler"
    texts = [terms_only, terms_only, corpus[0], *corpus[2:]]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.personal_data_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.spans for row in rows[:2]] == ["term:2:13,term:33:44"] * 2
    assert rows[2].spans == "email:32:46,term:4:15,term:19:28,term:53:54"
    assert not any(row.spans for row in rows[23:])


def test_masks_terms_that_reach_mutual_information_threshold(spark):
    rng = random.Random(3)
    vocabulary = random_text(rng, 1500).split()
    vocabulary[40:400:20] = [f"10.0.0.{i}" for i in range(18)]
    weights = [1 / rank for rank in range(1, 1501)]
    texts = [" ".join(rng.choices(vocabulary, weights, k=40)) for _ in range(300)]
    form_counts = Counter()
    entity_counts = Counter()
    pair_counts = Counter()
    for text in texts:
        terms, entities = re.finditer("[a-z]+", text), list(
            re.finditer("[0-9.]+", text)
        )
        forms = [
            (term.start(), form)
            for term in terms
            for form in (term[0], f"{term[0][:3]}*")
        ]
        form_counts.update({form for _, form in forms})
        entity_counts.update({entity[0] for entity in entities})
        pair_counts.update(
            {
                (e[0], f)
                for e in entities
                for pos, f in forms
                if abs(pos - e.start()) <= 100
            }
        )
    disclosing_forms = {
        form
        for (entity, form), count in pair_counts.items()
        if math.log(300 * count / entity_counts[entity] / form_counts[form])
        >= math.log(300 / entity_counts[entity]) / 1.3
    }

    def mask_term(term):
        stem = f"{term[0][:3]}*"
        masked = "[REMOVED]" if stem in disclosing_forms or len(term[0]) == 3 else stem
        return masked if term[0] in disclosing_forms else term[0]

    expected = [
        re.sub("[0-9.]+", "[IP]", re.sub("[a-z]+", mask_term, text)) for text in texts
    ]
    assert "*" in "".join(expected) and "[REMOVED]" in "".join(expected)
    assert sanitise_texts(spark, texts, min_texts=1, alpha=1.3) == expected


def test_threshold_and_scope_are_configurable(spark, corpus):
    assert sanitise_texts(spark, corpus, alpha=1)[0].startswith(
        "Ask Zuberbühler of par*"
    )
    assert sanitise_texts(spark, corpus, everywhere=True)[1] == "[REMOVED] left"
    assert sanitise_texts(spark, corpus, everywhere=False)[1] == corpus[1]


def test_cooccurrence_ignores_duplicate_texts_and_distant_terms(spark):
    distant = [f"Zuberbühler{' ' * 300}{n} zb@example.org" for n in range(5)]
    texts = sanitise_texts(spark, ["Quixwell qx@example.org"] * 5 + distant)
    assert {text.split()[0] for text in texts} == {"Quixwell", "Zuberbühler"}


def test_overlapping_identifiers_are_fully_masked(spark):
    texts = [
        "to 10.0.0.1@example.org.",
        "+1 555 0100 192.0.2.7 ok",
        "4111-1111-1111-111 1.0.0.7!",
    ]
    assert sanitise_texts(spark, texts) == [
        "to [IP][EMAIL].",
        "[PHONE] ok",
        "[CARD][IP]!",
    ]


def test_detects_identifiers_after_very_long_character_runs(spark):
    runs = ["a" * 300_000, "7" * 300_000, "1 " * 150_000, "b@" + "c." * 100_000 + "c"]
    masked = sanitise_texts(
        spark, [f"{run}; 192.0.2.{i}" for i, run in enumerate(runs)]
    )
    assert masked == [*(f"{run}; [IP]" for run in runs[:3]), "[EMAIL]; [IP]"]


def test_very_long_email_list_is_fully_masked(spark):
    emails = "".join(f"é user{i}@example.org\n" for i in range(30_000))
    assert sanitise_texts(spark, [emails]) == ["é [EMAIL]\n" * 30_000]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [(None, "192.0.2.1"), (1, None), (2, ""), (2, "")]
    docs = PiiSanitiser().sanitise(documents(spark, rows, **CONFLICTING_COLUMNS))
    texts = [row.sanitised_text for row in docs.orderBy("doc_id").collect()]
    assert texts == ["[IP]", None, "", ""]
    assert_conflicting_columns_preserved(docs)
    assert sanitise_texts(spark, []) == []


def test_deduplication_shuffles_only_duplicated_texts(spark, monkeypatch, corpus):
    shuffled = Counter()

    def spy_distinct_texts(docs):
        shuffled.update(row.text for row in docs.collect())
        return distinct_texts(docs)

    monkeypatch.setattr(pii, "distinct_texts", spy_distinct_texts)
    texts = sanitise_texts(spark, [corpus[2], corpus[2], None, "", *corpus])
    assert shuffled == {corpus[2]: 3, None: 1, "": 1}
    assert texts[:4] == ["Quixwell: [EMAIL]", "Quixwell: [EMAIL]", None, ""]


@pytest.mark.parametrize("filter_words", [joins.FILTER_WORDS, 1])
def test_deduplicates_texts_regardless_of_id(spark, monkeypatch, corpus, filter_words):
    monkeypatch.setattr(joins, "FILTER_WORDS", filter_words)
    rows = [
        *corpus,
        *enumerate(corpus[:30]),
        (None, corpus[40]),
        (None, "no id"),
        (1, None),
    ]
    with Workspace() as workspace:
        actual = pii._deduplicate_texts(documents(spark, rows), workspace).collect()
    assert sorted(row.text for row in actual) == sorted([*corpus, "no id", ""])
    assert all(
        row.digest == hashlib.sha256(row.text.encode()).digest()[:16] for row in actual
    )


def test_entities_are_looked_up_once_per_text(spark, monkeypatch, corpus):
    lookup_counts = Counter()

    def spy_salted_lookup(rows, key, table, *args, **kwargs):
        if "n_entity" in table.columns:
            lookup_counts.update(row.entity for row in rows.collect())
        return skew.salted_lookup(rows, key, table, *args, **kwargs)

    monkeypatch.setattr(pii, "salted_lookup", spy_salted_lookup)
    unique_ip_texts = [f"Yarrowby 192.0.2.{i} YARROWBY 192.0.2.{i}" for i in range(3)]
    texts = sanitise_texts(spark, [*unique_ip_texts, *corpus])
    assert sorted(lookup_counts.values()) == [1, 1, 1, 1, 20]
    # min_texts applies per entity, so three texts with different IP addresses do not meet it.
    assert texts[:3] == ["Yarrowby [IP] YARROWBY [IP]"] * 3


def test_terms_far_from_every_identifier_are_not_counted(spark, monkeypatch, corpus):
    counts = {}
    original_form_counts = PiiSanitiser._form_counts

    def spy_form_counts(*args):
        counts_df = original_form_counts(*args)
        counts.update(counts_df.collect())
        return counts_df

    monkeypatch.setattr(PiiSanitiser, "_form_counts", spy_form_counts)
    assert sanitise_texts(spark, [*corpus, corpus[1], None, ""])[1] == "[REMOVED] left"
    assert (counts["zuberbühler"], counts["par*"]) == (21, 320)
    assert not {"noon", "park", "left"} & set(counts)
