"""All WARC records in these tests, including the corrupt ones, are synthetic."""

import gzip
import random

import pytest
from pyspark.sql.functions import col, lit

from clearway.llm.revisits import resolve_revisits
from clearway.llm.urls import canonical_url
from clearway.llm.warc import parse_records, read_warc

NOT_MODIFIED = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified"
)
MONDAY = "Last-Modified: Monday"
TUESDAY = "Last-Modified: Tuesday"


def message(lines, body=b""):
    return "".join(f"{line}\r\n" for line in [*lines, ""]).encode() + body


def record(warc_type, name, url, second, block, *fields):
    date = f"2024-03-10T02:{second // 60:02}:{second % 60:02}Z"
    header = [
        "WARC/1.1",
        f"WARC-Type: {warc_type}",
        f"WARC-Record-ID: {name}",
        f"WARC-Date: {date}",
    ]
    return message(
        [*header, f"WARC-Target-URI: {url}", *fields, f"Content-Length: {len(block)}"],
        block,
    )


def response(name, url, second, *headers, status=200, payload=b"page", fields=()):
    block = message([f"HTTP/1.1 {status} X", *headers], payload)
    return record("response", name, url, second, block, *fields)


def revisit(name, url, second, *headers):
    block = message(["HTTP/1.1 304 Not Modified", *headers])
    return record("revisit", name, url, second, block, NOT_MODIFIED)


def parse_and_resolve(spark, records):
    raw_df = spark.createDataFrame([(rec,) for rec in records], "record binary")
    conflicting_df = raw_df.withColumns(
        dict.fromkeys(["payload", "outcome", "block", "_parsed"], lit(1))
    )
    return (
        resolve_revisits(parse_records(conflicting_df)).orderBy("record_id").collect()
    )


def test_etag_and_last_modified_determine_outcome(spark):
    cases = [
        (['ETag: "a"'], ['etag: "a"'], "resolved"),
        (['ETag: "a"'], ['ETag: W/"a"'], "resolved"),
        (['ETag: W/"a"'], ['ETag: "a"'], "changed"),
        (['ETag: "a"', MONDAY], ['ETag: "b"', MONDAY], "changed"),
        (['ETag: "a"', MONDAY], [MONDAY], "resolved"),
        ([MONDAY], [TUESDAY], "changed"),
        ([MONDAY], ['ETag: "a"'], "unverifiable"),
        ([MONDAY], [], "unverifiable"),
        ([], [], "resolved"),
    ]
    records = []
    for i, (stored_headers, revisit_headers, _) in enumerate(cases):
        url = f"http://a.test/{i}"
        records += [
            response("full", url, 0, *stored_headers),
            revisit(i, url, 1, *revisit_headers),
        ]
    actual = [(row.outcome, row.payload) for row in parse_and_resolve(spark, records)]
    assert actual == [
        (outcome, b"page" if outcome == "resolved" else None) for *_, outcome in cases
    ]


def test_allowed_revisit_headers_override_stored_headers(spark):
    payload = bytes(range(256)) * 8000 + b"\r\n\r\nend"
    stored_headers = [
        "Content-Length: 9",
        "Vary: a",
        "Vary: b",
        "Server: old",
        "X-Hop: 1",
        "X-Long: a\r\n\tb",
    ]
    revisit_headers = [
        "content-length: 0",
        "VARY: c",
        "Age: 1",
        "Age: 2",
        "Connection: close, X-Hop",
        "X-Hop: 2",
    ]
    full_response = response(
        "full", "http://a.test", 0, *stored_headers, payload=payload
    )
    (row,) = parse_and_resolve(
        spark,
        [full_response, revisit("again", "HTTP://A.test:80/#top", 1, *revisit_headers)],
    )
    assert row.payload == payload
    assert [": ".join(header) for header in row.http_headers] == [
        *("Content-Length: 9", "Server: old", "X-Hop: 1", "X-Long: a b"),
        *("VARY: c", "Age: 1", "Age: 2"),
    ]


def test_as_of_join_matches_brute_force_with_skewed_urls(spark):
    rng = random.Random(1)

    def make_captures(prefix, count):
        urls = rng.choices(["http://hot.test/", "http://a.test/"], (9, 1), k=count)
        return [
            (f"{prefix}{i:04}", url, rng.randrange(300)) for i, url in enumerate(urls)
        ]

    responses = make_captures("full", 60)
    revisits = make_captures("again", 1500)
    records = [response(*capture, payload=capture[0].encode()) for capture in responses]
    rows = parse_and_resolve(
        spark, records + [revisit(*capture) for capture in revisits]
    )
    for row, (_, url, second) in zip(rows, revisits, strict=True):
        earlier = [
            (ts, record_id)
            for record_id, response_url, ts in responses
            if response_url == url and ts < second
        ]
        record_id = max(earlier)[1] if earlier else None
        assert (row.response_id, row.payload) == (
            record_id,
            record_id and record_id.encode(),
        )


def test_handles_edge_case_records(spark):
    url = "http://a.test/"
    records = [
        *[response("full", url, 0, payload=b"")] * 2,
        response("error", url, 1, status=500),
        response("truncated", url, 2, fields=["WARC-Truncated: length"]),
        response("cut off", url, 3)[:-1],
        *[revisit("a", url, 9)] * 2,
        revisit("b", url, 0),
        revisit("c", "no url", 9),
        revisit("d", url, 9).replace(b"2024-03", b"never"),
        record("revisit", "e", url, 9, b"", NOT_MODIFIED),
        record(
            "revisit",
            "by digest",
            url,
            9,
            b"",
            "WARC-Profile: identical-payload-digest",
        ),
        *(None, b"", b"\xff\xfe garbage"),
    ]
    assert [
        (row.record_id, row.outcome, row.payload)
        for row in parse_and_resolve(spark, records)
    ] == [
        ("a", "resolved", b""),
        ("b", "no_response", None),
        ("c", "unplaceable", None),
        ("d", "unplaceable", None),
        ("e", "resolved", b""),
    ]
    assert parse_and_resolve(spark, []) == []


@pytest.mark.parametrize("pack", [bytes, gzip.compress])
def test_read_warc_round_trips_records(spark, tmp_path, pack):
    records = [
        response("full", "http://a.test", 0, payload=b"\r\n\r\nWARC/1.1\r\n"),
        revisit(1, "", 1),
    ]
    (tmp_path / "crawl.warc").write_bytes(
        b"".join(pack(rec + b"\r\n\r\n") for rec in records)
    )
    assert [row.record for row in read_warc(spark, str(tmp_path)).collect()] == records


def test_read_warc_recovers_complete_records_from_truncated_file(spark, tmp_path):
    complete = response("full", "http://a.test", 0)
    (tmp_path / "crawl.warc.gz").write_bytes(
        gzip.compress(complete) + gzip.compress(complete)[:40]
    )
    assert [row.record for row in read_warc(spark, str(tmp_path)).collect()] == [
        complete,
        None,
    ]


def test_canonical_urls(spark):
    expected = {
        "<HTTPS://A.test:443?b=2&utm_source=x&a=1#f>": "https://a.test/?a=1&b=2",
        "http://a.test:443/Path/?": "http://a.test:443/Path/",
        "http://a.test/#?a=1": "http://a.test/",
        "dns:a.test": None,
        None: None,
    }
    urls = spark.createDataFrame([(url,) for url in expected], "url string")
    assert dict(urls.select("url", canonical_url(col("url"))).collect()) == expected
