"""Restore pages that a crawler did not store because the server returned "Not Modified".

Each such revisit record is as-of joined to the latest earlier full response for the same
canonical URL. As in an HTTP cache (RFC 9111, 3.2 and 4.3.4), that response is used only if
the validators match, and the revisit's headers then update the stored ones.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    lit,
    lower,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from clearway.llm.columns import let
from clearway.llm.skew import salted_lookup, with_range_blocks
from clearway.llm.urls import canonical_url
from clearway.llm.warc import header
from clearway.llm.workspace import Workspace, keep
from clearway.operators.keys import first_per_key
from clearway.operators.running import with_running_totals
from clearway.operators.sizing import broadcast_if_small

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"
# Headers that a revisit cannot update: they describe the stored payload or are hop-by-hop.
NON_UPDATABLE_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in ``records``, the output of ``parse_records``.

    Each row has record_id, canonical_url, warc_date, the response_id and response_date of the
    latest complete 200 response strictly before the revisit, and an ``outcome``:

    - ``resolved``: the only outcome for which the merged ``http_headers`` and ``payload`` are set;
    - ``changed``: the validators differ, so the referenced version is not in the archive;
    - ``unverifiable``: only one side has validators, or the sides share no validator type;
    - ``no_response``: the archive has no earlier full response;
    - ``unplaceable``: the revisit has no valid URL or date.

    Ties on response date are broken by the highest ID. Duplicate records count once. Other records
    (including null ones) and extra columns are ignored, and empty input gives empty output.
    Payloads are never truncated. They are joined last, from a second scan of the input.
    """
    is_revisit = (col("warc_type") == "revisit") & col("profile").contains(
        NOT_MODIFIED_PROFILE
    )
    is_ok_response = (col("warc_type") == "response") & (col("http_status") == 200)
    captures = records.filter(
        is_revisit | (is_ok_response & col("is_complete"))
    ).select(
        "record_id",
        canonical_url(col("target_uri")).alias("canonical_url"),
        "warc_date",
        (col("warc_type") == "response").alias("is_response"),
        coalesce("http_headers", array()).alias("http_headers"),
        "payload",
    )
    with Workspace() as workspace:
        headers = workspace.store("headers", captures.drop("payload").distinct())
        classified = keep(_classify_revisits(_with_latest_response(headers)))
    return _with_payloads(classified, captures.filter("is_response"))


def _with_payloads(revisits: DataFrame, responses: DataFrame) -> DataFrame:
    def capture_key(date_col: str, id_col: str) -> Column:
        return struct(
            "canonical_url", col(date_col).alias("date"), col(id_col).alias("id")
        )

    join_key = when(
        col("outcome") == "resolved", capture_key("response_date", "response_id")
    )
    payloads = responses.select(
        capture_key("warc_date", "record_id").alias("capture"), "payload"
    )
    # When there are few revisits, broadcasting their key hashes avoids shuffling unneeded payloads.
    key_hashes = broadcast_if_small(
        keep(revisits.select(xxhash64(join_key).alias("wanted")).distinct())
    )
    payloads = payloads.join(key_hashes, xxhash64("capture") == col("wanted"), "semi")
    payloads = first_per_key(payloads, "capture", col("payload"))
    return salted_lookup(revisits, join_key, payloads, struct("record_id", "warc_date"))


def _with_latest_response(captures: DataFrame) -> DataFrame:
    """As-of join revisits to responses via a running maximum per URL, split into range blocks."""
    has_url_and_date = col("canonical_url").isNotNull() & col("warc_date").isNotNull()
    response = struct("warc_date", "record_id", "http_headers")
    sort_keys = ["warc_date", "is_response", "record_id"]
    bucketed = with_range_blocks(captures, "canonical_url", *sort_keys)
    latest = (F.max, when(col("is_response") & has_url_and_date, response))
    running = with_running_totals(
        bucketed, ["canonical_url"], sort_keys, col("block"), response=latest
    )
    revisits = running.filter(~col("is_response")).withColumn(
        "is_placed", has_url_and_date
    )
    return revisits.withColumnRenamed("running_response", "response")


def _classify_revisits(revisits: DataFrame) -> DataFrame:
    new_headers = col("http_headers")
    stored_headers = col("response.http_headers")
    is_match = _validators_match(new_headers, stored_headers)
    outcome = (
        when(~col("is_placed"), "unplaceable")
        .when(col("response").isNull(), "no_response")
        .when(is_match, "resolved")
        .when(~is_match, "changed")
        .otherwise("unverifiable")
    )
    return revisits.withColumn("outcome", outcome).select(
        "record_id",
        "canonical_url",
        "warc_date",
        col("response.record_id").alias("response_id"),
        col("response.warc_date").alias("response_date"),
        "outcome",
        when(
            col("outcome") == "resolved", _merge_headers(new_headers, stored_headers)
        ).alias("http_headers"),
    )


def _validators_match(new_headers: Column, stored_headers: Column) -> Column:
    """Compare ETags if both sides have one, falling back to Last-Modified.

    The result is true if neither side has a validator, and otherwise null if none are comparable.
    A weak ETag in the revisit also matches its strong form, but not vice versa.
    """
    etag = header(new_headers, "ETag")
    stored_etag = header(stored_headers, "ETag")
    date = header(new_headers, "Last-Modified")
    stored_date = header(stored_headers, "Last-Modified")
    etags_match = (etag == stored_etag) | (etag == concat(lit("W/"), stored_etag))
    has_no_validators = coalesce(etag, stored_etag, date, stored_date).isNull()
    return coalesce(etags_match, date == stored_date, when(has_no_validators, True))


def _merge_headers(new_headers: Column, stored_headers: Column) -> Column:
    """Return the stored headers that are not overridden, then the revisit's updatable headers."""
    connection = lower(coalesce(header(new_headers, "Connection"), lit("")))
    hop_by_hop = split(connection, r"\s*,\s*")

    def drop_headers(headers: Column, names: Column) -> Column:
        return F.filter(
            headers, lambda entry: ~array_contains(names, lower(entry["name"]))
        )

    def apply_updates(updates: Column) -> Column:
        names = transform(updates, lambda update: lower(update["name"]))
        return concat(drop_headers(stored_headers, names), updates)

    return let(
        drop_headers(new_headers, concat(lit(list(NON_UPDATABLE_HEADERS)), hop_by_hop)),
        apply_updates,
    )
