"""URL parsing and canonicalisation."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    translate,
    when,
)

HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Query parameters that only track the traffic source and do not affect page content.
TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)"
DEFAULT_PORTS = {"http": 80, "https": 443}


def lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, and lowercase A-Z.

    Returns an empty string if the URL is null or has no ``://``.
    """
    return lower_ascii(regexp_extract(coalesce(url, lit("")), HOST_PATH_PATTERN, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``.

    Returns an empty string if the URL is null or has no ``://``.
    """
    return regexp_extract(coalesce(url, lit("")), HOST_PATH_PATTERN, 2)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if its scheme or host is missing.

    Lowercases the scheme and host, replaces an empty path with ``/`` and sorts query parameters.
    Removes the default port, the fragment, tracking parameters and enclosing angle brackets.
    """
    url = btrim(url, lit("<> \t"))
    scheme = lower(regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.-]*)://", 1))
    origin = concat(scheme, lit("://"), extract_host(url))
    for scheme_name, port in DEFAULT_PORTS.items():
        origin = regexp_replace(origin, f"^({scheme_name}://.*):{port}$", "$1")
    path = coalesce(nullif(extract_path(url), lit("")), lit("/"))
    params = split(regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), "&")
    filtered_params = F.filter(
        params, lambda param: (param != "") & ~param.rlike(TRACKING_PARAMETER_PATTERN)
    )
    query = nullif(array_join(sort_array(filtered_params), "&"), lit(""))
    is_absolute = (scheme != "") & (extract_host(url) != "")
    return when(is_absolute, concat_ws("?", concat(origin, path), query))
