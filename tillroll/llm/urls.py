"""Column expressions for parsing and normalising URLs. They accept any string as input."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"
_TRACKING_PARAM_PATTERN = r"(?<=[?&])(utm_\w*|fbclid|gclid)=[^&]*&?"


def extract_host(url: Column | str) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z.

    Returns an empty string if the URL is null or has no ``://``.
    """
    return F.translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column | str) -> Column:
    """Extract the path up to ``?`` or ``#``. Empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column | str) -> Column:
    """Normalise a URL so that equivalent URLs for the same resource compare equal.

    Strips the scheme, default port, fragment and tracking parameters. Null if there is no host.
    """
    host = F.nullif(
        F.regexp_replace(extract_host(url), r"\.?(:80|:443)?\z", ""), F.lit("")
    )
    path = F.coalesce(F.nullif(extract_path(url), F.lit("")), F.lit("/"))
    query = F.regexp_replace(
        F.regexp_replace(_extract_url_part(url, 3), _TRACKING_PARAM_PATTERN, ""),
        r"[?&]\z",
        "",
    )
    return F.concat(host, path, query)


def _extract_url_part(url: Column | str, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group_index)
