"""Date and URL expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Scheme, then an optional user, then the host (bracketed if an IPv6 address).
HOST_PART = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^:/?#]*)"


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def url_host(url: Column | str) -> Column:
    """The lower-cased host part of a URL, without port or user; null if it names none.

    Only the part before the path is looked at, so characters that a strict parser rejects
    elsewhere do no harm.
    """
    c = F.col(url) if isinstance(url, str) else url
    return F.lower(F.nullif(F.regexp_extract(c, HOST_PART, 1), F.lit("")))


def host_in_site(host: Column, site: str) -> Column:
    """True when ``host`` is ``site`` or one of its subdomains."""
    s = site.lower()
    return (host == F.lit(s)) | host.endswith("." + s)
