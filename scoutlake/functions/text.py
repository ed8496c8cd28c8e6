"""Text repair for name columns that arrive as bytes, plus small path/date helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPLACEMENT_CHAR = "�"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(c: Column | str) -> Column:
    """Bytes (or text) as valid UTF-8 text; each invalid sequence becomes U+FFFD.

    A plain binary-to-string cast keeps invalid bytes, which string predicates then
    cannot see, so the cast is followed by ``make_valid_utf8`` (maximal-subpart
    replacement: one lone Latin-1 byte gives one U+FFFD). NULL stays NULL.
    """
    return F.make_valid_utf8(_col(c).cast("string"))


def latin1_fallback_text(c: Column | str) -> Column:
    """Bytes decoded as UTF-8 when valid, otherwise byte by byte as ISO-8859-1."""
    raw = _col(c)
    as_text = raw.cast("string")
    return F.when(F.is_valid_utf8(as_text), as_text).otherwise(F.decode(raw.cast("binary"), "ISO-8859-1"))


def is_clean_name(c: Column | str) -> Column:
    """True for a name that is present and shows no encoding error (no U+FFFD)."""
    text = _col(c)
    return text.isNotNull() & ~text.contains(REPLACEMENT_CHAR)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int"))


def path_day(path: Column | str) -> Column:
    """The date named by a ``day=YYYY-MM-DD`` path segment; NULL when absent."""
    day = F.regexp_extract(_col(path), r"(?:^|/)day=(\d{4}-\d{2}-\d{2})(?:/|$)", 1)
    return F.try_to_date(F.nullif(day, F.lit("")), "yyyy-MM-dd")
