"""Name repair, the garbled-name filter, projection and deduplication."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutlake.functions.text import is_clean_name, latin1_fallback_text, utf8_text
from scoutlake.schema import BYTE_COLUMNS


def to_text(df: DataFrame, columns: Iterable[str] = BYTE_COLUMNS) -> DataFrame:
    """Cast byte name columns to valid UTF-8 text in place; other columns untouched."""
    return df.withColumns({c: utf8_text(c) for c in columns})


def repair_latin1(df: DataFrame, columns: Iterable[str] = BYTE_COLUMNS) -> DataFrame:
    """Decode name bytes as UTF-8 when valid, else as Latin-1, in place."""
    return df.withColumns({c: latin1_fallback_text(c) for c in columns})


def drop_garbled(df: DataFrame, columns: Sequence[str] = ("player",)) -> DataFrame:
    """Keep rows whose ``columns`` are present and hold no U+FFFD.

    Apply after ``to_text``. Empty and space-padded names stay; a garbled column
    outside ``columns`` never drops a row.
    """
    cond = None
    for c in columns:
        ok = is_clean_name(F.col(c))
        cond = ok if cond is None else cond & ok
    return df if cond is None else df.where(cond)


def project(df: DataFrame, columns: Sequence[str], rename: Mapping[str, str] | None = None) -> DataFrame:
    """Select ``columns`` in order, renaming any listed in ``rename``."""
    rename = rename or {}
    return df.select(*[F.col(c).alias(rename.get(c, c)) for c in columns])


def distinct_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per distinct combination of ``columns`` (all when None); NULLs equal.

    Plans as a partial and a final hash aggregate, so repeated rows collapse
    before the shuffle even when one group of copies is very large.
    """
    return (df if columns is None else df.select(*columns)).distinct()
