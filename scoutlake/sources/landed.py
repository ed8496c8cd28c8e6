"""Parsing CSV player exports held as bytes in a file listing (path, content).

The bytes are decoded as ISO-8859-1, which maps every byte to one character, so
splitting and unquoting happen on text with Spark's built-in string functions
while the original bytes of any field can be recovered exactly by encoding back.
Dialect: comma separated; a double-quoted field may hold commas, and a doubled
quote inside it stands for one quote; LF or CRLF line ends; empty lines are
skipped; the first line is a header and fields map to columns by its names.

In a listing, each file is one row until its lines are exploded, so the work spreads over
files; a file's text is held by one task while it is split. Files too large for that are
read by path (``split_lines``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlake.functions.text import utf8_text
from scoutlake.schema import BYTE_COLUMNS, INTEGER_COLUMNS, PLAYER_COLUMNS
from scoutlake.sources.tables import materialize

BYTE_CHARSET = "ISO-8859-1"
# Stands for a separating comma while a line is split; the one-byte charset never decodes to it.
_SEPARATOR = "\u0100"
# Integer fields that mean "missing".
INTEGER_MISSING = ("", "NA")


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return (the CR of a CRLF line end)."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def split_fields(line: Column) -> Column:
    """Fields of one CSV line (without its line end), quotes removed and unescaped.

    Cut at its quotes, a line has its separating commas in every other piece, the
    first included. Lines without a quote take the plain split.
    """
    pieces = F.transform(F.split(line, '"', -1), lambda p, i: F.when(i % 2 == 0, F.replace(p, F.lit(","), F.lit(_SEPARATOR))).otherwise(p))
    raw = F.when(F.instr(line, '"') > 0, F.split(F.array_join(pieces, '"'), _SEPARATOR, -1)).otherwise(F.split(line, ",", -1))

    def unquote(f: Column) -> Column:
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
        return F.when(quoted, inner).otherwise(f)

    return F.transform(raw, unquote)


def file_text(content: str = "content") -> Column:
    """The file's bytes as one character per byte."""
    return F.decode(F.col(content), BYTE_CHARSET)


def header_fields(text: Column) -> Column:
    """Column names of the first line."""
    return split_fields(strip_cr(F.substring_index(text, "\n", 1)))


def with_header(files: DataFrame, columns: Sequence[str] = PLAYER_COLUMNS, content: str = "content") -> DataFrame:
    """Add ``__text``, ``__header``, ``__expected`` and a 1-based position per schema column.

    Positions are looked up once per file, not once per line; 0 means absent.
    """
    text = file_text(content)
    return _with_positions(files.withColumn("__text", text).withColumn("__header", header_fields(F.col("__text"))), columns)


def _with_positions(headed: DataFrame, columns: Sequence[str]) -> DataFrame:
    out = headed.withColumn("__expected", F.size("__header"))
    return out.withColumns({f"__pos_{c}": F.array_position("__header", F.lit(c)).cast("int") for c in columns})


def piece_lines(pieces: DataFrame, keep: Sequence[str], columns: Sequence[str] = PLAYER_COLUMNS) -> DataFrame:
    """Parsed data lines of files that come in pieces: ``content`` from line ``first_line`` on, and the file's ``header``."""
    headed = pieces.withColumn("__text", file_text()).withColumn("__header", header_fields(file_text("header")))
    return data_lines(_with_positions(headed, columns), keep, F.col("first_line"))


def data_lines(files_with_header: DataFrame, keep: Sequence[str] = ("path",), first_line: Column | None = None) -> DataFrame:
    """One row per non-empty line after the header.

    The text begins with line ``first_line``, or with the header if that is not given.

    Adds ``line_number`` (1-based physical line, the header is line 1), ``line`` (text
    without its line end, one character per byte), ``fields`` and ``field_count``.
    """
    carried = [c for c in files_with_header.columns if c.startswith("__pos_")] + ["__expected", *keep]
    first = (F.lit(1) if first_line is None else first_line).alias("__first")
    exploded = files_with_header.select(*carried, first, F.posexplode(F.split("__text", "\n", -1)).alias("__idx", "__raw"))
    lines = exploded.select(
        *carried,
        (F.col("__idx") + F.col("__first")).cast("bigint").alias("line_number"),
        strip_cr(F.col("__raw")).alias("line"),
    ).where((F.col("line_number") > 1) & (F.col("line") != ""))
    lines = lines.withColumn("fields", split_fields(F.col("line")))
    return lines.withColumn("field_count", F.size("fields"))


def split_lines(spark: SparkSession, path: str | Sequence[str], glob: str = "*.csv", columns: Sequence[str] = PLAYER_COLUMNS,
                header_names: Sequence[str] = ("player", "country")) -> DataFrame:
    """Parsed data lines of the CSV files under ``path``, read in splits: one large file is shared by many tasks.

    Spark's text reader cuts files at line feeds and keeps each line's exact bytes. The header is the first
    line that holds all of ``header_names`` as fields; it is looked for at the start of each file only, and its few
    columns are joined to the file's lines. Repetitions of it, as in files that were strung together, are skipped.
    A file without a header has no expected field count, so its lines fit nothing. How many lines
    come before a split is not known; ``split_start`` says at which byte the split begins that holds the line.
    """
    text = spark.read.option("lineSep", "\n").option("pathGlobFilter", glob).option("recursiveFileLookup", "true").text(path)
    text = text.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("split_start"), "value")
    line = strip_cr(F.decode(F.col("value").cast("binary"), BYTE_CHARSET)).alias("line")
    lines = text.select("path", "split_start", line).where(F.col("line") != "")
    likely = text.where(F.col("split_start") == 0)
    for name in header_names:  # before decoding, as hardly any line is left then
        likely = likely.where(F.col("value").contains(name))
    likely = likely.select("path", line, F.monotonically_increasing_id().alias("place")).withColumn("__header", split_fields(F.col("line"))).where(
        F.size(F.array_except(F.array(*map(F.lit, header_names)), "__header")) == 0)
    first = likely.groupBy("path").agg(F.min_by(F.struct(F.col("line").alias("__line"), "__header"), "place").alias("h"))
    # Written once, so that Spark knows how small the table is when it joins it to all lines.
    headers = materialize(_with_positions(first.select("path", "h.*"), columns).drop("__header"), "csv-headers")
    joined = lines.join(headers, "path", "left").where(~F.col("line").eqNullSafe(F.col("__line"))).drop("__line")
    parsed = joined.withColumn("fields", split_fields(F.col("line")))
    return parsed.withColumn("field_count", F.size("fields"))


def field(name: str) -> Column:
    """Text of schema column ``name`` on a parsed line; NULL if its header lacks it."""
    return F.get(F.col("fields"), F.col(f"__pos_{name}") - 1)


def as_bytes(c: Column) -> Column:
    return F.encode(c, BYTE_CHARSET)


def integer_field(c: Column, missing: Sequence[str] = INTEGER_MISSING) -> Column:
    return F.when(c.isin(*missing), F.lit(None).cast("bigint")).otherwise(c.try_cast("bigint"))


def raw_player_columns(byte_columns: Sequence[str] = BYTE_COLUMNS) -> list[Column]:
    """The 41 raw-zone columns from a parsed line: names as exact bytes, text as UTF-8."""
    out = []
    for c in PLAYER_COLUMNS:
        f = field(c)
        if c in byte_columns:
            out.append(as_bytes(f).alias(c))
        elif c in INTEGER_COLUMNS:
            out.append(integer_field(f).alias(c))
        else:
            out.append(utf8_text(as_bytes(f)).alias(c))
    return out


def text_player_columns() -> list[Column]:
    """The 41 columns with every text field decoded as UTF-8 (invalid bytes -> U+FFFD)."""
    return raw_player_columns(byte_columns=())


def well_formed(lines: DataFrame) -> DataFrame:
    """Lines with as many fields as their header."""
    return lines.where(F.col("field_count") == F.col("__expected"))


def is_loadable(fields: Column) -> Column:
    """Whether a line has as many fields as its header, and integers (or nothing) in all integer columns."""
    integers = F.array(*[F.get(fields, F.col(f"__pos_{c}") - 1) for c in INTEGER_COLUMNS])
    unreadable = F.exists(integers, lambda f: f.isNotNull() & ~f.isin(*INTEGER_MISSING) & f.try_cast("bigint").isNull())
    return F.coalesce((F.size(fields) == F.col("__expected")) & ~unreadable, F.lit(False))


def loadable(lines: DataFrame) -> DataFrame:
    """Lines that fit the player schema without loss."""
    return lines.where(is_loadable(F.col("fields")))


def malformed(lines: DataFrame) -> DataFrame:
    """Lines that a load has to set aside."""
    return lines.where(~is_loadable(F.col("fields")))


def quarantine_rows(lines: DataFrame, keys: Sequence[str] = ("path",)) -> DataFrame:
    """Malformed lines with where they came from, their field counts and exact bytes."""
    return malformed(lines).select(*quarantine_columns((*keys, "line_number")))


def quarantine_columns(keys: Sequence[str]) -> list[Column]:
    """What is kept of a malformed line: ``keys``, its field count, its header's, and its exact bytes."""
    return [*map(F.col, keys), F.col("field_count").cast("int").alias("fields"),
            F.col("__expected").cast("int").alias("expected"), as_bytes(F.col("line")).alias("line")]


def csv_only(files: DataFrame, path: str = "path") -> DataFrame:
    """Listing rows whose path ends in ``.csv`` (case-sensitive)."""
    return files.where(F.col(path).endswith(".csv"))


def parse_landed(files: DataFrame, keys: Sequence[str] = ("path",)) -> DataFrame:
    """CSV listing rows -> parsed data lines (well-formed and malformed)."""
    return data_lines(with_header(csv_only(files)), keep=keys)
