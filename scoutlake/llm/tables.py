"""Reading documents by name and keeping whole rows beside computed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlake.sources.tables import read_input


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table (doc_id, text, lang, source, n_chars) of a folder."""
    return read_input(spark, tables_dir, "documents")


def with_row(docs: DataFrame, **columns) -> DataFrame:
    """``docs`` packed into one column ``row`` beside ``columns``.

    Computed columns can then have any name without clashing with the table's own;
    ``select("row.*")`` gives the rows back unchanged.
    """
    return docs.select(F.struct(*[docs[f"`{name}`"] for name in docs.columns]).alias("row"),
                       *[column.alias(name) for name, column in columns.items()])


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``docs`` has it."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name
