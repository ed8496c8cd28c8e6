"""scoutlake: a PySpark library that turns football-player rating exports into
price-for-performance reports.

It lands CSV files and zipped CSV archives in a Parquet lake, registers them as
catalog tables, repairs damaged text and currency strings, rescales ratings
against whole-table bounds, combines them into weighted scores and ranks the
results by country, club or landing day. Every step is a DataFrame or Spark SQL
operation meant to run on a cluster; the caller owns the SparkSession.
"""

from scoutlake.schema import PLAYER_COLUMNS, RATINGS, SCORED_RATINGS, ScoringSpec, PLAYER_SPEC

__all__ = ["PLAYER_COLUMNS", "RATINGS", "SCORED_RATINGS", "ScoringSpec", "PLAYER_SPEC"]
