"""quarry: corpus, table, survey, post and model analytics as Spark DataFrame jobs.

Every public function takes and returns DataFrames (or takes a SparkSession and a
folder of Parquet tables) so jobs compose with ``DataFrame.transform`` and let
Catalyst plan the whole chain.
"""

__all__ = ["session"]
