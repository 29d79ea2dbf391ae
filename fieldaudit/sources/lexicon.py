"""First-name lexicons for person-name matching.

The public baby-name files list ``state, sex, year, name, frequency`` without a header; any such
file, or the users' own first names, can serve as the lexicon of ``operators.names.person_name_match``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

NAME_FILE_SCHEMA = "state string, sex string, year int, name string, frequency long"


def read_first_names(spark: SparkSession, path: str) -> DataFrame:
    """Distinct names (column ``word``) of headerless five-column name files under ``path``."""
    df = spark.read.schema(NAME_FILE_SCHEMA).option("header", "false").csv(path)
    return df.select(df["name"].alias("word")).filter("word IS NOT NULL AND length(word) > 0").distinct()
