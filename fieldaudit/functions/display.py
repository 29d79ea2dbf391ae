"""Display formatting of report tables for people: dates as text, no newlines, empty for null."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATE_FORMAT = "MM-dd-yyyy"
DATETIME_FORMAT = "MM-dd-yyyy hh:mm:ss a"


def display_format(df: DataFrame, rename: dict[str, str] | None = None) -> DataFrame:
    """Every column as text: dates and timestamps formatted, newlines and tabs turned into spaces,
    null shown as ''. Columns are renamed through ``rename`` last."""
    rename = rename or {}
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.DateType):
            text = F.date_format(c, DATE_FORMAT)
        elif isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            text = F.date_format(c, DATETIME_FORMAT)
        elif isinstance(f.dataType, (T.ArrayType, T.StructType, T.MapType)):
            text = F.to_json(c)
        else:
            text = c.cast("string")
        text = F.regexp_replace(text, r"[\r\n\t]+", " ")
        cols.append(F.coalesce(text, F.lit("")).alias(rename.get(f.name, f.name)))
    return df.select(*cols)
