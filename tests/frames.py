"""Small hand-built tables with the declared export schemas, for operator tests."""

from __future__ import annotations

import datetime as dt

from fieldaudit.sources.schemas import SCHEMAS
from fieldaudit.sources.tables import Tables

TS = dt.datetime(2024, 2, 1, 12, 0)


def frame(spark, table, rows):
    schema = SCHEMAS[table]
    names = [f.name for f in schema.fields]
    for r in rows:
        unknown = set(r) - set(names)
        assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def tables(spark, **rows_by_table):
    frames = {name: frame(spark, name, rows_by_table.get(name, [])) for name in SCHEMAS}
    return Tables.from_frames(spark, frames)
