"""The landing stream lands each arriving export folder once, matching the batch validation."""

import datetime as dt
import shutil
import tempfile

from fieldaudit.sources.ingest import ingest_counts, read_landed
from fieldaudit.sources.tables import Tables
from fieldaudit.streaming.landing import start_landing


def test_stream_lands_new_export_folders(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    work = tempfile.mkdtemp(prefix="fieldaudit-stream-")
    incoming, landing, ckpt = f"{work}/incoming", f"{work}/landing", f"{work}/ckpt"
    tables = ("sessions", "survey_responses")

    def arrive(day):
        folder = f"{incoming}/export_date={day.isoformat()}"
        for t in tables:
            shutil.os.makedirs(folder, exist_ok=True)
            shutil.copy(f"{src}/{t}.parquet", f"{folder}/{t}.parquet")

    d1, d2 = dt.date(2024, 10, 24), dt.date(2024, 10, 25)
    arrive(d1)
    for q in start_landing(spark, incoming, landing, tables, checkpoint_root=ckpt):
        q.awaitTermination(120)
    arrive(d2)
    for q in start_landing(spark, incoming, landing, tables, checkpoint_root=ckpt):
        q.awaitTermination(120)
    expected = {r.table_name: r.rows_accepted for r in ingest_counts(Tables(spark, src), tables).collect()}
    for t in tables:
        for d in (d1, d2):
            assert read_landed(spark, landing, t, d).count() == expected[t]
