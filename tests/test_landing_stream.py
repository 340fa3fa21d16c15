"""Archives landing as files are ingested once each, across a restart."""

from __future__ import annotations

import os
import tempfile

from deedflow.plans.ingest import ingest_releases
from deedflow.streaming.archives import landing_stream, read_stream_ingested, run_ingest_stream


def test_landed_files_equal_the_table(spark, sf0001):
    archives = spark.read.parquet(f"{sf0001}/release_archives.parquet")
    root, rows = tempfile.mkdtemp(prefix="landing-"), archives.orderBy("modification_time", "path").collect()
    for part in (rows[: len(rows) // 2], rows[len(rows) // 2 :]):
        for r in part:
            os.makedirs(os.path.dirname(f"{root}/{r.path}"), exist_ok=True)
            with open(f"{root}/{r.path}", "wb") as out:
                out.write(r.content)
        os.makedirs(f"{root}/landing", exist_ok=True)
        stream = landing_stream(spark, f"{root}/landing", relative_to=root)
        run_ingest_stream(stream, f"{root}/table", f"{root}/checkpoint").awaitTermination()
    batch = ingest_releases(archives, tempfile.mkdtemp(prefix="ingest-"))
    assert sorted(map(repr, read_stream_ingested(spark, f"{root}/table").collect())) == sorted(map(repr, batch.collect()))
