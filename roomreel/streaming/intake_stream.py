"""Load intake files as they arrive, each micro-batch one committed run of the housing store.

Files land in a feed folder as Parquet files of intake records, each with one or more whole
intake files, room files first and each group in ``source_file`` order. Each micro-batch is
planned and committed by the batch loader against the tables as they stand. That costs some
seconds however few records there are, so a batch takes all files that wait, up to a size:
a backlog of many small files is loaded in a few runs. The run id is derived
from the batch id, so a batch replayed after a stop either finds its run committed and
does nothing, or overwrites its own uncommitted output; no file is ever loaded twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roomreel.plans.intake import load_into
from roomreel.sinks.housing_store import HousingStore
from roomreel.sources.tables import INTAKE_SCHEMA
from roomreel.streaming.common import feed_stream


#: Bytes of feed files after which a micro-batch ends.
BYTES_PER_BATCH = 512 * 1024 * 1024


def start_intake_load(spark: SparkSession, feed_dir: str, store: HousingStore, checkpoint: str,
                      bytes_per_batch: int = BYTES_PER_BATCH) -> StreamingQuery:
    def load_batch(batch: DataFrame, batch_id: int) -> None:
        run = f"stream-{batch_id:012d}"
        if store.committed(run):
            return
        load_into(store, batch, run=run)

    records = feed_stream(spark, feed_dir, INTAKE_SCHEMA, bytes_per_batch=bytes_per_batch)
    return (records.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())
