"""Streaming sinks: buffered delivery, keyed latest-row stores, and message topics laid out as files.

All of them write inside ``foreachBatch`` to a folder named by batch id, so a batch that
is replayed after a restart overwrites its own output instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

def deliver_in_batches(batch: DataFrame, batch_id: int, folder: str, size: int = 10, per_file: int = 1) -> None:
    """Deliver one micro-batch in deliveries of at most ``size`` rows; each task's last may be short.

    A file holds up to ``per_file`` whole deliveries, one after the other.  The column ``delivery``
    tells them apart: it is different for every delivery of the micro-batch.
    """
    # the id counts a task's rows from 0 in its lower 33 bits, and the task in those above
    row = F.monotonically_increasing_id()
    place = row.bitwiseAND(F.lit((1 << 33) - 1))
    numbered = batch.withColumn("delivery", row - place % size)
    numbered.write.mode("overwrite").option("maxRecordsPerFile", size * per_file).parquet(f"{folder}/batch_id={batch_id}")


def newest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per key, the row that is last in ``order``.

    A keyed store writes each batch's newest rows and readers take the newest of all batches.  So a
    batch reads nothing back, and a late row that is older than a stored one changes nothing.
    """
    keys = list(keys)
    values = [c for c in rows.columns if c not in keys]
    last = F.max_by(F.struct(*values), F.struct(*order)).alias("_r")
    return rows.groupBy(*keys).agg(last).select(*keys, "_r.*").select(*rows.columns)


def publish(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Write ``key``/``value`` messages of one micro-batch as a topic folder of JSON lines."""
    batch.select("key", "value").write.mode("overwrite").json(f"{folder}/batch_id={batch_id}")
