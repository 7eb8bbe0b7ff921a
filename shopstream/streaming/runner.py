"""Run a streaming query over everything available and wait for it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def _writer(stream, checkpoint, process, output_mode, sink, name):
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    if process is not None:
        return writer.foreachBatch(process)
    writer = writer.format(sink["format"]).option("path", sink["path"])
    for k, v in sink.get("options", {}).items():
        writer = writer.option(k, v)
    if sink.get("partition_by"):
        writer = writer.partitionBy(*sink["partition_by"])
    return writer


def run_every(
    stream: DataFrame,
    checkpoint: str,
    interval: str = "15 minutes",
    process: Callable[[DataFrame, int], None] | None = None,
    output_mode: str = "append",
    sink: dict | None = None,
    name: str | None = None,
):
    """Start a long-running query with a micro-batch every ``interval`` and return it.

    With a file sink each micro-batch writes new files, so the interval is the time at
    which landed files roll; ``maxRecordsPerFile`` in the sink options rolls them by size.
    """
    return _writer(stream, checkpoint, process, output_mode, sink, name).trigger(processingTime=interval).start()


def run_available(
    stream: DataFrame,
    checkpoint: str,
    process: Callable[[DataFrame, int], None] | None = None,
    output_mode: str = "append",
    sink: dict | None = None,
    name: str | None = None,
) -> None:
    """Process every row available now, then stop.

    ``process`` is a ``foreachBatch`` function; otherwise ``sink`` gives ``format`` and
    ``path`` of a file sink.  The checkpoint makes a rerun resume where the last one stopped,
    so nothing is lost or repeated across restarts.
    """
    query = _writer(stream, checkpoint, process, output_mode, sink, name).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
