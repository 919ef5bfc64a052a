"""Starting, draining and stopping streaming queries.

``trigger`` is ``"drain"`` (process the backlog and stop, i.e. availableNow),
a processing-time interval such as ``"100 seconds"``, or None (micro-batches
as fast as possible).  Every query has its own checkpoint folder, which is
never deleted here: a restart on the same folder resumes where the last run
committed.
"""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def apply_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    if trigger == "drain":
        return writer.trigger(availableNow=True)
    if trigger:
        return writer.trigger(processingTime=trigger)
    return writer


def run(writer: DataStreamWriter, checkpoint: str, trigger: str | None = "drain",
        query_name: str | None = None) -> StreamingQuery:
    """Start a configured writer in append mode with its checkpoint."""
    writer = apply_trigger(writer.option("checkpointLocation", checkpoint), trigger)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def run_until_drained(query: StreamingQuery, timeout: float | None = None) -> StreamingQuery:
    """Wait for a drain-triggered query to finish; re-raise its failure."""
    finished = query.awaitTermination(timeout) if timeout else query.awaitTermination()
    if timeout and not finished:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout}s")
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {exc}")
    return query


def await_any(spark, timeout: float | None = None) -> None:
    """Block until any active stream of the session ends; re-raise its
    failure after stopping the others."""
    try:
        if timeout:
            spark.streams.awaitAnyTermination(timeout)
        else:
            spark.streams.awaitAnyTermination()
    except Exception:
        for q in spark.streams.active:
            q.stop()
        raise
