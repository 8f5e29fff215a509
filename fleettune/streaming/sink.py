"""A ``foreachBatch`` sink that applies each micro-batch to a store exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleettune.sources.increments import RunningTotals
from fleettune.sources.store import Draft, Store

# Spark sets this for every micro-batch. The ID is stable for the lifetime of the query's checkpoint.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"


def start_stream(
    stream: DataFrame,
    store: Store,
    name: str,
    apply_batch: Callable[[Draft, DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that makes one store commit per micro-batch.

    The query processes the available data and stops, unless ``every`` sets a trigger interval (such as ``"1 minute"``).
    The batch ID is committed atomically with the batch's writes, so a batch replayed after a crash is skipped.
    """
    progress_key = f"{name}_batch"

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = store.spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)
        with store.publish() as draft:
            last_commit = draft.marks.get(
                progress_key, {"query_id": query_id, "batch_id": -1}
            )
            if last_commit["query_id"] != query_id:
                raise RuntimeError(
                    f"The checkpoint of {name} is not the one that built it; use a new output folder"
                )
            if batch_id > last_commit["batch_id"]:
                apply_batch(draft, batch)
                draft.marks[progress_key] = {"query_id": query_id, "batch_id": batch_id}

    writer = stream.writeStream.foreachBatch(commit_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=f"{store.root}/_checkpoints/{name}")


def start_totals_stream(
    stream: DataFrame, store: Store, totals: RunningTotals, every: str | None = None
) -> StreamingQuery:
    """Maintain running totals over a stream. Each micro-batch writes only the totals that changed."""
    totals.declare(store, stream)
    return start_stream(stream, store, totals.name, totals.add, every)
