"""Micro-batch processing with exactly-once writes."""

from collections.abc import Callable
from concurrent.futures import Future

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from vitrine.sources.feeds import StreamSource, Stream
from vitrine.sources.scratch import scratch_scope


def for_each_batch(
    stream: Stream,
    checkpoint_location: str,
    batch_handler: Callable[[DataFrame, str], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``batch_handler(batch_df, label)`` for each micro-batch.

    The label is an idempotency key: a batch replayed after a failure gets the same label, and
    tables skip writes whose label is already committed. Without a ``trigger_interval``, such as
    ``"5 minutes"``, the query processes all available data and stops.
    """
    source = StreamSource.of(stream)
    query_id: Future[str] = Future()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_handler(source.rows_in(batch_df), f"{query_id.result()}-{batch_id}")

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = source.stream.writeStream.option("checkpointLocation", checkpoint_location)
    query = writer.trigger(**trigger).foreachBatch(process_batch).start()
    query_id.set_result(query.id)
    return query
