"""Run a streaming query over all available input, then stop."""

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame


def run_until_complete(
    stream_df: DataFrame,
    checkpoint_dir: str,
    apply_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call `apply_batch` with each unprocessed micro-batch and its ID, blocking until all have finished.

    On restart, an unfinished batch is replayed with the same ID. Exceptions from `apply_batch` are
    re-raised directly rather than wrapped in a `StreamingQueryException`.
    """
    errors: list[Exception] = []

    def apply_and_capture_errors(batch_df: DataFrame, batch_id: int) -> None:
        try:
            apply_batch(batch_df, batch_id)
        except Exception as error:
            errors.append(error)
            raise

    writer = stream_df.writeStream.foreachBatch(apply_and_capture_errors).option(
        "checkpointLocation", checkpoint_dir
    )
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if errors:
            raise errors[0] from None
        raise
    finally:
        query.stop()
