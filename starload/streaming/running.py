"""Helpers for running a file stream into a sink and replaying a stored table as a stream."""

import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from starload.functions.dates import truncate_to_day
from starload.sources.folders import Folder

# Takes a micro-batch and a label that stays the same if the batch is replayed.
BatchSink = Callable[[DataFrame, str], None]


@dataclass(frozen=True)
class FileStream:
    """A stream of Parquet files from ``<folder>/inbox``, checkpointed in ``<folder>/progress``."""

    folder: Folder
    schema: StructType
    files_per_batch: int | None = None

    def deliver(self, df: DataFrame, name: str) -> None:
        """Write ``df`` to the inbox, unless a delivery with this name already exists.

        Files are staged outside the inbox and then moved in, so the stream never sees partial data.
        """
        if not name.replace("-", "").isalnum():
            raise ValueError(
                f"a delivery is named with letters, digits and hyphens, not {name!r}"
            )
        if not self.folder.has(f"inbox/{name}"):
            staging_folder = self.folder / "arriving" / uuid.uuid4().hex
            df.to(self.schema).write.parquet(staging_folder.path)
            staging_folder.move_to(self.folder / "inbox" / name)

    def start(self, sink: BatchSink, interval: str | None = None) -> StreamingQuery:
        """Start the streaming query, resuming from its checkpoint.

        With a trigger ``interval`` such as ``"1 minute"`` the query keeps running; without one
        it stops after processing the currently available files.
        """
        reader = self.folder.spark.readStream.schema(self.schema)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return (
            reader.parquet((self.folder / "inbox" / "*").path)
            .writeStream.foreachBatch(
                lambda df, batch_id: sink(df, f"batch-{batch_id}")
            )
            .option("checkpointLocation", (self.folder / "progress").path)
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .start()
        )

    def replay(self, batches: Iterable[DataFrame], sink: BatchSink) -> None:
        """Write each batch to the inbox in order, restarting the query to process each one."""
        for index, batch in enumerate(batches):
            self.deliver(batch, f"replay-{index}")
            self.start(sink).awaitTermination()


def split_into_batches(
    df: DataFrame, order_col: Column, num_batches: int
) -> list[DataFrame]:
    """Split ``df`` into up to ``num_batches`` similarly sized batches by ascending ``order_col``.

    Rows where ``order_col`` is null go into the last batch.
    """
    probabilities = [index / num_batches for index in range(1, num_batches + 1)]
    quantiles = (
        df.agg(percentile_approx(order_col, probabilities, 100)).first()[0] or []
    )
    cutoff_filters = [
        (order_col <= q).eqNullSafe(True) for q in sorted(set(quantiles[:-1]))
    ]
    cumulative_filters = [lit(False), *cutoff_filters, lit(True)]
    return [
        df.filter(current & ~previous)
        for previous, current in pairwise(cumulative_filters)
    ]


def replay_orders(
    lines: DataFrame, folder: Folder, sink: BatchSink, num_batches: int
) -> None:
    """Stream stored order lines into ``sink``, ordered by entry day."""
    batches = split_into_batches(lines, truncate_to_day("entry_date"), num_batches)
    FileStream(folder, lines.schema).replay(batches, sink)
