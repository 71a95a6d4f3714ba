"""Raw records as a stream: keep stored facts, crosswalk and panel current.

The raw extract arrives in order of ``loaded_at``, in batches of any size.
Each micro-batch is merged into a :class:`~geopanel.plans.store.PanelStore`
with ``foreachBatch``: the latest version per record key wins, so records
arriving years late still replace older values and nothing is dropped for
lateness (no watermark is needed: the store, not the streaming state, holds
the latest versions).  Structured Streaming's checkpoint records which input
has been committed; after a stop the query resumes there, and a batch that is
replayed after a failure merges to the same store, so no record counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from geopanel import preset
from geopanel.plans.store import PanelStore
from geopanel.sources.tables import read_table

RAW_STREAM_SCHEMA = (
    ", ".join(f"{c} string" for c in preset.RAW_COLUMNS if c != "loaded_at")
    + ", loaded_at timestamp_ntz")


def raw_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Raw extract files arriving in ``folder`` (Parquet), oldest files first."""
    return (spark.readStream.schema(RAW_STREAM_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def maintain_store(stream: DataFrame, store: PanelStore, patches: DataFrame,
                   checkpoint_location: str, rules: DataFrame | None = None,
                   backfill: DataFrame | None = None,
                   available_now: bool = True) -> StreamingQuery:
    """Starts a query that merges every micro-batch of raw rows into ``store``.

    With rules and backfill ranges the crosswalk and panel follow each batch;
    otherwise only records, facts, grid and change events are kept.
    ``available_now`` processes what has arrived and stops.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.merge(batch, patches, rules, backfill)

    writer = (stream.writeStream.foreachBatch(merge)
              .option("checkpointLocation", checkpoint_location))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def run_feed(spark: SparkSession, source: str, tables: str, root: str, checkpoint_location: str,
             with_panel: bool = False, files_per_batch: int = 1,
             buckets: int | None = None) -> PanelStore:
    """Processes every raw file that has arrived in ``source`` into the store at ``root``.

    ``tables`` is the folder of the static tables (patches, rules, backfill);
    ``buckets`` applies to a new store.  Returns the store once the stream
    has caught up.
    """
    store = PanelStore(spark, root, buckets=buckets)
    patches = read_table(spark, tables, "row_patches")
    rules = read_table(spark, tables, "unit_rules") if with_panel else None
    backfill = read_table(spark, tables, "backfill_ranges") if with_panel else None
    query = maintain_store(raw_stream(spark, source, files_per_batch), store, patches,
                           checkpoint_location, rules, backfill)
    query.awaitTermination()
    return store
