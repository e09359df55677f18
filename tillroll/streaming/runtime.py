"""Shared streaming utilities: a file source, an exactly-once sink and historical replay."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter

from tillroll.files import Location
from tillroll.functions.dates import date_literal
from tillroll.scratch import Materializer, TemporaryTables
from tillroll.session import run_in_parallel
from tillroll.sources.warehouse import Change, Rewrite, Warehouse
from tillroll.streaming.state import start_with_settings

# Maximum folders per table or scan month partition before small folders are compacted.
MAX_FOLDERS = 16


def read_file_stream(
    spark: SparkSession, folder: object, schema: StructType | str
) -> DataFrame:
    """Stream the Parquet files moved into ``folder``, including those in subfolders."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return reader.parquet(str(folder))


def build_warehouse_writer(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    build_changes: Callable[[DataFrame, Materializer], list[Change]],
    compaction_filters: Mapping[str, Callable[[DataFrame], DataFrame]] | None = None,
) -> DataStreamWriter:
    """Build a writer that commits the result of ``build_changes`` exactly once per micro-batch.

    The batch ID is stored in the commit, so the write is idempotent if the job fails before
    checkpointing and Spark reruns the batch. Each batch starts from the latest commit by any writer
    and is recomputed if a concurrent commit conflicts with it.

    ``build_changes`` also receives a function that materializes a DataFrame for the duration of the
    batch. ``compaction_filters`` maps tables to functions that drop obsolete rows on compaction.
    """
    checkpoint = warehouse.progress_folder(name)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs restart at 0 with a new checkpoint, so include the query ID to avoid collisions.
        step = (
            f"stream-{json.loads((checkpoint / 'metadata').read_text())['id']}/{name}"
        )
        if warehouse.has_finished(step, batch_id):
            # Stateful operators save their state only if the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with TemporaryTables(warehouse.spark) as temp_tables:
            changes = build_changes(batch_df, temp_tables.keep)
            warehouse.commit(*changes, step=step, batch=batch_id)
        for table in {change.table for change in changes}:
            _compact_small_folders(
                warehouse, table, (compaction_filters or {}).get(table)
            )

    def process_with_retry(batch_df: DataFrame, batch_id: int) -> None:
        # Cleanup of superseded folders is deferred by one batch so in-flight reads can finish.
        warehouse.remove_superseded()
        warehouse.catch_up()
        while True:
            try:
                return process_batch(batch_df, batch_id)
            except FileExistsError:
                if not warehouse.catch_up():
                    raise

    return stream.writeStream.foreachBatch(process_with_retry).option(
        "checkpointLocation", str(checkpoint)
    )


def replay(
    job: Callable[..., DataStreamWriter],
    warehouse: Warehouse,
    tables: list[DataFrame],
    order: str,
    batches: int,
    state_settings: Mapping[str, str] | None = None,
    key: str = "line_no",
) -> None:
    """Replay stored ``tables`` through ``job(*streams, warehouse)``, batched by ascending ``order``.

    As in a scheduled run, the job starts when a batch arrives and stops once all available data is
    processed. An interrupted replay resumes where it stopped, and a rerun processes only rows whose
    ``key`` has not been replayed yet.
    """
    spark = warehouse.spark
    feeds = [
        warehouse.progress_folder(f"{job.__name__}-feed-{i}")
        for i in range(len(tables))
    ]
    split_tasks = (
        partial(_cut, df, feed, key, order, batches) for df, feed in zip(tables, feeds)
    )
    run_in_parallel(spark, *split_tasks)
    streams = (
        read_file_stream(spark, feed / "inbox", df.schema)
        for df, feed in zip(tables, feeds)
    )
    writer = job(*streams, warehouse).trigger(availableNow=True)
    pending_batches = [_list_pending_batches(feed) for feed in feeds]
    for batch_index in range(max(1, *map(len, pending_batches))):
        for feed, batch_names in zip(feeds, pending_batches):
            for name in batch_names[batch_index : batch_index + 1]:
                (feed / f"waiting/{name}").move_to(
                    feed / f"inbox/{name.replace('/batch=', '-')}"
                )
        start_with_settings(spark, writer, state_settings or {}).awaitTermination()


def _compact_small_folders(
    warehouse: Warehouse, table: str, compaction_filter: Callable | None
) -> None:
    """Compact each partition that has more than ``MAX_FOLDERS`` folders.

    Merge the smaller half of the folders, plus each further folder no larger than the running
    total. A large folder is rewritten only after as much new data has accumulated, which limits
    write amplification.
    """
    for month, folders in warehouse.sections(table).items():
        if len(folders) <= MAX_FOLDERS:
            continue
        to_compact, total_bytes = [], 0
        for size, folder in sorted(
            (sum(warehouse.file_sizes([path])), path) for path in folders
        ):
            if len(to_compact) <= len(folders) // 2 or size <= total_bytes:
                to_compact.append(folder)
                total_bytes += size
        df = warehouse.read_folders(table, to_compact)
        df = compaction_filter(df) if compaction_filter else df
        with_month = df.withColumn("scan_month", date_literal(month))
        warehouse.commit(
            Rewrite(
                table, with_month if month else df.hint("rebalance"), folders=to_compact
            )
        )


def _list_pending_batches(feed: Location) -> list[str]:
    pending_dir = feed / "waiting"
    return [
        f"{run}/{batch}"
        for run in pending_dir.names()
        for batch in sorted(
            (pending_dir / run).names(), key=lambda name: (len(name), name)
        )
    ]


def _cut(rows: DataFrame, feed: Location, key: str, order: str, batches: int) -> None:
    """Stage rows not yet in ``feed`` as roughly equal batches, with null ``order`` values first."""
    folders = feed / "waiting", feed / "inbox"
    for folder in folders:
        folder.make_folder()
    if run_count := len(folders[0].names()):
        reader = rows.sparkSession.read.schema(rows.schema).option(
            "recursiveFileLookup", True
        )
        rows = rows.join(reader.parquet(*map(str, folders)), key, "anti").select(
            rows.columns
        )
    percentiles = [(i + 1) / batches for i in range(batches)]
    bounds = rows.select(F.percentile_approx(order, percentiles, 100)).scalar()
    bounds_exceeded = F.expr(
        f"size(filter(coalesce(bounds, array()), bound -> bound < {order}))"
    )
    # The bounds are computed as doubles, so rounding may put the last one just below the maximum.
    batch_index = F.least(bounds_exceeded, F.lit(batches - 1))
    batched = (
        rows.withColumn("bounds", bounds)
        .withColumn("batch", batch_index)
        .drop("bounds")
    )
    staging_dir = feed / uuid.uuid4().hex
    batched.write.parquet(str(staging_dir), partitionBy="batch")
    if not run_count and not staging_dir.names():
        # Write one batch even for empty input so that the job creates its tables.
        rows.write.parquet(str(staging_dir / "batch=0"))
    staging_dir.move_to(feed / f"waiting/{run_count:09d}")
