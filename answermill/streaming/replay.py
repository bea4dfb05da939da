"""Replay stored tables through a streaming job, for backfills or testing."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from answermill.runtime import map_concurrently
from answermill.sources import filesystem
from answermill.sources.scratch import ScratchFolder


def replay_as_streams(
    tables: Sequence[DataFrame],
    start_job: Callable[..., StreamingQuery | list[StreamingQuery]],
    n_deliveries: int = 3,
    batch_bytes: int = 16 * 2**30,
) -> None:
    """Stream every row of the tables to a job, unchanged, randomly split into `n_deliveries`.

    `start_job` receives one stream per table, and its queries must stop once they have processed
    all available data. The job is restarted for each delivery, so it must resume from its
    checkpoint. Large deliveries are processed in micro-batches of about `batch_bytes`.
    """
    spark = tables[0].sparkSession
    with ScratchFolder(spark, "replay") as scratch:
        staging_dirs, input_dirs = (
            [scratch.new_path() for _ in tables] for _ in range(2)
        )

        def stage_deliveries(index: int) -> None:
            delivery_col = F.floor(F.rand(index) * n_deliveries)
            tables[index].withColumn("delivery", delivery_col).write.parquet(
                staging_dirs[index], partitionBy="delivery"
            )

        map_concurrently(spark, stage_deliveries, range(len(tables)))
        for delivery_id in range(n_deliveries):
            for table, staging_dir, input_dir in zip(tables, staging_dirs, input_dirs):
                if f"delivery={delivery_id}" in filesystem.list_directory(
                    spark, staging_dir
                ):
                    filesystem.move_path(
                        spark,
                        f"{staging_dir}/delivery={delivery_id}",
                        f"{input_dir}/{delivery_id}",
                    )
                else:
                    table.limit(0).write.parquet(f"{input_dir}/{delivery_id}")
            options = {"recursiveFileLookup": True, "maxBytesPerTrigger": batch_bytes}
            streams = [
                spark.readStream.schema(table.schema)
                .options(**options)
                .parquet(input_dir)
                for table, input_dir in zip(tables, input_dirs)
            ]
            await_all(start_job(*streams))


def await_all(queries: StreamingQuery | list[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    queries = queries if isinstance(queries, list) else [queries]
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
