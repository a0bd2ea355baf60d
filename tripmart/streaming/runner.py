"""Run streaming jobs on an input directory, either live or by replaying an archive."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import pairwise
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from tripmart.functions.times import from_micros, to_micros
from tripmart.operators.parallelism import ensure_min_partitions
from tripmart.session import session_settings
from tripmart.sources.schemas import FEED_COLUMNS, Columns, to_struct_type
from tripmart.sources.scratch import cached, create_scratch_dir
from tripmart.sources.tables import Warehouse


@dataclass(frozen=True)
class StreamJob(ABC):
    """Base class for jobs that incrementally update warehouse tables from a stream of deliveries."""

    name: ClassVar[str]
    input_columns: ClassVar[Columns] = FEED_COLUMNS
    output_mode: ClassVar[str] = "append"
    settings: ClassVar[Mapping[str, str]] = {}

    warehouse: Warehouse

    @abstractmethod
    def transform(self, deliveries: DataFrame) -> DataFrame:
        """Apply the job's transformations to the input stream."""

    @abstractmethod
    def store(self, batch: DataFrame) -> None:
        """Write a micro-batch to the job's tables. Must be idempotent, as Spark may rerun a batch after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its tables."""


def start(
    job: StreamJob, input_dir: str, interval: str | None = None, max_bytes: int = 2**37
) -> StreamingQuery:
    """Start or resume a job on the Parquet files that arrive in `input_dir`.

    With a trigger `interval` such as '1 minute', the query runs until stopped. Otherwise it processes all
    available data and terminates. A backlog is split into micro-batches of `max_bytes`. The checkpoint is
    stored alongside the job's tables.
    """

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        with cached(batch):
            job.store(batch)

    reader = job.warehouse.spark.readStream.schema(to_struct_type(job.input_columns))
    writer = (
        job.transform(reader.option("maxBytesPerTrigger", max_bytes).parquet(input_dir))
        .writeStream.outputMode(job.output_mode)
        .option("checkpointLocation", f"{job.warehouse.root}/checkpoints/{job.name}")
        .trigger(
            **({"processingTime": interval} if interval else {"availableNow": True})
        )
        .foreachBatch(process_batch)
    )
    # A streaming query copies the session configuration when it starts.
    with session_settings(job.warehouse.spark, job.settings):
        return writer.start()


def replay(job: StreamJob, archive: DataFrame, batches: int = 3) -> DataFrame:
    """Replay archived records through a job in arrival order and return its result.

    The job stops after each batch and resumes from its checkpoint, as it does when run on a schedule.
    """
    input_dir = create_scratch_dir(job.warehouse.spark, "inbox")
    quantiles = percentile_approx(
        to_micros("received_at"), [i / batches for i in range(batches)]
    )
    cutoffs = (archive.agg(quantiles).first()[0] or [])[1:]
    filters = [
        lit(False),
        *[col("received_at") < from_micros(lit(cutoff)) for cutoff in cutoffs],
        lit(True),
    ]
    for before_start, before_end in pairwise(filters):
        ensure_min_partitions(archive.filter(before_end & ~before_start)).write.mode(
            "append"
        ).parquet(input_dir)
        start(job, input_dir).awaitTermination()
    return job.result()
