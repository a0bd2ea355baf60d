"""Compact the small files that repeated appends leave in a table's partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count

from tripmart.functions.exact import int_div
from tripmart.operators.ranking import running
from tripmart.sources.scratch import materialize
from tripmart.sources.tables import Table

TARGET_BYTES = 128 * 2**20


def compact(table: Table, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Rewrite the partitions that have more files than their size requires at `target_bytes` per file.

    Return those partitions with their `files` and `bytes` before compaction. The data is unchanged even
    if the job is interrupted; the next write then completes the compaction. Concurrent writes are not allowed.
    """
    table.finish_file_merge()
    partition_cols = table.spec.partition_by
    size = col("file_size")
    partition_window = Window.partitionBy(*partition_cols)
    file_groups = (
        table.files()
        .withColumns(
            {
                "files": count("*").over(partition_window),
                "bytes": F.sum(size).over(partition_window),
            }
        )
        .filter(col("files") > ceil(col("bytes") / target_bytes))
        .withColumn(
            "file_group",
            int_div(
                F.sum(size).over(running(partition_cols, "file_path")) - size,
                target_bytes,
            ),
        )
    )
    file_groups = materialize(file_groups, "file-groups")
    table.merge_files(file_groups)
    return file_groups.select(*partition_cols, "files", "bytes").distinct()
