"""Partition and task sizing for workloads where Spark's default size heuristics fit poorly."""

from __future__ import annotations

from pyspark.sql import DataFrame

_UNKNOWN_SIZE = 2**63 - 1


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a freshly read DataFrame across all cores if its partitions would use fewer than half of them.

    Spark sizes tasks by compressed bytes, which is a poor estimate of parsing cost. Large inputs are
    returned unchanged, without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores / 2 else df
    )


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the input size from plan statistics without running a job. Sources of unknown size count as empty."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(leaves.apply(i).computeStats().sizeInBytes()))
        for i in range(leaves.size())
    )
    return sum(size for size in sizes if size < _UNKNOWN_SIZE)


def is_shuffled(df: DataFrame) -> bool:
    """Return whether the physical plan contains a shuffle, ignoring broadcast subtrees."""

    def has_shuffle(node) -> bool:
        if node.nodeName().endswith("Exchange"):
            return node.nodeName() != "BroadcastExchange"
        children = node.children()
        return any(has_shuffle(children.apply(i)) for i in range(children.size()))

    plan = df._jdf.queryExecution().executedPlan()
    return has_shuffle(
        plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
    )


def task_size_settings(
    df: DataFrame, task_bytes: int, expansion_factor: int
) -> dict[str, str]:
    """Return Spark settings targeting `task_bytes` per task for shuffles up to `expansion_factor` times the input."""
    configured_partitions = int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    required_partitions = expansion_factor * estimate_input_bytes(df) // task_bytes
    return {
        "spark.sql.files.maxPartitionBytes": str(expansion_factor * task_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(task_bytes),
        "spark.sql.shuffle.partitions": str(
            max(configured_partitions, required_partitions)
        ),
    }
