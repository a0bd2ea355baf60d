"""Parquet tables with a declared schema and layout, stored under one warehouse directory."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit

from tripmart.operators.joins import join_null_safe
from tripmart.operators.parallelism import is_shuffled
from tripmart.operators.sieves import should_use_bloom_filter, may_match
from tripmart.session import session_settings
from tripmart.sources.files import any_path_matches, path_exists
from tripmart.sources.schemas import Columns, to_struct_type
from tripmart.sources.scratch import COMPRESSION, create_scratch_dir
from tripmart.sources.standby import StandbyCopy
from tripmart.sources.versions import Version

# Spark's directory name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Maximum on-disk size of the data that a single task sorts in memory.
_SORTED_BYTES = 2**25


class IncompleteTableError(RuntimeError):
    """Raised when a table has no committed write."""


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and physical layout.

    `location` is relative to the warehouse. Each value of `partition_by` (dates or integers) has its
    own directory. Within a write, each file holds a sorted range of `cluster_by`, so that Parquet
    statistics let filters on those columns skip most files. `slice_by` is an integer column, such as
    the hour, that subdivides a partition without adding directories; files are sorted by it too.
    `key` identifies a row and must determine its partition and slice.

    `generate` computes generated columns from the rest of the row. It runs after repartitioning
    and sorting, so those columns are never shuffled. If the key is generated, `generated_from`
    lists its source columns.
    """

    location: str
    columns: Columns
    key: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()
    slice_by: str | None = None
    generate: Callable[[DataFrame], DataFrame] | None = None
    generated_from: tuple[str, ...] = ()


@dataclass(frozen=True)
class Table:
    """A stored Parquet table. All writes except `append` are idempotent.

    `relabel` recomputes some columns after a write has repartitioned its rows, which keeps those
    columns out of the shuffle. It must not move rows.
    """

    spark: SparkSession
    root: str
    spec: TableSpec
    relabel: Callable[[DataFrame], DataFrame] | None = None

    @property
    def path(self) -> str:
        """The plain Parquet directory of the current table version."""
        return Version.current(self.spark, self.root).path

    def exists(self) -> bool:
        """Return whether the table directory exists, even if no write has been committed."""
        return path_exists(self.spark, self.root)

    def is_complete(self) -> bool:
        """Return whether the write that created the table was committed."""
        return path_exists(self.spark, f"{self.path}/_SUCCESS")

    def required(self) -> Table:
        """Return this table, raising if it is missing or partially written so jobs can't mistake it for empty."""
        if not self.is_complete():
            raise IncompleteTableError(f"{self.root} holds no finished table")
        return self

    def read(self) -> DataFrame:
        """Read the table. An incomplete table raises an error instead of returning partial results."""
        standby = self.required()._standby()
        stored_df = self._conform(self._scan(standby.path))
        if not standby.is_active():
            return stored_df
        standby_df = self._conform(standby.rows())
        return stored_df.filter(~self._in_folders(self._folders_of(standby_df))).union(
            standby_df
        )

    def read_or_empty(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if no write has been committed."""
        return self.read() if self.is_complete() else self._no_rows()

    def read_partitions_of(self, df: DataFrame) -> DataFrame:
        """Read the table partitions that appear in `df`. The result is empty before the first write.

        Files in other partitions are not even listed, so the cost doesn't grow with the table.
        """
        if not (self.spec.partition_by and self.is_complete()):
            return self.read_or_empty()
        return self._read_folders(self._folders_of(df))

    def read_slices_of(self, df: DataFrame) -> DataFrame:
        """Like `read_partitions_of`, but read only the slices in `df`. Predicate pushdown skips the others."""
        slice_col = self.spec.slice_by
        if not (slice_col and self.is_complete()):
            return self.read_partitions_of(df)
        partition_slices = (
            df.select(*self.spec.partition_by, slice_col).distinct().collect()
        )
        slice_values = {row[slice_col] for row in partition_slices}
        in_list = ",".join(map(str, sorted(slice_values - {None}))) or "NULL"
        slice_filter = expr(f"{slice_col} IN ({in_list})") | isnull(slice_col) & lit(
            None in slice_values
        )
        return self._read_folders(self._folders(partition_slices)).filter(slice_filter)

    def read_labelled(self, labels_df: DataFrame) -> DataFrame:
        """Read the table and left join `labels_df` on the table key.

        `labels_df` must include the partition columns. Only candidate matches in those partitions enter the join.
        """
        stored_df = self.read()
        in_label_partitions = self._in_folders(self._folders_of(labels_df))
        is_candidate = in_label_partitions & may_match(
            stored_df, labels_df, self.spec.key
        )
        joined_df = stored_df.filter(is_candidate).join(
            labels_df.drop(*self.spec.partition_by), list(self.spec.key), "left"
        )
        return joined_df.unionByName(
            stored_df.filter(~is_candidate), allowMissingColumns=True
        )

    def files(self) -> DataFrame:
        """Return the partition values, `file_path` and `file_size` of each non-empty data file."""
        return self._files_in(self.required().path)

    def _files_in(self, pattern: str) -> DataFrame:
        stored_df = self._scan(pattern)
        return stored_df.select(
            *self.spec.partition_by, "_metadata.file_path", "_metadata.file_size"
        ).distinct()

    def merge_files(self, groups_df: DataFrame) -> None:
        """Compact partitions into one file per `file_group`. `groups_df` must list all `files` of those partitions.

        A standby copy serves reads during compaction, so an interruption never loses or duplicates
        rows. Call `finish_file_merge` before listing the files.
        """
        if partition_dirs := self._folders_of(groups_df):
            stored_df = self._scan(self._pattern(partition_dirs)).select(
                "*", "_metadata.file_path"
            )
            standby = self._standby()
            standby.activate(
                stored_df.join(
                    groups_df.select("file_path", "file_group"), "file_path"
                ).drop("file_path")
            )
            self.finish_file_merge()
            standby.clear()

    def finish_file_merge(self) -> None:
        """Complete any pending compaction. Every in-place write calls this first."""
        if (standby := self._standby()).is_active():
            compacted_df = self._conform(
                standby.rows().repartition(*self.spec.partition_by, "file_group")
            )
            self._save(
                self._sorted(compacted_df),
                standby.path,
                "overwrite",
                partitions="dynamic",
            )
            standby.retire()

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the table with `df`. Readers see the previous version until the write completes."""
        version = Version.current(self.spark, self.root).successor()
        self._save(self._arrange(df), version.path, "overwrite")
        version.publish()

    def truncate(self) -> None:
        """Remove all rows from the table."""
        self.replace(self._no_rows())

    def append(self, df: DataFrame) -> None:
        """Append rows, creating the table if needed."""
        if self.is_complete():
            self.finish_file_merge()
            self._save(self._arrange(df), self.path, "append")
        else:
            self.replace(df)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions that appear in `df` (dynamic partition overwrite).

        Spark commits the new partitions only after every task has succeeded, so `df` may be derived
        from this table, and a retried task can still read the old files.
        """
        if self.spec.partition_by and self.is_complete():
            self.finish_file_merge()
            self._save(self._arrange(df), self.path, "overwrite", partitions="dynamic")
        else:
            self.replace(df)

    def update_partitions_of(
        self, df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite the partitions that appear in `df`. `transform` must map each row to one in the same partition.

        A partition stored as one small file is read by a single task, which re-sorts it without a shuffle.
        """
        self.finish_file_merge()
        partition_dirs = self._folders_of(df)
        if not (
            partition_dirs
            and any_path_matches(self.spark, self._pattern(partition_dirs))
        ):
            return
        fits_one_task = (
            (count("*") == 1) & (F.sum("file_size") <= _SORTED_BYTES)
        ).alias("is_whole")
        stats = (
            self._files_in(self._pattern(partition_dirs))
            .groupBy(*self.spec.partition_by)
            .agg(fits_one_task)
            .collect()
        )
        if single_task_dirs := self._folders(row for row in stats if row.is_whole):
            with session_settings(
                self.spark, {"spark.sql.files.maxPartitionBytes": str(_SORTED_BYTES)}
            ):
                updated_df = self._conform(
                    transform(self._read_folders(single_task_dirs))
                )
                sorted_df = (
                    self._arrange(updated_df)
                    if is_shuffled(updated_df)
                    else self._sorted(updated_df)
                )
                self._save(sorted_df, self.path, "overwrite", partitions="dynamic")
        if multi_task_dirs := self._folders(row for row in stats if not row.is_whole):
            self.replace_partitions(transform(self._read_folders(multi_task_dirs)))

    def replace_where(self, predicate: Column, df: DataFrame) -> None:
        """Overwrite the partitions matching `predicate` with `df`, truncating those that receive no rows.

        `predicate` must reference only partition columns, and every row of `df` must satisfy it.
        """
        if self.is_complete():
            self._replace_and_empty(
                df, self._partitions_only_in(self.read().filter(predicate), df)
            )
        else:
            self.replace(df)

    def upsert(self, df: DataFrame) -> None:
        """Insert `df`, replacing rows with matching keys. `df` is evaluated repeatedly and should be cheap to read."""
        self.replace_partitions(
            self._kept(self.read_partitions_of(df), df).union(self._conform(df))
        )

    def insert_missing(self, df: DataFrame) -> None:
        """Append rows whose key is not in the table yet. `df` must be unique by key and is evaluated repeatedly.

        Stored keys below the minimum incoming key can't match. For keys that increase over time, such
        as delivery IDs, Parquet statistics therefore skip nearly all older files.
        """
        if self.is_complete():
            leading_key = col(self.spec.key[0])
            is_candidate = leading_key.isNull() | (
                leading_key >= df.agg(F.min(leading_key)).scalar()
            )
            df = self._without(df, self.read_slices_of(df).filter(is_candidate))
        self.append(df)

    def replace_keys(self, keys_df: DataFrame, df: DataFrame) -> None:
        """Delete the rows matching `keys_df` and insert `df`, which holds replacements for some or all of them.

        The table must be partitioned, and `keys_df` must include the partition columns.
        """
        delete_only_df = self.read_partitions_of(self._partitions_only_in(keys_df, df))
        to_truncate_df = self._partitions_only_in(
            delete_only_df, self._kept(delete_only_df, keys_df)
        )
        self._replace_and_empty(
            self._kept(self.read_partitions_of(keys_df), keys_df).union(
                self._conform(df)
            ),
            to_truncate_df,
        )

    def _kept(self, stored_df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Anti-join `stored_df` with `keys_df`, using a Bloom filter where worthwhile to join only candidate rows."""
        if not should_use_bloom_filter(stored_df):
            return self._without(stored_df, keys_df)
        is_candidate = may_match(stored_df, keys_df, self.spec.key)
        return stored_df.filter(~is_candidate).union(
            self._without(stored_df.filter(is_candidate), keys_df)
        )

    def _replace_and_empty(self, df: DataFrame, to_truncate_df: DataFrame) -> None:
        """Overwrite the partitions in `df`, then truncate those in `to_truncate_df`, which dynamic overwrite skips."""
        partition_dirs = self._folders_of(to_truncate_df)
        self.replace_partitions(df)
        for directory in partition_dirs:
            self._no_rows().drop(*self.spec.partition_by).write.mode(
                "overwrite"
            ).parquet(f"{self.path}/{directory}")

    def _partitions_only_in(self, df: DataFrame, other_df: DataFrame) -> DataFrame:
        partition_cols = self.spec.partition_by
        return (
            df.select(*partition_cols)
            .distinct()
            .exceptAll(other_df.select(*partition_cols).distinct())
        )

    def _standby(self) -> StandbyCopy:
        return StandbyCopy(self.spark, self.path)

    def _in_folders(self, partition_dirs: list[str]) -> Column:
        """Build a filter for `partition_dirs` that uses only partition columns, so Spark prunes other partitions."""
        parts = [
            f"concat('{name}=', coalesce(string({name}), '{NULL_PARTITION}'))"
            for name in self.spec.partition_by
        ]
        in_list = ", ".join(map(repr, partition_dirs))
        return expr(
            f"concat_ws('/', array({', '.join(parts)})) IN ({in_list})"
            if partition_dirs
            else "false"
        )

    def _read_folders(self, partition_dirs: list[str]) -> DataFrame:
        if self._standby().is_active():
            return self.read().filter(self._in_folders(partition_dirs))
        pattern = self._pattern(partition_dirs)
        if not (partition_dirs and any_path_matches(self.spark, pattern)):
            return self._no_rows()
        return self._conform(self._scan(pattern))

    def _pattern(self, partition_dirs: list[str]) -> str:
        return f"{self.path}/{{{','.join(partition_dirs)}}}"

    def _scan(self, pattern: str) -> DataFrame:
        reader = self.spark.read.schema(to_struct_type(self.spec.columns)).option(
            "basePath", self.path
        )
        # By default Spark lists a table's files with one task per partition directory.
        listing_tasks = str(2 * self.spark.sparkContext.defaultParallelism)
        with session_settings(
            self.spark,
            {"spark.sql.sources.parallelPartitionDiscovery.parallelism": listing_tasks},
        ):
            return reader.parquet(pattern)

    def _arrange(self, df: DataFrame) -> DataFrame:
        repartitioned_df = self._deal(df)
        return self._sorted(
            self._conform(self.relabel(repartitioned_df))
            if self.relabel
            else repartitioned_df
        )

    def _deal(self, df: DataFrame) -> DataFrame:
        """Repartition rows for writing. Both strategies split skewed partitions and coalesce small ones."""
        spec, df = self.spec, self._conform(df)
        if spec.cluster_by:
            # Including the key lets a hot clustering value be split across ranges.
            key_cols = spec.generated_from or spec.key
            df = df.repartitionByRange(
                *dict.fromkeys([*spec.partition_by, *spec.cluster_by, *key_cols])
            )
        elif spec.partition_by:
            df = df.hint("rebalance", *spec.partition_by)
        return df

    def _sorted(self, df: DataFrame) -> DataFrame:
        spec = self.spec
        sort_cols = [
            name
            for name in (
                *spec.partition_by,
                *spec.cluster_by,
                spec.slice_by,
                *spec.generated_from,
            )
            if name
        ]
        df = df.sortWithinPartitions(*sort_cols) if sort_cols else df
        return spec.generate(df).selectExpr(*spec.columns) if spec.generate else df

    def _save(
        self, df: DataFrame, path: str, mode: str, partitions: str = "static"
    ) -> None:
        (
            df.write.mode(mode)
            .option("compression", COMPRESSION)
            .option("partitionOverwriteMode", partitions)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .partitionBy(*self.spec.partition_by)
            .parquet(path)
        )

    def _folders_of(self, df: DataFrame) -> list[str]:
        """Collect the partition directories of `df`. Their number is bounded by the date range, not the row count."""
        return self._folders(df.select(*self.spec.partition_by).distinct().collect())

    def _folders(self, partition_rows: Iterable[Row]) -> list[str]:
        def format_segment(name: str, value: object) -> str:
            return f"{name}={NULL_PARTITION if value is None else value}"

        return sorted(
            {
                "/".join(
                    format_segment(name, row[name]) for name in self.spec.partition_by
                )
                for row in partition_rows
            }
        )

    def _without(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        return join_null_safe(
            df, keys_df.select(*self.spec.key), self.spec.key, "left_anti"
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(*self.spec.columns).to(to_struct_type(self.spec.columns))

    def _no_rows(self) -> DataFrame:
        null_exprs = [
            f"CAST(NULL AS {data_type.simpleString()}) AS {name}"
            for name, data_type in self.spec.columns.items()
        ]
        return self.spark.range(1).selectExpr(*null_exprs).limit(0)


@dataclass(frozen=True)
class Warehouse:
    """A directory of tables on shared storage, created on first write."""

    spark: SparkSession
    root: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse that is deleted on application exit."""
        return cls(spark, create_scratch_dir(spark, "warehouse"))

    def table(self, spec: TableSpec) -> Table:
        """Return the table for `spec`, whether or not it has been written."""
        return Table(self.spark, f"{self.root}/{spec.location}", spec)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read a committed table."""
        return self.table(spec).read()

    def publish(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        """Overwrite a table with `df` and read it back."""
        self.table(spec).replace(df)
        return self.read(spec)
