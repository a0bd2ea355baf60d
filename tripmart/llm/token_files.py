"""Read and write binary token files: one concatenated id array per file, with Elias-Fano document boundaries.

File layout, in little-endian byte order:

    ids          uint16 token ids, or uint32 if the vocabulary requires it; can be memory-mapped
    boundaries   Elias-Fano encoded start offset of each document, plus the end offset of the last
    doc ids      Elias-Fano encoded non-null doc ids, relative to the minimum doc id
    footer       the byte sizes of the three sections, the minimum doc id, the bytes per token id, and `MAGIC`

The Parquet table `manifest` in the same directory lists the files in order. Only listed files belong
to the dataset, so orphan files from failed or duplicate task attempts are never read.
"""

from __future__ import annotations

import itertools
import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from tripmart.llm.arrays import as_binary, run_start_mask, lengths_to_offsets
from tripmart.llm.blocks import BlockPlan
from tripmart.llm.elias_fano import EliasFano
from tripmart.llm.tokenizing import TOKEN_ID_DTYPE, TextEncoder
from tripmart.llm.workers import prepare_workers
from tripmart.sources.files import qualify_path

MAGIC = b"TOKEF001"
TOKENS_PER_READ = 1 << 20

_FOOTER = struct.Struct("<3QqQ8s")
_MANIFEST_SCHEMA = (
    "shard long, file string, n_docs long, n_tokens long, boundary_bytes long"
)


def write_token_files(
    docs_df: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = 16 << 20,
) -> None:
    """Tokenize each `text`, append `end_id`, and write the token ids in ascending `doc_id` order.

    A single range shuffle assigns about `shard_bytes` of text to each file, which its task streams through
    the tokenizer. `output_dir` must be shared storage that Arrow can write to, with no existing token files.

    Null or empty text produces only the end id, and long text is never truncated. Null doc ids sort first.
    Rows with duplicate doc ids are all written, ordered by text hash, and may span multiple files. Other
    columns are ignored. Empty input produces an empty manifest.
    """
    spark = docs_df.sparkSession
    prepare_workers(spark)
    encoder = spark.sparkContext.broadcast(TextEncoder(tokenizer_path))
    uri = qualify_path(spark, output_dir)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        file_name = f"tokens-{shard_id:06d}-{uuid.uuid4().hex}.bin"
        fs, path = FileSystem.from_uri(uri)
        fs.create_dir(path)
        with fs.open_output_stream(f"{path}/{file_name}") as stream:
            stats = _write_file(
                stream, itertools.chain([first_batch], batches), encoder.value, end_id
            )
        yield pa.RecordBatch.from_pylist(
            [{"shard": shard_id, "file": file_name, **stats}]
        )

    docs_df = docs_df.select(
        col("doc_id").cast("long"), "text", xxhash64("text").alias("tie")
    )
    shard_plan = BlockPlan.measure(docs_df, shard_bytes)
    docs_df = shard_plan.tell_apart(docs_df)
    sort_cols = docs_df.drop("text").columns
    sorted_df = docs_df.repartitionByRange(
        shard_plan.count, *sort_cols
    ).sortWithinPartitions(*sort_cols)
    sorted_df.mapInArrow(write_shard, _MANIFEST_SCHEMA).write.parquet(
        f"{output_dir}/manifest"
    )


def read_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return one row per file, with the cumulative document and token counts of all preceding files."""
    window = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offsets = {
        f"{unit}_before": F.sum(f"n_{unit}").over(window) - col(f"n_{unit}")
        for unit in ("docs", "tokens")
    }
    return (
        spark.read.schema(_MANIFEST_SCHEMA)
        .parquet(f"{input_dir}/manifest")
        .withColumns(offsets)
    )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's `doc_id`, global token offset `start`, `n_tokens` and `ids` (binary `TOKEN_ID_DTYPE`)."""
    prepare_workers(spark)
    uri = qualify_path(spark, input_dir)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        for entry in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            with fs.open_input_file(f"{path}/{entry['file']}") as stream:
                yield from _iter_document_batches(
                    TokenFile(stream), entry["tokens_before"]
                )

    manifest_df = read_manifest(spark, input_dir)
    repartitioned_df = manifest_df.repartition(max(1, manifest_df.count()))
    return repartitioned_df.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenFile:
    """Random-access reader for an open token file: `TokenFile(stream)[7]` returns the token ids of document 7."""

    def __init__(self, stream: pa.NativeFile) -> None:
        footer = stream.read_at(_FOOTER.size, max(0, stream.size() - _FOOTER.size))
        if len(footer) < _FOOTER.size or not footer.endswith(MAGIC):
            raise ValueError("not a complete token file")
        token_bytes, boundary_bytes, doc_id_bytes, self._lowest_doc_id, itemsize, _ = (
            _FOOTER.unpack(footer)
        )
        self._stream = stream
        self._id_type = np.dtype(f"<u{itemsize}")
        self._boundaries = EliasFano.from_bytes(
            stream.read_at(boundary_bytes, token_bytes)
        )
        self._doc_ids = EliasFano.from_bytes(
            stream.read_at(doc_id_bytes, token_bytes + boundary_bytes)
        )

    def __len__(self) -> int:
        return self._boundaries.count - 1

    def __getitem__(self, position: int) -> np.ndarray:
        return self.tokens(*self.offsets([position, position + 1]))

    def offsets(self, positions: np.ndarray) -> np.ndarray:
        """Return the token offsets, within this file, of the documents at `positions`."""
        return self._boundaries.select(positions).astype(np.int64)

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Read the token ids in the range [`start`, `end`)."""
        itemsize = self._id_type.itemsize
        return np.frombuffer(
            self._stream.read_at((end - start) * itemsize, start * itemsize),
            self._id_type,
        )

    def doc_ids(self) -> pa.Array:
        """Return the id of each document, in file order."""
        non_null_ids = (
            self._doc_ids.select(np.arange(self._doc_ids.count)).view(np.int64)
            + self._lowest_doc_id
        )
        return pa.concat_arrays(
            [
                pa.nulls(len(self) - len(non_null_ids), pa.int64()),
                pa.array(non_null_ids),
            ]
        )


def _write_file(
    stream: pa.NativeFile,
    batches: Iterable[pa.RecordBatch],
    encoder: TextEncoder,
    end_id: int,
) -> dict[str, int]:
    dtype = (
        np.dtype("<u2") if max(encoder.largest_id, end_id) < 1 << 16 else TOKEN_ID_DTYPE
    )
    length_chunks, doc_id_chunks = [], []
    for batch in batches:
        token_ids, offsets = encoder.encode(batch["text"], end_id)
        stream.write(token_ids.astype(dtype).tobytes())
        length_chunks.append(np.diff(offsets))
        doc_id_chunks.append(batch["doc_id"].drop_null().to_numpy().copy())
    offsets = lengths_to_offsets(np.concatenate(length_chunks))
    doc_ids = np.concatenate(doc_id_chunks)
    n_tokens = int(offsets[-1])
    min_doc_id = int(doc_ids[0]) if len(doc_ids) else 0
    boundaries = EliasFano.encode(offsets).to_bytes()
    doc_id_data = EliasFano.encode(doc_ids - min_doc_id).to_bytes()
    footer = _FOOTER.pack(
        n_tokens * dtype.itemsize,
        len(boundaries),
        len(doc_id_data),
        min_doc_id,
        dtype.itemsize,
        MAGIC,
    )
    stream.write(boundaries + doc_id_data + footer)
    return {
        "n_docs": len(offsets) - 1,
        "n_tokens": n_tokens,
        "boundary_bytes": len(boundaries),
    }


def _iter_document_batches(
    token_file: TokenFile, tokens_before: int
) -> Iterator[pa.RecordBatch]:
    doc_ids = token_file.doc_ids()
    all_offsets = token_file.offsets(np.arange(len(token_file) + 1))
    batch_starts = np.flatnonzero(run_start_mask(all_offsets[:-1] // TOKENS_PER_READ))
    for start, end in itertools.pairwise([*batch_starts, len(token_file)]):
        offsets = all_offsets[start : end + 1]
        token_ids = token_file.tokens(offsets[0], offsets[-1]).astype(TOKEN_ID_DTYPE)
        yield pa.record_batch(
            {
                "doc_id": doc_ids[start:end],
                "start": offsets[:-1] + tokens_before,
                "n_tokens": np.diff(offsets),
                "ids": as_binary(token_ids, offsets - offsets[0]).cast(pa.binary()),
            }
        )
