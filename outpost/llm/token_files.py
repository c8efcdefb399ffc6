"""Token ids in Arrow files of equal-length sequences.

A file is a run of record batches with three fixed-size lists for each sequence: the ids, a mask of the places
that hold ids, and a mask of the last id of each document, besides the ids of the documents that end there.
Every sequence lies at a known place of a memory-mapped file, so any of them is read without a copy.
Documents are in ascending order of doc_id within and across files.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from outpost.llm.text import by_bytes
from outpost.llm.tokens import encoder, tokenizer_file
from outpost.operators.ordering import with_order_buckets
from outpost.session import reliable_checkpoint, scratch_path, ship_package

SEQUENCE_TOKENS = 2048
SEQUENCES_IN_BATCH = 256
END_ID = 2


def _schema(length: int, id_type: pa.DataType) -> pa.Schema:
    return pa.schema([("ids", pa.list_(id_type, length)), ("filled", pa.list_(pa.bool_(), length)), ("ends", pa.list_(pa.bool_(), length)), ("doc_ids", pa.list_(pa.int64()))])


def _sequences(ids: np.ndarray, ends: np.ndarray, doc_ids: list, schema: pa.Schema) -> pa.RecordBatch:
    """A batch of the ids, padded to whole sequences; ``ends``: where the documents ``doc_ids`` have their last id."""
    length = schema.field("ids").type.list_size
    n = -(-len(ids) // length)
    padded, filled, last = np.zeros(n * length, ids.dtype), np.zeros(n * length, bool), np.zeros(n * length, bool)
    padded[:len(ids)], filled[:len(ids)], last[ends] = ids, True, True
    upto = np.searchsorted(ends, np.arange(n + 1) * length)
    lists = [pa.FixedSizeListArray.from_arrays(pa.array(x), length) for x in (padded, filled, last)]
    return pa.RecordBatch.from_arrays([*lists, pa.ListArray.from_arrays(pa.array(upto, pa.int32()), pa.array(doc_ids, pa.int64()))], schema=schema)


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, length: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Writes the ids of every text and ``end_id`` to files in ``folder``; returns the table of files: part, file, n_tokens.

    Reads doc_id (an integer) and text alone. A null text is its end id alone; null ids come first. Each task
    writes a file under a name of its own, and only files of tasks that ended well are in the returned
    table, so a repeated task does no harm. An empty table gives no files. ``folder`` is one that pyarrow can write.
    """
    spark = documents.sparkSession
    ship_package(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        id_type = pa.uint16() if encoder(tokenizer).size <= 1 << 16 else pa.uint32()
        schema, name = _schema(length, id_type), f"{uuid.uuid4().hex}.arrow"
        room = length * SEQUENCES_IN_BATCH
        ids, ends, docs, total, out = np.zeros(0, id_type.to_pandas_dtype()), np.zeros(0, np.int64), [], 0, None
        for batch in by_bytes(batches):
            if out is None:
                store.create_dir(root)
                stream = store.open_output_stream(f"{root}/{name}")
                out = pa.ipc.new_file(stream, schema)
            new, at = encoder(tokenizer).ids(batch.column("text"))
            new = np.insert(new, at[1:], end_id).astype(ids.dtype)
            ends = np.append(ends, len(ids) + at[1:] + np.arange(len(at) - 1))
            ids, docs, total = np.append(ids, new), docs + batch.column("doc_id").to_pylist(), total + len(new)
            while len(ids) >= room:
                n = int(np.searchsorted(ends, room))
                out.write_batch(_sequences(ids[:room], ends[:n], docs[:n], schema))
                ids, ends, docs = ids[room:], ends[n:] - room, docs[n:]
        if out is not None:
            if len(ids):
                out.write_batch(_sequences(ids, ends, docs, schema))
            out.close()
            stream.close()
            yield pa.record_batch({"part": [TaskContext.get().partitionId()], "file": [name], "n_tokens": [total]})

    ordered = with_order_buckets(documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")), "doc_id", parts) \
        .repartitionById(parts, F.col("_bucket")).sortWithinPartitions("doc_id")
    return reliable_checkpoint(ordered.select("doc_id", "text").mapInArrow(write, "part long, file string, n_tokens long"))


def open_file(path: str) -> pa.ipc.RecordBatchFileReader:
    """The file, memory-mapped where it is local."""
    store, name = fs.FileSystem.from_uri(path)
    return pa.ipc.open_file(pa.memory_map(name) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(name))


def sequence(file: pa.ipc.RecordBatchFileReader, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids and the mask of filled places of a sequence, the ids without a copy."""
    batch, row = file.get_batch(number // SEQUENCES_IN_BATCH), number % SEQUENCES_IN_BATCH
    return batch.column("ids")[row].values.to_numpy(), batch.column("filled")[row].values.to_numpy(zero_copy_only=False)


def read_documents(files: DataFrame, folder: str) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of each document in ``files`` of ``folder``; start counts over all files."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, start in ((r["file"], r["start"]) for b in batches for r in b.to_pylist()):
            file, crc, size = open_file(f"{folder}/{name}"), 0, 0
            for batch in (file.get_batch(i) for i in range(file.num_record_batches)):
                ids, filled, ends = (batch.column(c).flatten().to_numpy(zero_copy_only=False) for c in ("ids", "filled", "ends"))
                ids, out, at = ids[:np.count_nonzero(filled)].astype("<u4"), [], 0
                for end in (np.flatnonzero(ends) + 1).tolist():
                    out.append((start, size + end - at, zlib.crc32(ids[at:end], crc)))
                    start, at, crc, size = start + size + end - at, end, 0, 0
                crc, size = zlib.crc32(ids[at:], crc), size + len(ids) - at
                begins, sizes, crcs = np.array(out, np.int64).reshape(-1, 3).T
                yield pa.record_batch({"doc_id": batch.column("doc_ids").flatten(), "start": pa.array(begins), "n_tokens": pa.array(sizes), "ids_crc32": pa.array(crcs)})

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    placed = files.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    parts = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartitionById(parts, F.pmod("part", F.lit(parts)).cast("int")).select("file", "start") \
        .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, root: str) -> DataFrame:
    """Writes the tokens of the ``documents`` under ``root`` to files and reads them back."""
    folder = scratch_path(spark, "token-files")
    folder = folder if "://" in folder or folder.startswith("file:") else f"file://{folder}"
    files = write_token_files(spark.read.parquet(f"{root}/documents.parquet"), folder, tokenizer_file())
    return read_documents(files, folder)
