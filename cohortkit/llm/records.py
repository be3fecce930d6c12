"""Token ids of documents in length-delimited record files with an offset index.

A file is a row of frames in the public TFRecord layout: the payload's length
(8 bytes), the masked CRC-32C of that length, the payload, and the masked
CRC-32C of the payload, all little-endian.  A payload holds the ids of one
document as unsigned 16-bit integers, or 32-bit ones for larger vocabularies.
The index, a Parquet table beside the files, names each record's file and
offset, so a reader can fetch records in any order.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortkit.llm.checksums import crc32c, masked
from cohortkit.llm.common import slices
from cohortkit.llm.tokens import encoder

# Record bytes that one reading task is given, and that it fetches at once.
TASK_BYTES = 16 << 20
FETCH_BYTES = 4 << 20
HEAD, FRAME = 12, 16

INDEX = "shard int, file string, offset long, n_bytes long, doc_id long, n_tokens long, start_in_shard long"


class CorruptRecord(ValueError):
    """A frame whose checksum does not match its bytes."""


def frames(payloads: list[bytes]) -> tuple[bytes, np.ndarray]:
    """The frames of some payloads in a row, and each frame's size."""
    sizes = np.array([len(p) for p in payloads], np.int64)
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    sums = masked(crc32c(np.frombuffer(b"".join(payloads), np.uint8), offsets)).astype("<u4")
    lengths = sizes.astype("<u8")
    heads = masked(crc32c(lengths.view(np.uint8), np.arange(len(sizes) + 1) * 8)).astype("<u4")
    parts = [part for size, head, payload, end in zip(lengths, heads, payloads, sums)
             for part in (size.tobytes(), head.tobytes(), payload, end.tobytes())]
    return b"".join(parts), sizes + FRAME


def payloads(data: np.ndarray, offsets: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of the payloads of the frames at ``offsets``; raises if one is damaged."""
    ends = np.concatenate([[0], np.cumsum(sizes - FRAME)])
    out = np.empty(ends[-1], np.uint8)
    marks = np.empty((len(sizes), FRAME), np.uint8)
    for k, (a, n, to) in enumerate(zip(offsets.tolist(), sizes.tolist(), ends.tolist())):
        out[to:to + n - FRAME] = data[a + HEAD:a + n - 4]
        marks[k, :HEAD] = data[a:a + HEAD]
        marks[k, HEAD:] = data[a + n - 4:a + n]
    lengths = np.ascontiguousarray(marks[:, :8])
    sums = np.ascontiguousarray(marks[:, 8:]).view("<u4")
    whole = ((lengths.view("<u8")[:, 0] == (sizes - FRAME).astype(np.uint64))
             & (sums[:, 0] == masked(crc32c(lengths.reshape(-1), np.arange(len(sizes) + 1) * 8)))
             & (sums[:, 1] == masked(crc32c(out, ends))))
    if not whole.all():
        raise CorruptRecord(f"{int((~whole).sum())} damaged records")
    return out, ends


def write_token_records(docs: DataFrame, tokenizer: str, end_id: int, folder: str) -> DataFrame:
    """Encode ``doc_id, text`` and write the records in ascending ``doc_id`` order; returns the index.

    Every document's ids end with ``end_id``; a null text is an empty one, so
    its record holds that id alone.  Rows without an id come first, and rows
    that share an id stand in the order of their texts.  Each task writes one
    file under a name of its own; the index lists only those of tasks that
    Spark committed, so a lost or repeated task leaves no record twice.
    """
    wide = "<u4" if max(encoder(tokenizer).tokenizer.get_vocab_size(), end_id + 1) > 1 << 16 else "<u2"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        name = f"part-{shard:05d}-{uuid.uuid4().hex}.records"
        store, root = fs.FileSystem.from_uri(folder)
        end, encode = np.array([end_id], "<u4").tobytes(), encoder(tokenizer).encode
        file, offset, before = None, 0, 0
        for batch in batches:
            lengths = pa.compute.fill_null(pa.compute.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False)
            for a, b in slices(lengths):
                if file is None:
                    store.create_dir(root, recursive=True)
                    file = store.open_output_stream(f"{root}/{name}")
                ids = [x + end for x in encode(batch["text"][a:b].to_pylist())]
                data, sizes = frames([np.frombuffer(x, "<u4").astype(wide).tobytes() for x in ids])
                file.write(data)
                n_tokens = np.array([len(x) // 4 for x in ids], np.int64)
                yield pa.record_batch({
                    "shard": pa.array(np.full(b - a, shard, np.int32)), "file": pa.array([name] * (b - a)),
                    "offset": offset + np.cumsum(sizes) - sizes, "n_bytes": sizes,
                    "doc_id": batch["doc_id"][a:b], "n_tokens": n_tokens,
                    "start_in_shard": before + np.cumsum(n_tokens) - n_tokens})
                offset, before = offset + int(sizes.sum()), before + int(n_tokens.sum())
        if file is not None:
            file.close()

    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return read_index(docs.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index with ``start``, the number of ids in all documents before each one."""
    index = spark.read.schema(INDEX).parquet(f"{folder}/index")
    totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("n"))  # one row for each file
    before = totals.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("shard_start"))
    return (index.join(F.broadcast(before), "shard").withColumn("start", F.col("shard_start") + F.col("start_in_shard"))
            .drop("shard_start", "start_in_shard"))


def read_token_records(index: DataFrame, folder: str) -> DataFrame:
    """Fetch the records that ``index`` lists, in its order or any other.

    Returns doc_id, start and ids, the latter as little-endian unsigned 32-bit
    integers in binary.  Neighbouring records are fetched together.  Damaged
    frames raise :class:`CorruptRecord`.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            names = batch["file"].to_pylist()
            offset, size, tokens = (batch[c].to_numpy() for c in ("offset", "n_bytes", "n_tokens"))
            apart = np.flatnonzero([a != b for a, b in zip(names, names[1:])] | (offset[1:] != offset[:-1] + size[:-1])) + 1
            runs = np.concatenate([[0], apart, [len(names)]]).tolist() if names else []
            for first, last in zip(runs, runs[1:]):
                with store.open_input_file(f"{root}/{names[first]}") as file:
                    for a, b in slices(size[first:last], FETCH_BYTES):
                        a, b = a + first, b + first
                        data = np.frombuffer(file.read_at(int(size[a:b].sum()), int(offset[a])), np.uint8)
                        out, ends = payloads(data, offset[a:b] - offset[a], size[a:b])
                        width = (len(out) // int(tokens[a:b].sum()))
                        ids = out.view(f"<u{width}").astype("<u4")
                        ends = (ends // width * 4).astype(np.int32)
                        yield pa.record_batch({
                            "doc_id": batch["doc_id"][a:b], "start": batch["start"][a:b],
                            "ids": pa.BinaryArray.from_buffers(pa.binary(), b - a, [None, pa.py_buffer(ends), pa.py_buffer(ids)])})

    total = index.agg(F.sum("n_bytes")).first()[0] or 0
    return (index.repartitionByRange(total // TASK_BYTES + 1, "file", "offset").sortWithinPartitions("file", "offset")
            .select("file", "offset", "n_bytes", "doc_id", "n_tokens", "start")
            .mapInArrow(read, "doc_id long, start long, ids binary"))
