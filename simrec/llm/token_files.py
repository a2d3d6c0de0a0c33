"""Token-id files for training: flat unsigned integers with 64-bit document offsets.

Documents are range-partitioned by id and every partition writes one set of
files: ``<name>.ids`` (flat little-endian unsigned token ids, of 16 bits each
where the vocabulary fits and of 32 otherwise),
``<name>.offsets`` (unsigned 64-bit, documents + 1 values, counted within the
file) and ``<name>.docs`` (signed 64-bit document ids).  The manifest, a Parquet table with one
row per partition, names the files that count and gives the ids written before
each of them: a prefix sum over the partitions' counts.

A repeated task writes files under a new name, and only those of the attempt
that Spark commits reach the manifest.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import materialize
from .encoding import piece_encoder, slices

NULL_ID = -(1 << 63)  # stands for a null document id in the .docs file
MANIFEST = "part long, name string, kind string, documents long, tokens long"


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if ":/" in folder else (fs.LocalFileSystem(), os.path.abspath(folder))


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Encode every whole text, append ``end_id`` to each, write the files, and return the manifest.

    Documents are written in ascending order of ``key``, null first.  A null
    text is an empty document that holds ``end_id`` alone.  Rows that repeat a
    key are all written.  ``folder`` must be shared by all executors.  The
    manifest has the columns part, name, kind (NumPy type of the ids),
    documents, tokens and base (ids in all files before).
    """
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    # equal keys are ordered by text, so that every run writes the same files
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", F.xxhash64("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = piece_encoder(tokenizer_file)
        kind = "<u2" if max(encoder.vocabulary_size, end_id + 1) <= 1 << 16 else "<u4"
        part = TaskContext.get().partitionId()
        name = f"tokens-{part:06d}-{uuid.uuid4().hex}"
        files, root = _open_folder(folder)
        files.create_dir(root)
        documents = written = 0
        with (
            files.open_output_stream(f"{root}/{name}.ids") as ids_out,
            files.open_output_stream(f"{root}/{name}.offsets") as offsets_out,
            files.open_output_stream(f"{root}/{name}.docs") as docs_out,
        ):
            offsets_out.write(np.zeros(1, "<u8").tobytes())
            for batch in batches:
                docs_out.write(batch["key"].fill_null(NULL_ID).to_numpy(zero_copy_only=False).astype("<i8").tobytes())
                for at, n in slices(batch["text"]):
                    flat, lengths = encoder.encode(batch["text"].slice(at, n))
                    ends = np.cumsum(lengths)
                    ids_out.write(np.insert(flat, ends, end_id).astype(kind).tobytes())
                    offsets_out.write((written + ends + np.arange(1, n + 1)).astype("<u8").tobytes())
                    written += int(ends[-1]) + n
                    documents += n
        if documents:
            yield pa.RecordBatch.from_pydict({"part": [part], "name": [name], "kind": [kind], "documents": [documents], "tokens": [written]})

    manifest = materialize(ordered.mapInArrow(write, MANIFEST))
    # one row per partition
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return materialize(manifest.withColumn("base", F.coalesce(F.sum("tokens").over(before), F.lit(0))))


def _mapped(files: fs.FileSystem, path: str, kind: str) -> np.ndarray:
    """A file's numbers, memory-mapped where the file system is local."""
    if isinstance(files, fs.LocalFileSystem):
        return np.memmap(path, kind, "r") if os.path.getsize(path) else np.empty(0, kind)
    with files.open_input_file(path) as source:
        return np.frombuffer(source.read(), kind)


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document, read back from the files.

    ``start`` counts the ids of all documents before it, over all files, and
    ``ids_crc32`` is the checksum of its ids as little-endian 32-bit integers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = _open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                ids, offsets, docs = (
                    _mapped(files, f"{root}/{row['name']}.{kind}", of) for kind, of in (("ids", row["kind"]), ("offsets", "<u8"), ("docs", "<i8"))
                )
                offsets = offsets.astype(np.int64)
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": pa.array(docs.astype(np.int64), pa.int64(), mask=np.asarray(docs == NULL_ID)),
                        "start": pa.array(offsets[:-1] + row["base"], pa.int64()),
                        "n_tokens": pa.array(np.diff(offsets), pa.int64()),
                        "ids_crc32": pa.array(sums, pa.int64()),
                    }
                )

    files_each = max(1, manifest.count())
    return manifest.repartition(files_each).mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
