"""Memory-mappable binary token files for training, with Elias-Fano encoded document offsets.

A corpus is a directory of shards plus a Parquet ``manifest`` with one row per shard. Each shard has two files:

* ``NAME.bin``: the concatenated token ids of its documents, as little-endian unsigned integers.
* ``NAME.idx``: a header, then the document offsets into that array and the document ids, both Elias-Fano encoded.
"""

from __future__ import annotations

import io
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routebook.folders import Folder
from routebook.llm.arrays import RaggedArray, find_runs, slice_batches, prefix_sums
from routebook.llm.elias_fano import EliasFano
from routebook.llm.frames import id_column, stored, text_column
from routebook.llm.tokens import TextEncoder
from routebook.operators.ranking import compute_global_running_totals
from routebook.session import get_shuffle_partitions
from routebook.shipping import register_module_by_value

register_module_by_value(__name__)

_MAGIC = b"EFTOKEN1"
# Magic bytes, bytes per token id, number of leading documents with a null doc_id, and minimum doc_id.
_HEADER = "<8sBIq"
_SLICE_BYTES = 2**22
_IDS_PER_READ = 2**20
_DOCUMENTS_PER_READ = 2**13


def write_token_files(
    docs: DataFrame, encoder: TextEncoder, folder: str, *, shard_tokens: int = 2**28
) -> DataFrame:
    """Tokenize ``text``, write the token ids to a new corpus in ascending ``doc_id`` order, and return its manifest.

    The manifest lists each shard's ``name``, ``documents``, ``tokens``, ``first_doc_id``, ``last_doc_id``
    and ``start``, its global token offset. A shard is closed once it reaches ``shard_tokens`` tokens.

    Each row is one document. Null text is treated as empty, null ids sort first, rows with the same id
    are ordered by text, and other columns are ignored. Empty input produces a corpus with no shards.

    Tasks write document ranges in parallel, using unique file names per attempt. The manifest is written
    last and lists only output from successful attempts, so a lost executor leaves orphaned files at worst.
    """
    output_folder = Folder(docs.sparkSession, folder)
    if "manifest" in output_folder.names():
        raise FileExistsError(f"{folder} already holds a corpus")
    texts = docs.select(id_column(), text_column())
    sorted_docs = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    write_partition = partial(
        _write_shards,
        encoder=encoder,
        location=output_folder.uri,
        shard_tokens=shard_tokens,
    )
    shards = sorted_docs.withColumn("part", F.spark_partition_id()).mapInArrow(
        write_partition,
        "part long, number long, name string, documents long, tokens long, first_doc_id long, last_doc_id long",
    )
    shards_with_totals, _ = compute_global_running_totals(
        stored(shards), ["part", "number"], start=F.col("tokens")
    )
    manifest = shards_with_totals.withColumn(
        "start", F.col("start") - F.col("tokens")
    ).drop("part", "number")
    manifest.hint("rebalance").write.parquet(f"{folder}/manifest")
    return docs.sparkSession.read.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a corpus as one row per document, with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset. ``ids`` holds little-endian unsigned 32-bit integers.
    """
    shards = spark.read.parquet(f"{folder}/manifest").repartition(
        get_shuffle_partitions(spark), "name"
    )
    read_partition = partial(_read_shards, location=Folder(spark, folder).uri)
    return shards.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


@dataclass(frozen=True)
class Shard:
    """Random-access reader for the documents of one shard, indexed by position."""

    files: FileSystem
    path: str
    id_bytes: int
    unnamed: int
    least_doc_id: int
    bounds: EliasFano
    doc_id_steps: EliasFano

    @classmethod
    def open(cls, location: str, name: str) -> Shard:
        """Load the index of the shard ``name`` in the corpus at the path or URI ``location``."""
        fs, folder = FileSystem.from_uri(location)
        with fs.open_input_stream(f"{folder}/{name}.idx") as stream:
            index = io.BytesIO(stream.read())
        magic, *header = struct.unpack(_HEADER, index.read(struct.calcsize(_HEADER)))
        if magic != _MAGIC:
            raise ValueError(f"{name}.idx is not the index of a token shard")
        return cls(
            fs,
            f"{folder}/{name}.bin",
            *header,
            EliasFano.read(index),
            EliasFano.read(index),
        )

    def __len__(self) -> int:
        return self.bounds.count - 1

    def offsets(self, start: int, stop: int) -> np.ndarray:
        """Return the shard-local token offsets of documents ``[start, stop)``, plus the final end offset."""
        return self.bounds.select(start, stop + 1).astype(np.int64)

    def doc_ids(self, start: int, stop: int) -> pa.Array:
        """Return the ``doc_id`` of each document in ``[start, stop)``."""
        deltas = self.doc_id_steps.select(
            max(start - self.unnamed, 0), max(stop - self.unnamed, 0)
        )
        non_null_ids = pa.array(deltas.view(np.int64) + self.least_doc_id)
        return pa.concat_arrays(
            [pa.nulls(stop - start - len(non_null_ids), pa.int64()), non_null_ids]
        )

    def ids(self, start: int, stop: int) -> RaggedArray:
        """Read the token ids of each document in ``[start, stop)``."""
        offsets = self.offsets(start, stop)
        num_tokens = offsets[-1] - offsets[0]
        with self.files.open_input_file(self.path) as file:
            data = file.read_at(num_tokens * self.id_bytes, offsets[0] * self.id_bytes)
        return RaggedArray(
            np.frombuffer(data, f"<u{self.id_bytes}", num_tokens).astype("<u4"),
            offsets - offsets[0],
        )


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    encoder: TextEncoder,
    location: str,
    shard_tokens: int,
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(location)
    fs.create_dir(folder)
    id_bytes = 2 if encoder.largest_id < 2**16 else 4
    pending_batches = slice_batches(batches, "text", min(_SLICE_BYTES, shard_tokens))
    for shard_number, first_batch in zip(count(), pending_batches):
        partition_id = first_batch["part"][0].as_py()
        name = f"shard-{partition_id:05d}-{shard_number:03d}-{uuid.uuid4().hex[:12]}"
        doc_id_chunks = []
        lengths = []
        num_tokens = 0
        with fs.open_output_stream(f"{folder}/{name}.bin") as stream:
            for batch in chain([first_batch], pending_batches):
                token_ids = encoder.encode_with_end(batch["text"])
                stream.write(token_ids.values.astype(f"<u{id_bytes}"))
                # Copy the column, since a slice would keep the whole batch's text in memory.
                doc_id_chunks.append(pa.concat_arrays([batch["doc_id"]]))
                lengths.append(token_ids.lengths)
                num_tokens += len(token_ids.values)
                if num_tokens >= shard_tokens:
                    break
        doc_ids = pa.concat_arrays(doc_id_chunks)
        with fs.open_output_stream(f"{folder}/{name}.idx") as stream:
            stream.write(_serialize_index(doc_ids, np.concatenate(lengths), id_bytes))
        entry = {
            "part": [partition_id],
            "number": [shard_number],
            "name": [name],
            "documents": [len(doc_ids)],
            "tokens": [num_tokens],
        }
        yield pa.record_batch(
            entry | {"first_doc_id": doc_ids[:1], "last_doc_id": doc_ids[-1:]}
        )


def _serialize_index(doc_ids: pa.Array, lengths: np.ndarray, id_bytes: int) -> bytes:
    non_null_ids = doc_ids.drop_null().to_numpy()
    min_id = int(non_null_ids[0]) if len(non_null_ids) else 0
    offsets = EliasFano.encode(prefix_sums(lengths))
    deltas = EliasFano.encode((non_null_ids - min_id).view(np.uint64))
    return (
        struct.pack(_HEADER, _MAGIC, id_bytes, doc_ids.null_count, min_id)
        + offsets.to_bytes()
        + deltas.to_bytes()
    )


def _read_shards(
    batches: Iterator[pa.RecordBatch], location: str
) -> Iterator[pa.RecordBatch]:
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        shard = Shard.open(location, entry["name"])
        for block_start in range(0, len(shard), _DOCUMENTS_PER_READ):
            offsets = shard.offsets(
                block_start, min(block_start + _DOCUMENTS_PER_READ, len(shard))
            )[:-1]
            for run_start, run_length in zip(*find_runs(offsets // _IDS_PER_READ)):
                start = int(block_start + run_start)
                stop = int(block_start + run_start + run_length)
                token_ids = shard.ids(start, stop)
                yield pa.record_batch(
                    [
                        shard.doc_ids(start, stop),
                        entry["start"] + offsets[run_start : run_start + run_length],
                        token_ids.lengths,
                        token_ids.binary(),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )
