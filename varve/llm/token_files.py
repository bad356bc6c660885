"""Read and write a corpus as flat token id files that can be memory-mapped for training.

A folder holds the corpus in ascending ``doc_id`` order, split into parts of three files each:

- ``NAME.tokens``: the concatenated token ids of the part's documents, as little-endian uint16 if
  the vocabulary fits, otherwise uint32.
- ``NAME.offsets``: the start offset of each document plus the end offset of the last, measured in
  tokens from the start of the part, as little-endian uint64.
- ``NAME.documents``: each document's ``doc_id``, as an Arrow file.

The Parquet table ``manifest`` lists the parts. Its ``first_token`` and ``first_document`` are the
prefix sums of the part sizes, so tasks can write without coordination. The manifest is written last
and only references files from successful tasks.
"""

from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from varve.llm.arrays import to_binary_array, is_first, lengths_to_offsets
from varve.llm.files import SharedFolder, create_output_folder
from varve.llm.tasks import (
    Batches,
    map_batches,
    short_lived_shuffles,
    get_shuffle_partitions,
    to_valid_utf8,
)
from varve.llm.tokens import TOKEN_ID_DTYPE, Vocabulary
from varve.sources.folders import Folder
from varve.sources.scratch import store

_OFFSET_DTYPE = np.dtype("<u8")
_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    documents: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    num_parts: int | None = None,
) -> DataFrame:
    """Tokenize each row's ``text``, write the token files to a new folder and return the manifest.

    Null or empty text encodes to just the end-of-document token. Null ``doc_id`` values sort first,
    ties are ordered by text hash, and duplicate rows are all written. Other columns are ignored.
    Empty input produces an empty manifest.

    Args:
        num_parts: Number of range partitions. Defaults to the session's shuffle partition count.
    """
    spark = documents.sparkSession
    folder = create_output_folder(spark, path)
    dtype = "<u2" if vocabulary.highest_id < 1 << 16 else "<u4"
    texts = documents.select(
        F.col("doc_id").cast("long"), to_valid_utf8().alias("text")
    )
    sort_keys = ["doc_id", F.xxhash64("text")]
    partitioned_df = texts.repartitionByRange(
        num_parts or get_shuffle_partitions(spark), *sort_keys
    )
    written_parts = map_batches(
        partitioned_df.sortWithinPartitions(*sort_keys),
        partial(_write_part, uri=folder.uri, vocabulary=vocabulary, dtype=dtype),
        "part long, name string, dtype string, documents long, tokens long",
    )
    cumulative_window = Window.orderBy("part")
    with short_lived_shuffles(spark), store(written_parts) as part_sizes:
        part_sizes.select(
            "*",
            (F.sum("documents").over(cumulative_window) - F.col("documents")).alias(
                "first_document"
            ),
            (F.sum("tokens").over(cumulative_window) - F.col("tokens")).alias(
                "first_token"
            ),
        ).write.parquet((folder / "manifest").path)
    return read_manifest(spark, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest of a token file folder, with one row per part."""
    return spark.read.parquet((Folder(spark, path) / "manifest").path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the corpus and binary ``token_ids``."""
    manifest = read_manifest(spark, path)
    num_partitions = (manifest.agg(F.max("part")).first()[0] or 0) + 1
    return map_batches(
        manifest.repartitionById(num_partitions, F.col("part").cast("int")),
        partial(_read_parts, uri=Folder(spark, path).uri),
        "doc_id long, start long, token_ids binary",
    )


class TokenPart:
    """Random access to one part without Spark. ``part[n]`` returns the nth document's token ids."""

    def __init__(self, uri: str, name: str, dtype: str):
        folder = SharedFolder(uri)
        self.doc_ids = pa.ipc.open_file(folder.open(f"{name}.documents")).get_batch(0)[
            "doc_id"
        ]
        self.offsets = np.frombuffer(
            folder.open(f"{name}.offsets").read_buffer(), _OFFSET_DTYPE
        )
        self._tokens = folder.open(f"{name}.tokens")
        self._dtype = np.dtype(dtype)

    def __len__(self) -> int:
        return len(self.doc_ids)

    def __getitem__(self, number: int) -> np.ndarray:
        number = range(len(self))[number]
        return self.between(*self.offsets[number : number + 2].tolist())

    def between(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``. Zero-copy if the file is memory-mapped."""
        self._tokens.seek(start * self._dtype.itemsize)
        buffer = self._tokens.read_buffer((end - start) * self._dtype.itemsize)
        return np.frombuffer(buffer, self._dtype)


def _write_part(
    batches: Batches, uri: str, vocabulary: Vocabulary, dtype: str
) -> Batches:
    encoded = vocabulary.encode(batches)
    if (chunk := next(encoded, None)) is None:
        return
    folder = SharedFolder(uri)
    part_id = TaskContext.get().partitionId()
    name = f"{part_id:06d}-{uuid4().hex}"
    doc_ids = []
    lengths = []
    with folder.create(f"{name}.tokens") as stream:
        while chunk:
            batch, token_ids, offsets = chunk
            stream.write(token_ids.astype(dtype))
            doc_ids.append(batch["doc_id"])
            lengths.append(np.diff(offsets))
            chunk = next(encoded, None)

    offsets = lengths_to_offsets(np.concatenate(lengths))
    with folder.create(f"{name}.offsets") as stream:
        stream.write(offsets.astype(_OFFSET_DTYPE))
    doc_id_batch = pa.record_batch({"doc_id": pa.concat_arrays(doc_ids)})
    with folder.create(f"{name}.documents") as sink, pa.ipc.new_file(
        sink, doc_id_batch.schema
    ) as writer:
        writer.write(doc_id_batch)
    counts = {"documents": len(doc_id_batch), "tokens": int(offsets[-1])}
    yield pa.RecordBatch.from_pylist(
        [{"part": part_id, "name": name, "dtype": dtype, **counts}]
    )


def _read_parts(batches: Batches, uri: str) -> Batches:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        part = TokenPart(uri, entry["name"], entry["dtype"])
        offsets = part.offsets.astype(np.int64)
        batch_bounds = [
            *np.flatnonzero(is_first(offsets[:-1] // _TOKENS_PER_BATCH)),
            len(part),
        ]
        for start, stop in zip(batch_bounds, batch_bounds[1:]):
            batch_offsets = offsets[start : stop + 1]
            token_ids = part.between(batch_offsets[0], batch_offsets[-1]).astype(
                TOKEN_ID_DTYPE
            )
            yield pa.record_batch(
                {
                    "doc_id": part.doc_ids[start:stop],
                    "start": batch_offsets[:-1] + entry["first_token"],
                    "token_ids": to_binary_array(
                        token_ids, batch_offsets - batch_offsets[0]
                    ),
                }
            )
