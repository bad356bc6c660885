"""Helpers for running this package's code on executors over size-limited Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.sources.folders import create_work_folder

BATCH_BYTES = 4 << 20
CHUNK_BYTES = 1 << 20
CHUNK_ROWS = 1 << 16

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_contexts_with_package = WeakSet()

Batches = Iterator[pa.RecordBatch]


def prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors and set a small Arrow batch size if none is configured.

    Each batch is buffered several times during transfer to Python, all outside the JVM heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    _ship_code(spark)


def _ship_code(spark: SparkSession) -> None:
    """Make varve importable on every executor, including those added later."""
    sc = spark.sparkContext
    if sc in _contexts_with_package:
        return
    package_dir = Path(__file__).resolve().parents[1]
    # A package imported from an archive has already been distributed via --py-files.
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        folder = create_work_folder(spark, "code")
        folder.create_bytes(f"{folder.name}.zip", buffer.getvalue())
        sc.addPyFile((folder / f"{folder.name}.zip").uri)
    _contexts_with_package.add(sc)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action. Use when every step materializes its result."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def to_valid_utf8(col_name: str = "text") -> Column:
    """Cast a column to string, replacing invalid UTF-8 with U+FFFD so Python can decode it."""
    return F.make_valid_utf8(F.col(col_name).cast("string"))


def map_batches(df: DataFrame, func: Callable[[Batches], Batches], schema) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, making this package available on the executors first."""

    def run(batches: Batches) -> Batches:
        yield from func(batches)
        # The worker process outlives the task and would otherwise retain peak memory while idle.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    prepare_session(df.sparkSession)
    return df.mapInArrow(run, schema)


def map_texts(
    spark: SparkSession,
    func: Callable[[list[str]], pa.Array],
    return_type,
    text_col: Column,
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, treating nulls as empty strings.

    Texts are deduplicated within each batch and passed in chunks of about ``CHUNK_BYTES``.
    """

    def apply(texts: pa.Array) -> pa.Array:
        dict_encoded = texts.fill_null("").dictionary_encode()
        distinct_chunks = iter_chunks(
            [pa.record_batch({"text": dict_encoded.dictionary})]
        )
        results = [func(chunk["text"].to_pylist()) for chunk in distinct_chunks] or [
            func([])
        ]
        return pa.concat_arrays(results).take(dict_encoded.indices)

    prepare_session(spark)
    # Mark as nondeterministic so the optimizer does not run it for both a filter and a projection.
    return F.arrow_udf(apply, return_type).asNondeterministic()(text_col)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Batches:
    """Rebatch rows, ending each chunk once it reaches ``chunk_bytes`` bytes of ``text``.

    Chunks have at most ``CHUNK_ROWS`` rows. Boundaries depend only on the rows and their order.
    """
    pending, remaining = [], chunk_bytes
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        ends = np.cumsum(
            np.maximum(lengths, -(-chunk_bytes // CHUNK_ROWS)), dtype=np.int64
        )
        first, consumed = 0, 0
        while (last := np.searchsorted(ends, consumed + remaining)) < len(ends):
            yield pa.concat_batches([*pending, batch[first : last + 1]])
            pending = []
            remaining = chunk_bytes
            first = last + 1
            consumed = ends[last]
        if first < len(ends):
            pending.append(batch[first:])
            remaining -= ends[-1] - consumed
    if pending:
        yield pa.concat_batches(pending)
