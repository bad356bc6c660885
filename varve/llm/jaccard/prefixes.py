"""Count shingle frequencies across the corpus and use them to select each document's prefix.

Sort every set by ascending shingle frequency. If two sets share ``a`` shingles, at least ``m`` of
them are among the first ``size - a + m`` of both. The classic prefix filter uses ``m = 1``. As in
Wang, Li and Feng, "Can We Beat the Prefix Filtering?" (2012), each document uses the ``m`` with the
lowest estimated cost, and a pair needs at least as many prefix matches as the lower of its two.

Emitting one row per shingle would shuffle many times the corpus size. Instead, each chunk of
documents sends one packed request per hash bucket, at six bytes per shingle, and the response has
counts only for repeated shingles. Shingles are identified by a *token*: their bucket plus 32 more
hash bits. Token collisions can only add false positives, which verification removes.
"""

from functools import partial
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from varve.llm.arrays import to_binary_array, is_first, lengths_to_offsets, ranges
from varve.llm.jaccard.shingles import (
    SimilarityThreshold,
    fingerprint,
    compute_shingle_sets,
)
from varve.llm.tasks import Batches, iter_chunks, map_batches, get_shuffle_partitions

MAX_MATCHES = 8
# Cost of verifying one candidate shingle, relative to scanning one posting.
VERIFY_COST = 1 / 16

_MIN_CHUNK_BYTES = 4 << 20
_CHUNKS_PER_BUCKET = 3

# Null ``tokens`` marks a metadata message: ``documents`` holds ``_DOC_METADATA_DTYPE`` records.
_MESSAGE_SCHEMA = pa.schema(
    {
        "chunk": pa.int64(),
        "bucket": pa.int32(),
        "documents": pa.binary(),
        "tokens": pa.binary(),
        "counts": pa.binary(),
    }
)
_DOC_METADATA_DTYPE = np.dtype(
    [("doc_id", "i8"), ("has_id", "?"), ("fingerprint", "V16"), ("size", "i8")]
)
_PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "fingerprint": pa.binary(),
        "size": pa.int64(),
        "shared": pa.int64(),
        "matches": pa.int32(),
        "commonness": pa.float64(),
        "prefix": pa.list_(pa.int64()),
    }
)


def compute_prefix_profiles(
    documents: DataFrame, similarity: SimilarityThreshold
) -> DataFrame:
    """Compute a prefix profile for each input row of ``doc_id`` and ``text``.

    Returns:
        ``doc_id``, the ``fingerprint`` and ``size`` of its shingle set, the number of shingles
        ``shared`` with other documents, the ordered tokens of the shared shingles in its
        ``prefix``, the required number of prefix ``matches``, and the ``commonness`` of its rarest
        shingles. The prefix is empty if the document can only match exact duplicates, and may be
        empty for an exact duplicate of a document with a lower id.
    """
    total_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Scale chunks and buckets with the square root of the corpus size to avoid tiny messages.
    chunk_bytes = max(_MIN_CHUNK_BYTES, 10 * isqrt(total_bytes))
    min_buckets = ceil(total_bytes / chunk_bytes / _CHUNKS_PER_BUCKET)
    buckets = max(min_buckets, get_shuffle_partitions(documents.sparkSession))
    emit_requests = partial(
        _emit_count_requests,
        width=similarity.width,
        chunk_bytes=chunk_bytes,
        buckets=buckets,
    )
    # Sort so that chunk boundaries are deterministic across task retries.
    requests = map_batches(
        documents.sortWithinPartitions("doc_id", "text"),
        emit_requests,
        from_arrow_schema(_MESSAGE_SCHEMA),
    )
    by_bucket = requests.repartitionById(buckets, "bucket").groupBy("bucket")
    responses = by_bucket.applyInArrow(_count_shared_tokens, requests.schema)
    return responses.groupBy("chunk").applyInArrow(
        lambda messages: _build_chunk_profiles(messages, similarity),
        from_arrow_schema(_PROFILE_SCHEMA),
    )


def choose_match_counts(
    posting_counts: np.ndarray, sizes: np.ndarray, most: np.ndarray
) -> np.ndarray:
    """Choose the match count that minimises each document's filtering and verification cost.

    ``posting_counts[d, m - 1]`` counts occurrences in other documents of the tokens in document
    ``d``'s prefix for ``m`` matches. Each candidate accounts for at least ``m`` of these postings,
    including one from the shortest prefix.
    """
    match_counts = np.arange(1, posting_counts.shape[1] + 1)
    max_candidates = np.minimum(posting_counts / match_counts, posting_counts[:, :1])
    cost = posting_counts + max_candidates * sizes[:, None] * VERIFY_COST
    return np.where(match_counts <= most[:, None], cost, np.inf).argmin(axis=1) + 1


def _emit_count_requests(
    batches: Batches, width: int, chunk_bytes: int, buckets: int
) -> Batches:
    first_chunk_id = TaskContext.get().partitionId() << 32
    for chunk_id, chunk in enumerate(iter_chunks(batches, chunk_bytes), first_chunk_id):
        shingle_sets = compute_shingle_sets(chunk["text"], width)
        metadata = np.zeros(len(shingle_sets), _DOC_METADATA_DTYPE)
        seen = set()
        for i, doc_id in enumerate(chunk["doc_id"].to_pylist()):
            digest = fingerprint(shingle_sets[i])
            metadata[i] = (
                doc_id or 0,
                doc_id is not None,
                digest,
                len(shingle_sets[i]),
            )
            if doc_id is None or digest in seen:
                shingle_sets[i] = shingle_sets[i][:0]
            else:
                seen.add(digest)
        # Metadata can pass through any bucket, since responses are regrouped by chunk.
        message = {"chunk": chunk_id, "bucket": hash((chunk_id,)) % buckets}
        yield pa.RecordBatch.from_pylist(
            [message | {"documents": metadata.tobytes()}], _MESSAGE_SCHEMA
        )
        yield _split_by_bucket(chunk_id, shingle_sets, buckets)


def _split_by_bucket(
    chunk_id: int, shingle_sets: list[np.ndarray], buckets: int
) -> pa.RecordBatch:
    hashes = np.concatenate(shingle_sets)
    doc_indices = np.repeat(
        np.arange(len(shingle_sets), dtype=np.uint16),
        [len(shingles) for shingles in shingle_sets],
    )
    bucket_ids = ((hashes >> 32) * buckets >> 32).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    bucket_starts = np.flatnonzero(is_first(bucket_ids[order]))
    offsets = np.append(bucket_starts, len(order))
    columns = [
        np.full(len(bucket_starts), chunk_id),
        bucket_ids[order[bucket_starts]].astype(np.int32),
        to_binary_array(doc_indices[order], offsets),
        to_binary_array(hashes.astype(np.uint32)[order], offsets),
        pa.nulls(len(bucket_starts), pa.binary()),
    ]
    return pa.record_batch(columns, schema=_MESSAGE_SCHEMA)


def _count_shared_tokens(messages: pa.Table) -> pa.Table:
    """Count the tokens in one bucket and return those that occur more than once, with counts."""
    metadata_messages, requests = _split_metadata_messages(messages)
    tokens, lengths = _unpack_column(requests["tokens"], np.uint32)
    # Sorting tokens with their index packed in the low bits is several times faster than argsort.
    sorted_keys = np.sort(
        tokens.astype(np.uint64) << 32 | np.arange(len(tokens), dtype=np.uint64)
    )
    run_lengths = np.diff(
        np.flatnonzero(is_first(sorted_keys >> 32)), append=len(sorted_keys)
    )
    counts = np.empty(len(tokens), np.uint32)
    counts[sorted_keys.astype(np.uint32)] = np.repeat(
        run_lengths.astype(np.uint32), run_lengths
    )
    shared_indices = np.flatnonzero(counts > 1)
    offsets = np.searchsorted(shared_indices, lengths_to_offsets(lengths))
    doc_indices, _ = _unpack_column(requests["documents"], np.uint16)
    packed = [
        to_binary_array(values[shared_indices], offsets)
        for values in (doc_indices, tokens, counts)
    ]
    responses = pa.table(
        [requests["chunk"], requests["bucket"], *packed], schema=_MESSAGE_SCHEMA
    )
    return pa.concat_tables(
        [
            metadata_messages.cast(_MESSAGE_SCHEMA),
            responses.filter(np.diff(offsets) > 0),
        ]
    )


def _build_chunk_profiles(
    messages: pa.Table, similarity: SimilarityThreshold
) -> pa.Table:
    """Build prefix profiles for one chunk's documents from its token count responses."""
    metadata_messages, responses = _split_metadata_messages(messages)
    metadata, _ = _unpack_column(metadata_messages["documents"], _DOC_METADATA_DTYPE)
    doc_indices, lengths = _unpack_column(responses["documents"], np.uint16)
    counts, _ = _unpack_column(responses["counts"], np.uint32)
    tokens, _ = _unpack_column(responses["tokens"], np.uint32)
    tokens = (
        np.repeat(responses["bucket"].to_numpy().astype(np.int64), lengths) << 32
        | tokens
    )

    sizes = metadata["size"].copy()
    shared_counts = np.bincount(doc_indices, minlength=len(metadata))
    min_overlap = similarity.least_overlap(sizes)
    # Shingles that occur once sort first and cannot match, so omit them from the prefix.
    min_prefix_lengths = np.where(
        sizes > 0, np.maximum(shared_counts - min_overlap + 1, 0), 0
    )
    is_candidate = min_prefix_lengths > 0
    token_indices = np.flatnonzero(is_candidate[doc_indices])
    order = token_indices[
        np.lexsort(
            (tokens[token_indices], counts[token_indices], doc_indices[token_indices])
        )
    ]
    starts = lengths_to_offsets(shared_counts * is_candidate)[:-1]

    cumulative_postings = lengths_to_offsets(counts[order] - 1)
    ends = (starts + min_prefix_lengths)[:, None] + np.arange(MAX_MATCHES)
    posting_counts = (
        cumulative_postings.take(ends, mode="clip") - cumulative_postings[starts, None]
    )
    match_counts = choose_match_counts(posting_counts, sizes, min_overlap)
    prefix_lengths = (min_prefix_lengths + match_counts - 1) * is_candidate
    columns = [
        pa.array(metadata["doc_id"].copy(), mask=~metadata["has_id"]),
        metadata["fingerprint"].tolist(),
        sizes,
        shared_counts,
        match_counts.astype(np.int32),
        posting_counts[:, 0] / (sizes - min_overlap + 1),
        pa.ListArray.from_arrays(
            lengths_to_offsets(prefix_lengths),
            tokens[order[ranges(starts, prefix_lengths)]],
        ),
    ]
    return pa.table(columns, schema=_PROFILE_SCHEMA)


def _split_metadata_messages(messages: pa.Table) -> tuple[pa.Table, pa.Table]:
    is_metadata = messages["tokens"].is_null()
    return messages.filter(is_metadata), messages.filter(pc.invert(is_metadata))


def _unpack_column(column: pa.ChunkedArray, dtype) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into a flat array and the number of values in each message."""
    lengths = pc.binary_length(column).to_numpy() // np.dtype(dtype).itemsize
    return np.frombuffer(b"".join(column.to_pylist()), dtype), lengths
