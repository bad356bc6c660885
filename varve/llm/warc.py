"""Write pages to WARC archives, make archives seekable, and read them in parallel.

An archive stored as a single gzip stream can only be read sequentially by one task. ``normalise``
decompresses it once and rewrites it with one gzip member per record, plus a sidecar offset index.
This gives every task random access to any record.

Each file gets a deterministic name once fully written, so a retried task overwrites its own output.
"""

import gzip
import hashlib
import json
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import lru_cache, partial
from itertools import chain
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from varve.llm import warc_format
from varve.llm.files import SharedFolder, create_output_folder
from varve.llm.groups import broadcast_if_small, explode_salts, salt, collect_salts
from varve.llm.tasks import (
    Batches,
    map_batches,
    short_lived_shuffles,
    get_shuffle_partitions,
    to_valid_utf8,
)
from varve.session import create_control_table
from varve.sources.folders import Folder
from varve.sources.scratch import store

MIN_REVISIT_BYTES = 100

_ARCHIVE_SUFFIX = ".warc.gz"
_INDEX_SUFFIX = ".index.jsonl"
_SPLIT_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_ROWS_PER_SLICE = 256
_INDEX_SCHEMA = "archive string, offset long, length long, record_id string, type string, url string"
_SUMMARY_SCHEMA = pa.schema(
    {"archive": pa.string(), "records": pa.int64(), "error": pa.string()}
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    level: int = 1,
) -> DataFrame:
    """Write a record per row of ``page_id``, ``url`` and ``html``, as one gzip stream per task.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    non-null id becomes a response record and the others become revisit records. Null HTML is
    written as an empty payload, and a null URL or id is omitted from the header. Duplicate rows
    produce duplicate records. Other columns are ignored. Empty input writes no files.

    Returns:
        One row per ``archive`` with its number of ``records``.
    """
    spark = pages.sparkSession
    folder = create_output_folder(spark, path)
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        to_valid_utf8("url").alias("url"),
        payload.alias("payload"),
        F.octet_length(payload).alias("size"),
        F.unhex(F.sha2(payload, 256)).alias("digest"),
        salt("page_id", "url"),
    )
    groups = hashed_pages.where(F.col("size") >= min_revisit_bytes).groupBy("digest")
    digest_counts = groups.agg(
        F.min("page_id").alias("first"), F.count("*").alias("n"), collect_salts()
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    with short_lived_shuffles(spark):
        duplicates = store(explode_salts(digest_counts.where("n > 1").drop("n")))
        records = hashed_pages.join(
            broadcast_if_small(duplicates), ["digest", "salt"], "left"
        )
        write_partition = partial(
            _write_archive, uri=folder.uri, date=date, level=level
        )
        with duplicates:
            return store(
                map_batches(records, write_partition, "archive string, records long")
            ).rows


def normalise(
    spark: SparkSession, source: str, target: str, level: int = 6
) -> DataFrame:
    """Rewrite each ``*.warc.gz`` in ``source`` to a new folder, with one gzip member per record.

    Headers and blocks are preserved byte for byte, regardless of the source's member boundaries.
    For a corrupt archive, records before the corruption are kept. See ``read_index`` for the
    sidecar index schema.

    Returns:
        One row per ``archive`` with its number of ``records`` and any ``error`` that stopped
        processing.
    """
    source_folder = Folder(spark, source)
    target_folder = create_output_folder(spark, target)
    names = [name for name in source_folder.names() if name.endswith(_ARCHIVE_SUFFIX)]
    archives = create_control_table(
        spark, enumerate(names), "number int, archive string"
    )
    summaries = map_batches(
        archives.repartitionById(max(1, len(names)), "number"),
        partial(
            _normalise_archives,
            source=source_folder.uri,
            target=target_folder.uri,
            level=level,
        ),
        from_arrow_schema(_SUMMARY_SCHEMA),
    )
    return store(summaries).rows


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the sidecar indexes of normalised archives.

    Returns:
        Each record's ``archive``, ``offset``, ``length``, ``record_id``, ``type`` and ``url``.
    """
    return spark.read.schema(_INDEX_SCHEMA).json(
        path, pathGlobFilter=f"*{_INDEX_SUFFIX}", mode="FAILFAST"
    )


def read_records(
    spark: SparkSession, path: str, index: DataFrame | None = None
) -> DataFrame:
    """Read records from normalised archives, optionally limited to a filtered ``read_index``.

    Returns:
        ``record_id``, ``record_type``, ``url``, ``page_id``, the raw ``payload`` without HTTP
        headers, ``payload_bytes`` and the hex SHA-256 ``payload_digest``. Revisit records have a
        null payload, take the size and digest from their headers, and identify the original page
        and record in ``refers_to`` and ``refers_to_record``.
    """
    index = read_index(spark, path) if index is None else index
    members = index.select("archive", "offset", "length")
    # Set the partition count explicitly so Spark does not derive it from the much smaller index.
    splits = members.repartition(
        get_shuffle_partitions(spark), "archive", F.expr(f"offset DIV {_SPLIT_BYTES}")
    )
    return map_batches(
        splits.sortWithinPartitions("archive", "offset"),
        partial(_read_members, uri=Folder(spark, path).uri),
        from_arrow_schema(_RECORD_SCHEMA),
    )


def _write_archive(batches: Batches, uri: str, date: str, level: int) -> Batches:
    pages = _iter_row_dicts(batches)
    if (first_page := next(pages, None)) is None:
        return
    name = f"pages-{TaskContext.get().partitionId():06d}{_ARCHIVE_SUFFIX}"
    count = 0
    with (
        SharedFolder(uri).create(name) as file,
        gzip.GzipFile("", "wb", level, file, 0) as stream,
    ):
        for page in chain([first_page], pages):
            stream.write(_serialise_page(page, date))
            count += 1
    yield pa.record_batch({"archive": [name], "records": [count]})


def _iter_row_dicts(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_SLICE):
            yield from batch[start : start + _ROWS_PER_SLICE].to_pylist()


def _serialise_page(page: dict, date: str) -> bytes:
    digest = page["digest"].hex()
    is_revisit = page["first"] not in (None, page["page_id"])

    def build_record_id(page_id: int | None) -> str:
        return f"<{uuid5(NAMESPACE_URL, f'page:{page_id}:{digest}:{date}').urn}>"

    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"] and warc_format.escape_uri(page["url"]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields["WARC-Profile"] = warc_format.REVISIT_PROFILE
        fields["WARC-Refers-To"] = build_record_id(page["first"])
        fields["WARC-Refers-To-Page-ID"] = page["first"]
    block = warc_format.build_http_header(page["size"]) + (
        b"" if is_revisit else page["payload"]
    )
    return warc_format.serialise_record(fields, block)


def _normalise_archives(
    batches: Batches, source: str, target: str, level: int
) -> Batches:
    source_folder = SharedFolder(source)
    target_folder = SharedFolder(target)
    for name in (name for batch in batches for name in batch["archive"].to_pylist()):
        summary = {"archive": name, "records": 0}
        # The index is committed last, so it never references a missing archive.
        with (
            source_folder.open(name) as source_file,
            target_folder.create(name + _INDEX_SUFFIX) as index,
            target_folder.create(name) as archive,
        ):
            decompressed = gzip.GzipFile(fileobj=source_file, mode="rb")
            try:
                for fields, member in warc_format.iter_compressed_records(
                    decompressed, level
                ):
                    index.write(
                        _format_index_line(name, archive.tell(), len(member), fields)
                    )
                    archive.write(member)
                    summary["records"] += 1
            except (
                warc_format.CorruptArchiveError,
                gzip.BadGzipFile,
                EOFError,
                zlib.error,
            ) as error:
                summary["error"] = str(error)
        yield pa.RecordBatch.from_pylist([summary], _SUMMARY_SCHEMA)


def _format_index_line(
    archive: str, offset: int, length: int, fields: dict[str, str]
) -> bytes:
    entry = {
        "archive": archive,
        "offset": offset,
        "length": length,
        "record_id": fields.get("warc-record-id"),
        "type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
    }
    return f"{json.dumps(entry)}\n".encode()


def _read_members(batches: Batches, uri: str) -> Batches:
    open_archive = lru_cache(maxsize=1)(SharedFolder(uri).open)
    records, pending_bytes = [], 0
    # Read ahead to fetch adjacent members together and avoid one object store request per record.
    current_archive, start, buffer = None, 0, b""
    for batch in batches:
        for archive, offset, length in zip(*batch.to_pydict().values()):
            if (
                archive != current_archive
                or not start <= offset <= start + len(buffer) - length
            ):
                current_archive, start = archive, offset
                buffer = open_archive(archive).read_at(
                    max(length, _SPLIT_BYTES), offset
                )
            content = gzip.decompress(buffer[offset - start : offset - start + length])
            records.append(_parse_record(content))
            if (pending_bytes := pending_bytes + len(content)) >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                records, pending_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def _parse_record(content: bytes) -> dict:
    fields, body = warc_format.split_header(content)
    http_headers = {}
    payload = body[: int(fields["content-length"])]
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, payload = warc_format.split_header(payload)
    record = {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_int(fields.get("warc-page-id")),
        "refers_to": _parse_int(fields.get("warc-refers-to-page-id")),
        "refers_to_record": fields.get("warc-refers-to"),
    }
    if record["record_type"] != "revisit":
        return record | {
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": hashlib.sha256(payload).hexdigest(),
        }
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    return record | {
        "payload_bytes": _parse_int(http_headers.get("content-length")),
        "payload_digest": digest if algorithm == "sha256" else None,
    }


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
