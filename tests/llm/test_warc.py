"""Test that WARC archives round-trip losslessly."""

import gzip
import hashlib
import random
from collections import Counter

import pytest

from tests.comparing import to_row_multiset
from varve.llm import groups, warc, warc_format

PAGE_SCHEMA = "page_id long, url string, html string"
HTML = "<p>é</p>" * 20


def round_trip(pages, base_dir):
    warc.write_archives(pages, f"{base_dir}/streams")
    summary = warc.normalise(
        pages.sparkSession, f"{base_dir}/streams", f"{base_dir}/seekable"
    )
    assert summary.filter("error IS NOT NULL").isEmpty()
    return warc.read_records(pages.sparkSession, f"{base_dir}/seekable")


def make_record(record_id: int, block: bytes) -> bytes:
    return warc_format.serialise_record(
        {"WARC-Type": "resource", "WARC-Record-ID": record_id}, block
    )


@pytest.mark.parametrize("broadcast_rows", [0, 1_000])
def test_round_trip_stores_duplicates_as_revisits(
    frame, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(groups, "MAX_BROADCAST_ROWS", broadcast_rows)
    fake_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    responses = [
        *[
            (-3, "http://a/", HTML),
            (-3, "http://a/", HTML),
            (1, None, None),
            (2, "", ""),
        ],
        *[(4, "u", "x" * 99), (5, "u", "x" * 99), (6, "u", "é" * 50)],
        *[(8, "a b\r\nWARC-Type: forged", fake_header), (9, "u", "😀" * 2_000_000)],
    ]
    revisits = {(7, "u", "é" * 50): 6, (None, "u", HTML): -3}
    revisits |= {(page_id, "u", HTML): -3 for page_id in range(10, 300)}
    pages = frame(PAGE_SCHEMA, *responses, *revisits).selectExpr(
        "*", "1 AS digest", "2 AS first"
    )
    records_df = round_trip(pages.repartition(3), tmp_path / "with space")

    expected = Counter()
    for page in (*responses, *revisits):
        payload = (page[2] or "").encode()
        refers_to = revisits.get(page)
        record_type, stored_payload = (
            ("response", payload) if refers_to is None else ("revisit", None)
        )
        expected[
            page[0],
            record_type,
            refers_to,
            stored_payload,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
        ] += 1
    columns = (
        "page_id",
        "record_type",
        "refers_to",
        "payload",
        "payload_bytes",
        "payload_digest",
    )
    assert to_row_multiset(records_df, *columns) == expected
    targets = to_row_multiset(
        records_df.filter("refers_to IS NOT NULL"), "refers_to", "refers_to_record"
    )
    assert set(targets) <= set(to_row_multiset(records_df, "page_id", "record_id"))


def test_normalise_writes_each_record_as_gzip_member_at_indexed_offset(spark, tmp_path):
    rng = random.Random(1)
    records = [
        make_record(n, rng.randbytes(size))
        for n, size in enumerate([0, 9, 3_000_000, 70])
    ]
    warc_bytes = b"".join(records)
    (tmp_path / "one.warc.gz").write_bytes(gzip.compress(warc_bytes))
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(warc_bytes[:99]) + gzip.compress(warc_bytes[99:])
    )
    output_dir = str(tmp_path / "out")
    assert to_row_multiset(
        warc.normalise(spark, str(tmp_path), output_dir), "records"
    ) == {(4,): 2}

    index = warc.read_index(spark, output_dir)
    for entry in index.collect():
        content = (tmp_path / "out" / entry.archive).read_bytes()
        member = content[entry.offset : entry.offset + entry.length]
        assert gzip.decompress(member) == records[int(entry.record_id)]
        assert gzip.decompress(content) == warc_bytes
    selected_df = warc.read_records(spark, output_dir, index.filter("record_id = '3'"))
    assert to_row_multiset(selected_df, "payload_bytes") == {(70,): 2}
    with pytest.raises(FileExistsError):
        warc.normalise(spark, str(tmp_path), output_dir)


def test_recovers_complete_records_from_corrupt_archives(spark, tmp_path):
    valid_record = make_record(1, b"kept")
    large_record = make_record(2, random.Random(2).randbytes(500_000))
    archives = {
        "short_record": gzip.compress(valid_record + large_record[:-900]),
        "short_stream": gzip.compress(valid_record + large_record)[:-900],
        "junk": gzip.compress(valid_record + b"junk\r\n"),
    }
    for name, content in archives.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(content)
    summary = warc.normalise(spark, str(tmp_path), str(tmp_path / "out"))
    assert to_row_multiset(summary.filter("error IS NOT NULL"), "records") == {(1,): 3}
    assert to_row_multiset(
        warc.read_records(spark, str(tmp_path / "out")), "payload"
    ) == {(b"kept",): 3}


def test_empty_input_produces_no_records(frame, tmp_path):
    assert round_trip(frame(PAGE_SCHEMA), tmp_path).isEmpty()
