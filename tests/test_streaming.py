"""Streams give the same tables in any order of arrival, and after being stopped anywhere."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_tables, write_tables
from tests.comparing import assert_same_rows, database, to_row_multiset
from varve import LoadContext, TableSpec
from varve.plans import streams, streams_sql
from varve.plans.inputs import SCHEMAS, Inputs
from varve.sources.folders import Folder
from varve.sources.table import QUARANTINE, Table
from varve.streaming.deliveries import read_file_stream, replayed, start_streaming_load
from varve.streaming.sinks import AppendLoader

MICRO_BATCH_COUNT = 3
REFERENCE_SQL = {
    streams.posting_stage: streams_sql.STREAM_STAGE,
    streams.asset_history: streams_sql.STREAM_SCD2_LOAD,
    streams.posting_fact: streams_sql.STREAM_FACT_UPSERT,
    streams.asset_registry: streams_sql.STREAM_MASTER_KEYS,
    streams.regional_costs: streams_sql.STREAM_COST_BY_REGION,
    streams.load_attempts: streams_sql.STREAM_LOAD_ATTEMPTS,
}


@pytest.mark.parametrize("build", REFERENCE_SQL, ids=lambda build: build.__name__)
def test_a_shuffled_stream_survives_two_stops(
    spark, warehouse, tmp_path, monkeypatch, build
):
    inputs = Inputs(spark, write_tables(tmp_path, generate_edge_case_tables(seed=1)))
    source = build(warehouse, inputs).source
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    table = pq.read_table(tmp_path / f"{source}.parquet")
    order = random.Random(2).sample(range(len(table)), len(table))
    for number in range(MICRO_BATCH_COUNT):
        pq.write_table(
            table.take(order[number::MICRO_BATCH_COUNT]), inbox / f"{number}.parquet"
        )
        os.utime(inbox / f"{number}.parquet", (number + 1, number + 1))

    def run(after_delivery=lambda session: None):
        job = build(warehouse, inputs)

        def load(rows, context):
            job.load(rows, context)
            after_delivery(context.session_no)

        stream = read_file_stream(
            spark, str(inbox), SCHEMAS[source], files_per_delivery=1
        )
        start_streaming_load(stream, warehouse, "test", load).awaitTermination()
        return job.result()

    def stop(*_):
        raise RuntimeError("stopped by the test")

    # First the second delivery is stopped before it publishes, then after it has.
    with pytest.raises(StreamingQueryException), monkeypatch.context() as patches:
        run(lambda session: patches.setattr(Table, "publish", stop))
    with pytest.raises(StreamingQueryException):
        run(stop)
    published = to_row_multiset(build(warehouse, inputs).result())
    result = run()

    assert_same_rows(result.toArrow(), database(tmp_path).sql(REFERENCE_SQL[build]))
    if build in (streams.posting_stage, streams.asset_registry):
        assert published <= to_row_multiset(result)


@pytest.mark.parametrize("files", [1, 6])
def test_a_table_is_replayed_whole_and_left_in_place(spark, warehouse, tmp_path, files):
    table = Folder(spark, tmp_path / "numbers")
    spark.range(0, 60, numPartitions=files).write.parquet(table.path)
    sizes = []
    with replayed(table, "id bigint", MICRO_BATCH_COUNT) as stream:
        query = start_streaming_load(
            stream, warehouse, "test", lambda rows, _: sizes.append(rows.count())
        )
        query.awaitTermination()
    assert sizes == [20, 20, 20] and len(table.names()) == files


def test_different_rows_without_a_key_are_all_quarantined(warehouse, frame):
    columns = "id bigint, val string"
    stage = AppendLoader(warehouse, TableSpec("stage", columns, ["id"]))
    stage.run(
        frame(columns, (None, "a"), (None, "a"), (None, "b")), LoadContext("S1", "test")
    )
    assert to_row_multiset(stage.table.read(QUARANTINE), "val") == {
        ("a",): 1,
        ("b",): 1,
    }
