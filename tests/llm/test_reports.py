"""Tests for the reports and the corpus pipeline on sample tables."""

import hashlib
import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.comparing import assert_same_rows, database, to_row_multiset
from tests.llm.texts import generate_text
from varve.llm import reports, reports_sql
from varve.llm.tasks import iter_chunks


@pytest.fixture
def sample(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def ask(spark, sample):
    """Return a function that runs SQL over the sample tables and a report's output, ``result``."""

    def run_query(report, query: str) -> list[tuple]:
        connection = database(sample)
        connection.register("result", report(spark, sample).toArrow())
        return connection.sql(query).fetchall()

    return run_query


@pytest.mark.parametrize(
    "name", ["near_duplicate_groups", "archive_round_trip", "url_verdicts"]
)
def test_report_matches_reference_sql(spark, sample, name):
    actual = getattr(reports, name)(spark, sample).toArrow()
    assert_same_rows(actual, database(sample).sql(getattr(reports_sql, name.upper())))


def test_language_predictions_are_accurate_on_held_out_documents(ask):
    query = """
        SELECT avg((lang = lang_pred)::int), avg(rejected::int)
        FROM result JOIN documents USING (doc_id) WHERE held_out"""
    [(accuracy, rejection_rate)] = ask(reports.predicted_languages, query)
    assert accuracy > 0.99 and rejection_rate < 0.01


def test_shard_sizes_differ_by_under_two_percent(ask):
    query = """
        SELECT sum(strlen(text) + 1) FROM result JOIN documents USING (doc_id) GROUP BY shard"""
    sizes = [size for (size,) in ask(reports.balanced_shards, query)]
    assert len(sizes) == 16 and max(sizes) < 1.02 * min(sizes)


def test_neighbours_match_brute_force(ask):
    query = """
        SELECT q.vec_id, row_number() OVER (PARTITION BY q.vec_id ORDER BY
            list_cosine_similarity(q.embedding::double[], c.embedding::double[]) DESC, c.vec_id
        ) AS rank, c.vec_id
        FROM embeddings q JOIN embeddings c ON q.vec_id % 50 = 0 AND q.vec_id != c.vec_id
        QUALIFY rank <= 5 EXCEPT SELECT query_id, rank, vec_id FROM result"""
    assert not ask(reports.nearest_embeddings, query)


def test_detects_all_verbatim_benchmark_items(ask):
    query = """
        SELECT doc_id, item_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)
        EXCEPT SELECT doc_id, item_id FROM result"""
    assert not ask(reports.benchmark_leaks, query)


def test_secret_counts_and_digests_match_recomputed_values(ask):
    query = """
        SELECT n_hex = len(regexp_extract_all(text, '[0-9a-f]{24,}')), spans, base_sha256
        FROM result JOIN documents USING (doc_id)"""
    for count_matches, spans, digest in ask(reports.secret_spans, query):
        assert count_matches and hashlib.sha256(spans.encode()).hexdigest() == digest


def test_token_files_and_packed_pieces_have_same_token_ids(spark, sample):
    round_trip_docs = reports.token_file_round_trip(spark, sample).filter(
        "n_tokens < 4096"
    )
    unsplit_pieces = reports.packed_pieces(spark, sample).filter(
        "piece = 0 AND length < 4096"
    )
    expected = to_row_multiset(round_trip_docs, "doc_id", "n_tokens", "ids_crc32")
    assert (
        expected
        and to_row_multiset(unsplit_pieces, "doc_id", "length", "ids_crc32") == expected
    )


def write_corpus(data_dir, rows: list[tuple], benchmark_items: list[str]) -> str:
    columns = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "score": pa.string(),
    }
    documents = [dict(zip(columns, (*row, "mine"))) for row in rows]
    table = pa.Table.from_pylist(documents, pa.schema(columns))
    pq.write_table(table, data_dir / "documents.parquet")
    benchmark = {"item_id": range(len(benchmark_items)), "text": benchmark_items}
    pq.write_table(pa.table(benchmark), data_dir / "benchmark.parquet")
    return str(data_dir)


def test_each_pipeline_stage_transforms_expected_rows(spark, tmp_path):
    rng = random.Random(1)
    clean_rows = [
        (n, generate_text(rng, 100, lang), lang)
        for n, lang in enumerate(["north", "south"] * 5)
    ]
    item = generate_text(rng, 30, "south")
    unlabelled = generate_text(rng, 20_000)
    rows = [
        *[
            *clean_rows,
            clean_rows[0],
            (20, None, None),
            (21, "", "north"),
            (22, "12 34", "north"),
        ],
        *[
            (23, f"{clean_rows[1][1]} more", "south"),
            (24, f"{generate_text(rng, 200)} {item}", "north"),
        ],
        # The password is fake.
        *[
            (25, f"{generate_text(rng, 50)} password=made-up", "north"),
            (None, unlabelled, None),
        ],
    ]
    data_dir = write_corpus(tmp_path, rows, [item])
    docs = reports.read_table(spark, data_dir, "documents")
    affected_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(str(tmp_path / name))
        previous_docs, docs = docs, spark.read.parquet(str(tmp_path / name))
        assert docs.schema == previous_docs.schema
        affected_ids.append(
            sorted(
                row[0]
                for row in (
                    to_row_multiset(previous_docs) - to_row_multiset(docs)
                ).elements()
            )
        )
    assert affected_ids == [[20, 21, 22], [0, 23], [24], [25]]
    assert docs.filter("endswith(text, 'password=[REDACTED]')").count() == 1

    pieces = corpus_pipeline.run(spark, data_dir).collect()
    assert {piece.doc_id for piece in pieces} == {*range(10), 25, None}
    assert all(zlib.crc32(piece.token_ids) == piece.ids_crc32 for piece in pieces)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], ["an item"])).isEmpty()


def test_chunking_is_independent_of_input_batch_size():
    rng = random.Random(2)
    batch = pa.record_batch(
        {"text": [None, *("x" * rng.randint(0, 150) for _ in range(200))]}
    )
    chunk_sizes = [
        [
            len(chunk)
            for chunk in iter_chunks(
                (batch[start : start + size] for start in range(0, 201, size)), 100
            )
        ]
        for size in (1, 7, 500)
    ]
    assert (
        chunk_sizes[0] == chunk_sizes[1] == chunk_sizes[2]
        and sum(chunk_sizes[0]) == 201
    )
