"""Reports that run each corpus operator over a full table and summarise its output per row.

``data_dir`` contains the Parquet tables: documents, pages, embeddings and benchmark.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.llm import packing, sharding, token_files, warc
from varve.llm.decontamination import find_contaminated_passages
from varve.llm.jaccard.join import find_similar_groups
from varve.llm.language import identify_languages, train_language_model
from varve.llm.neighbours import find_nearest_neighbours
from varve.llm.secret_scan import find_secrets
from varve.llm.tokens import TOKEN_ID_DTYPE, Vocabulary
from varve.llm.url_rules import ALLOW, BLOCK, apply_url_rules
from varve.session import create_control_table
from varve.sources.folders import create_work_folder

TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SHARDS = 16
NEIGHBOURS = 5
QUERY_STRIDE = 50
COUNTED_SECRETS = ("assign", "access", "hex")
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_vocabulary(spark: SparkSession) -> Vocabulary:
    """Load the tokenizer used to encode the corpus."""
    return Vocabulary.load(spark, TOKENIZER, END_ID)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by at least 75% Jaccard similarity on five-word shingles."""
    return find_similar_groups(read_table(spark, data_dir, "documents"))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives, make them seekable, and read each record back via the index."""
    folder = create_work_folder(spark, "archives")
    streams = (folder / "streams").path
    seekable = (folder / "seekable").path
    warc.write_archives(read_table(spark, data_dir, "pages"), streams)
    if (
        corrupt := warc.normalise(spark, streams, seekable)
        .filter("error IS NOT NULL")
        .first()
    ):
        raise OSError(f"{corrupt.archive} is damaged: {corrupt.error}")
    (folder / "streams").remove()
    return warc.read_records(spark, seekable).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes, words and rows across 16 shards.

    The assignment is specific to the shard count, so ``grown_shard`` (the assignment after adding
    one shard) is always null.
    """
    metrics_df = sharding.add_shard_metrics(read_table(spark, data_dir, "documents"))
    checksum = F.crc32(F.coalesce(F.col("text").cast("binary"), F.lit(b""))).alias(
        "text_crc32"
    )
    projected_df = metrics_df.select("doc_id", "size", "tokens", "group_key", checksum)
    return sharding.assign_shards(projected_df, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
        "tokens",
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write documents to token files and read back each one's offset, length and checksum."""
    path = create_work_folder(spark, "tokens").path
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), path, load_vocabulary(spark)
    )
    return token_files.read_token_files(spark, path).selectExpr(
        "doc_id",
        "start",
        f"octet_length(token_ids) DIV {TOKEN_ID_DTYPE.itemsize} AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    return find_nearest_neighbours(queries, embeddings, NEIGHBOURS)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the ``held_out`` third."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(1)
    )
    model = train_language_model(documents.filter(~F.col("held_out")))
    predictions = identify_languages(
        documents.select("doc_id", "held_out", "text"), model
    )
    return predictions.drop("text")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 4,096 tokens and return each piece's placement."""
    pieces = packing.tokenize_and_split(
        read_table(spark, data_dir, "documents"), load_vocabulary(spark)
    )
    return packing.pack(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end`` spans covering the full match.

    The counts and the digest include only the kinds in ``COUNTED_SECRETS``.
    """

    def filter_kinds(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(spans, ",")

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_kinds(kind)).cast("long").alias(f"n_{kind}")
            for kind in COUNTED_SECRETS
        ],
        F.sha2(format_spans(filter_kinds(*COUNTED_SECRETS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per benchmark passage found in a document. Clean documents are omitted."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    passages_df = find_contaminated_passages(
        documents, read_table(spark, data_dir, "benchmark")
    )
    return passages_df.select("doc_id", F.inline("passages"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path and verdict from the longest matching rule (default: allow)."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rules = create_control_table(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    return apply_url_rules(pages, rules).drop("url")
