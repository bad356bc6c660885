"""Pipeline that transforms raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the
corpus tables. Its output is checkpointed as Parquet under ``spark.checkpoint.dir`` and read back as
the next stage's ``docs``, so losing an executor recomputes at most part of one stage. All stages
except the last preserve their input columns, and every stage returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.llm.decontamination import drop_contaminated
from varve.llm.jaccard.join import drop_near_duplicates
from varve.llm.language import filter_identified, train_language_model
from varve.llm.packing import tokenize_and_split, pack
from varve.llm.reports import read_table, load_vocabulary
from varve.llm.secret_scan import redact_secrets
from varve.sources.scratch import store


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train on the labelled documents and drop texts whose language is not confidently identified.

    Texts that are null or contain no letters are dropped. Unlabelled documents can be kept, but if
    no document is labelled, the model has no languages and every document is dropped.
    """
    return filter_identified(docs, train_language_model(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder, keeping every document."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ids, their checksum and sequence position.

    ``varve.llm.packing.assemble_sequences`` combines these into one row per sequence.
    """
    return pack(tokenize_and_split(docs, load_vocabulary(spark))).select(
        "doc_id",
        "piece",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "sequence_id",
        "offset",
        "token_ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_per_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scan", hide_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    previous_checkpoint = None
    for _, stage in STAGES:
        checkpoint = store(stage(spark, docs, sf_dir))
        if previous_checkpoint:
            previous_checkpoint.discard()
        docs = checkpoint.rows
        previous_checkpoint = checkpoint
    return docs
