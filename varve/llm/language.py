"""Identify a text's language by finding the language dictionary that compresses it best.

Each language is modelled as a Zstandard raw-content dictionary of its most frequent words, with the
most frequent last, where back-references are cheapest. Text is normalised to lowercase words and
compressed with every dictionary, in independent chunks to limit back-references to the text itself.
"""

from collections.abc import Mapping, Sequence
from functools import cached_property

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from varve.llm.columns import PassthroughColumns
from varve.llm.folding import NormalisedTexts
from varve.llm.tasks import map_texts, to_valid_utf8
from varve.session import create_control_table

UNDETERMINED = "und"
SAMPLE_DOCUMENTS = 2_000
DICTIONARY_BYTES = 128 << 10
MAX_LANGUAGES = 1_000
MIN_MARGIN = 0.02

_LETTER_CATEGORIES = "LM"
_MAX_WORD_LENGTH = 32
_PIECE_BYTES = 4_096
_COMPRESSION_LEVEL = 5
# Zstandard stores a chunk raw unless it shrinks enough, so unpadded short texts would always tie.
_PADDING = bytes(32)
_PREDICTION_TYPE = pa.struct({"lang": pa.string(), "margin": pa.float64()})


class LanguageModel:
    """Language classifier backed by one raw-content compression dictionary per language."""

    def __init__(self, dictionaries: Mapping[str, bytes]):
        self.dictionaries = dict(sorted(dictionaries.items()))

    def __reduce__(self):
        return type(self), (self.dictionaries,)

    def predict(self, texts: list[str]) -> pa.Array:
        """Return each text's language and margin, the relative size saving over the runner-up."""
        normalised = NormalisedTexts(texts, _LETTER_CATEGORIES).texts()
        return pa.array([self._best(text) for text in normalised], _PREDICTION_TYPE)

    def _best(self, text: str) -> tuple[str, float]:
        if not self.dictionaries or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        chunks = [
            chunk + _PADDING
            for chunk in _split_into_chunks(f" {text} ".encode(), _PIECE_BYTES)
        ]
        sizes = [
            sum(len(compressor.compress(chunk)) - overhead for chunk in chunks)
            for compressor, overhead in self._compressors
        ]
        best_idx = min(range(len(self.dictionaries)), key=sizes.__getitem__)
        best_size = sizes.pop(best_idx)
        margin = (min(sizes) - best_size) / max(min(sizes), 1)
        return list(self.dictionaries)[best_idx], min(max(margin, 0.0), 1.0)

    @cached_property
    def _compressors(self) -> list[tuple[zstandard.ZstdCompressor, int]]:
        """Each language's compressor and its overhead, the compressed size of the padding alone.

        A single-language model is compared against an empty baseline dictionary.
        """
        contents = [*self.dictionaries.values(), b""][: max(2, len(self.dictionaries))]
        max_dict_size = max(map(len, contents))
        params = zstandard.ZstdCompressionParameters.from_level(
            _COMPRESSION_LEVEL,
            source_size=_PIECE_BYTES,
            dict_size=max_dict_size,
            min_match=4,
            write_content_size=0,
        )
        compressors = []
        for content in contents:
            # Spaces delimit the first and last words and pad empty content to the minimum size.
            padded = content.center(len(content) + 16)
            dictionary = zstandard.ZstdCompressionDict(
                padded, zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=params)
            compressor = zstandard.ZstdCompressor(
                dict_data=dictionary, compression_params=params
            )
            compressors.append((compressor, len(compressor.compress(_PADDING))))
        return compressors


def train_language_model(
    labelled: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    dictionary_bytes: int = DICTIONARY_BYTES,
) -> LanguageModel:
    """Build a dictionary for each ``lang`` from its ``text``. No other columns are read.

    Rows with a null in either column are ignored, texts are deduplicated per language, and
    languages with no letters in their sample are omitted. The model is independent of partitioning.

    Args:
        sample_documents: Maximum number of training texts per language, sampled by hash.
        dictionary_bytes: Maximum size of each dictionary in bytes.

    Raises:
        ValueError: If there are more than ``MAX_LANGUAGES`` labels.
    """
    spark = labelled.sparkSession
    valid_rows = labelled.select(
        F.col("lang").cast("string"), to_valid_utf8().alias("text")
    ).dropna()
    text_counts = (
        valid_rows.groupBy("lang")
        .agg(F.approx_count_distinct("text"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(text_counts) > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    text_counts_df = F.broadcast(
        create_control_table(spark, text_counts, "lang string, texts long")
    )
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    sample = (
        valid_rows.join(text_counts_df, "lang")
        .where(F.pmod(F.hash("text"), F.col("texts")) < sample_documents)
        .select("lang", "text")
        .distinct()
        .withColumn("rank", F.row_number().over(by_hash))
        .where(F.col("rank") <= sample_documents)
    )

    words = map_texts(spark, _extract_distinct_words, "array<string>", F.col("text"))
    word_counts = (
        sample.select("lang", F.explode(words).alias("word"))
        .groupBy("lang", "word")
        .count()
    )
    by_frequency = Window.partitionBy("lang").orderBy(
        F.desc("count"), F.hash("word"), "word"
    )
    ranked_words = word_counts.withColumn(
        "depth", F.sum(F.octet_length("word") + 1).over(by_frequency)
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("depth", "word")), asc=False)[
        "word"
    ]
    top_words = ranked_words.where(F.col("depth") <= dictionary_bytes)
    contents = top_words.groupBy("lang").agg(F.array_join(sorted_words, " ")).collect()
    return LanguageModel({lang: content.encode() for lang, content in contents})


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Classify each full ``text``, adding ``lang_pred``, ``score`` (the margin) and ``rejected``.

    A text is rejected if its margin is below ``min_margin``, but still gets a prediction. Ties go
    to the first language by name, with score 0. The prediction is ``und`` with score 0 if the text
    is null or has no letters, or if the model has no languages. All rows and columns are preserved,
    except that existing columns with the three output names are replaced. No shuffle is required.
    """
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    prediction = map_texts(
        spark,
        lambda texts: broadcast_model.value.predict(texts),
        from_arrow_type(_PREDICTION_TYPE),
        to_valid_utf8(),
    )
    passthrough = PassthroughColumns(documents, found=prediction)
    margin = F.col("found.margin")
    return passthrough.restore(
        passthrough.rows,
        lang_pred=F.col("found.lang"),
        score=margin,
        rejected=margin < min_margin,
    )


def filter_identified(
    documents: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return the documents that ``identify_languages`` does not reject, unchanged."""
    passthrough = PassthroughColumns(documents, text=F.col("text"))
    predictions = identify_languages(passthrough.rows, model, min_margin)
    return passthrough.restore(predictions.where(~F.col("rejected")))


def _extract_distinct_words(texts: list[str]) -> pa.Array:
    """Return each text's distinct words, splitting long ones (e.g. in scripts without spaces)."""
    words = [
        list(
            {
                chunk
                for word in set(text.split())
                for chunk in _split_into_chunks(word, _MAX_WORD_LENGTH)
            }
        )
        for text in NormalisedTexts(texts, _LETTER_CATEGORIES).texts()
    ]
    return pa.array(words, pa.list_(pa.string()))


def _split_into_chunks(sequence: Sequence, size: int) -> list:
    return [sequence[start : start + size] for start in range(0, len(sequence), size)]
