"""Detect and remove benchmark contamination in a training corpus.

Benchmark items are broadcast to avoid shuffling the documents. A benchmark too large for one
task's memory is split into blocks by character count, and the blocks are matched one at a time.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from varve.llm.columns import PassthroughColumns
from varve.llm.groups import with_position
from varve.llm.qgrams import MatchRule, QGramIndex
from varve.llm.tasks import map_texts, to_valid_utf8
from varve.sources.scratch import store

BLOCK_CHARACTERS = 2_000_000

_PASSAGE_TYPE = pa.struct(
    {"item_id": pa.int64(), "start": pa.int64(), "end": pa.int64(), "edits": pa.int64()}
)


def find_contaminated_passages(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Add a ``passages`` column of benchmark matches found anywhere in each document's ``text``.

    Each passage has the benchmark ``item_id``, ``start`` and ``end`` offsets in code points
    (accurate to within the edit budget), and ``edits``, the minimum edit distance of any window in
    the passage. Passages are sorted by item and start offset.

    Null or empty ``text`` on either side produces no matches, as does an empty benchmark. Different
    items with the same text are each reported, duplicate items are reported once, and null ids are
    preserved. All documents are kept, including duplicates, as are all input columns except an
    existing ``passages`` column, which is replaced.

    Args:
        block_characters: Maximum characters per block, excluding its last item. A task needs
            about 100 bytes of memory per character.
    """
    spark = documents.sparkSession
    passthrough = PassthroughColumns(
        documents, text=to_valid_utf8(), passages=F.array()
    )
    df, previous = passthrough.rows, None
    for block_index, items in enumerate(_blocks(benchmark, block_characters)):
        if block_index:
            # Materialise between blocks so Spark does not pipeline them into a single task.
            stored = store(df)
            if previous:
                previous.discard()
            df, previous = stored.rows, stored
        block = spark.sparkContext.broadcast(_BenchmarkBlock(items, rule))
        df = df.withColumn(
            "passages", F.concat("passages", _find_block_passages(spark, block))
        )
    return passthrough.restore(df, passages=F.sort_array("passages"))


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_characters: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Drop documents flagged by ``find_contaminated_passages`` and return the rest unchanged."""
    passthrough = PassthroughColumns(documents, text=F.col("text"))
    annotated_df = find_contaminated_passages(
        passthrough.rows, benchmark, rule, block_characters
    )
    return passthrough.restore(annotated_df.where(F.size("passages") == 0))


class _BenchmarkBlock:
    """A block of benchmark items, indexed once per worker process."""

    def __init__(self, items: pa.Table, rule: MatchRule):
        self._items = items
        self._rule = rule

    def passages(self, texts: list[str]) -> pa.Array:
        text_indices, spans = self._index.passages(texts)
        item_indices, *span_columns = (
            pa.array(spans[name].copy()) for name in spans.dtype.names
        )
        columns = [
            self._items["item_id"].take(item_indices).combine_chunks(),
            *span_columns,
        ]
        matches = pa.StructArray.from_arrays(columns, fields=list(_PASSAGE_TYPE))
        return pa.ListArray.from_arrays(
            np.searchsorted(text_indices, np.arange(len(texts) + 1)), matches
        )

    @cached_property
    def _index(self) -> QGramIndex:
        return QGramIndex(self._items["text"].to_pylist(), self._rule)


def _find_block_passages(spark, block) -> Column:
    result_type = from_arrow_type(pa.list_(_PASSAGE_TYPE))
    return map_texts(
        spark, lambda texts: block.value.passages(texts), result_type, F.col("text")
    )


def _blocks(benchmark: DataFrame, block_characters: int) -> Iterator[pa.Table]:
    items = benchmark.select(
        F.col("item_id").cast("long"), to_valid_utf8().alias("text")
    )
    stored = store(
        items.where("text != ''").distinct(), characters="sum(char_length(text))"
    )
    with stored as distinct_df:
        num_blocks = -(-(stored.figures["characters"] or 0) // block_characters)
        if num_blocks <= 1:
            yield distinct_df.toArrow()
            return
        offsets_df = with_position(
            distinct_df, stored.count, [], distinct_df.columns, F.char_length("text")
        )
        with store(
            offsets_df.withColumn("block", F.expr(f"position DIV {block_characters}"))
        ) as blocks_df:
            for block in range(num_blocks):
                if (
                    items := blocks_df.where(F.col("block") == block)
                    .select("item_id", "text")
                    .toArrow()
                ):
                    yield items
