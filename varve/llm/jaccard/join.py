"""Jaccard similarity self-join for grouping near-duplicate documents, with no false negatives.

1. Compute an adaptive prefix for each document. Most prefixes contain only unique shingles, so
   those documents are pruned.
2. Connect documents with identical shingle sets to the lowest id, which is their representative.
3. Compare each remaining document with one *hub*: the most representative document containing its
   prefix tokens. This connects a near-duplicate group of any size in linear time.
4. Index the documents that match a hub in one cell, and those that don't in another. Each document
   then probes every cell with enough prefix matches, unless already connected to the whole cell.
5. Compute connected components over the resulting edges.

Only highly similar documents that step 3 fails to connect require quadratic work, which is
distributed across tiles. Sets are compared as 64-bit hashes.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varve.llm.groups import broadcast_if_small, explode_salts, salt, collect_salts
from varve.llm.jaccard.prefixes import compute_prefix_profiles
from varve.llm.jaccard.shingles import (
    SimilarityThreshold,
    fingerprint,
    compute_shingle_sets,
)
from varve.llm.jaccard.tiles import all_links, join_cells, spanning_links
from varve.llm.tasks import Batches, iter_chunks, map_batches, short_lived_shuffles
from varve.operators.graph import connected_components
from varve.operators.skew import FrequentKeys, hot_keys, spread_join
from varve.session import run_concurrently
from varve.sources.scratch import MaterializedRows, store

TILE_SHINGLES = 250_000


def find_similar_groups(
    documents: DataFrame,
    similarity: SimilarityThreshold = SimilarityThreshold(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (its group's lowest id).

    Only ``doc_id`` and ``text`` are read. Text that is null or has no words has no shingles and
    matches nothing. Rows with the same id each produce an output row, but are treated as one
    document with the union of their edges. A row with a null id matches nothing and has a null
    component. Empty input produces empty output.
    """
    profiles, components = _compute_profiles_and_components(
        documents, similarity, tile_shingles
    )
    sizes = profiles.select("doc_id", F.col("size").alias("n_shingles"))
    return spread_join(sizes, components, ["doc_id"]).select(
        "doc_id", "n_shingles", F.coalesce("lead", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityThreshold = SimilarityThreshold(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group, preserving all columns.

    Rows with the same id and text are deduplicated. Rows with no words or a null id are all kept.
    """
    profiles, components = _compute_profiles_and_components(
        documents, similarity, tile_shingles
    )
    duplicates = components.filter("doc_id != lead").selectExpr(
        "doc_id", "false AS leads"
    )
    id_counts = (
        profiles.filter("size > 0 AND doc_id IS NOT NULL").groupBy("doc_id").count()
    )
    flags = duplicates.unionByName(
        id_counts.filter("count > 1").selectExpr("doc_id", "true AS leads")
    )
    flagged = store(
        flags.groupBy("doc_id").agg(F.min("leads").alias("leads")), leads="max(leads)"
    )
    flagged_ids = broadcast_if_small(flagged)
    is_flagged = documents["doc_id"] == flagged_ids["doc_id"]
    unflagged_docs = documents.join(flagged_ids, is_flagged, "left_anti")
    if not flagged.figures["leads"]:
        return unflagged_docs
    repeated_id_docs = documents.join(
        flagged_ids, is_flagged & flagged_ids["leads"], "left_semi"
    )
    return unflagged_docs.union(repeated_id_docs.dropDuplicates(["doc_id", "text"]))


def find_similar_pairs(
    documents: DataFrame,
    similarity: SimilarityThreshold = SimilarityThreshold(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return similar pairs as ``doc_id``, a lower ``other_id``, and their ``jaccard`` similarity.

    Documents with identical shingle sets are paired only with the lowest id among them, at
    similarity 1, and only that representative is paired with other sets. Near duplicates produce
    one row per matching pair, so prefer ``find_similar_groups`` if only the groups are needed.
    Nulls, empty texts and duplicate ids are matched as in that function.
    """
    texts = _select_texts(documents)
    join_tile = partial(all_links, similarity=similarity)
    with short_lived_shuffles(documents.sparkSession):
        profiles = _materialise_profiles(texts, similarity)
        with _find_candidate_sets(texts, profiles, similarity) as candidates:
            index_rows = _build_index_rows(
                candidates.hubs.withColumn("label", F.col("doc_id"))
            )
            with store(
                _build_probe_rows(index_rows, candidates, similarity)
            ) as probe_rows:
                members = index_rows.unionByName(probe_rows)
                near_edges = store(
                    join_cells(members, candidates.sets, join_tile, tile_shingles)
                ).rows
    edges = near_edges.unionByName(_find_exact_duplicate_edges(profiles)).filter(
        "source != target"
    )
    endpoints = F.greatest("source", "target"), F.least("source", "target")
    return (
        edges.groupBy(*endpoints)
        .agg(F.max("jaccard"))
        .toDF("doc_id", "other_id", "jaccard")
    )


class _CandidateSets(NamedTuple):
    """Profiles, hubs and full shingle sets of the distinct near-duplicate candidates."""

    profiles: DataFrame
    hot_tokens: FrequentKeys
    hubs: DataFrame
    sets: DataFrame


def _select_texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def _materialise_profiles(
    texts: DataFrame, similarity: SimilarityThreshold
) -> DataFrame:
    profiles = compute_prefix_profiles(texts, similarity)
    return store(profiles.select("*", salt(F.monotonically_increasing_id()))).rows


def _compute_profiles_and_components(
    documents: DataFrame, similarity: SimilarityThreshold, tile_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Return all row profiles, and the component id (``lead``) of each ``doc_id`` with an edge."""
    spark = documents.sparkSession
    texts = _select_texts(documents)
    with short_lived_shuffles(spark):
        profiles = _materialise_profiles(texts, similarity)
        exact_edges, near_edges = run_concurrently(
            spark,
            lambda: store(_find_exact_duplicate_edges(profiles)).rows,
            lambda: _find_near_duplicate_edges(
                texts, profiles, similarity, tile_shingles
            ),
        )
        components = connected_components(exact_edges.unionByName(near_edges))
    return profiles, components.withColumnRenamed("node", "doc_id")


def _find_exact_duplicate_edges(profiles: DataFrame) -> DataFrame:
    valid_profiles = profiles.filter("size > 0 AND doc_id IS NOT NULL")
    groups = valid_profiles.groupBy("fingerprint").agg(
        F.min("doc_id").alias("target"), F.max("doc_id").alias("last"), collect_salts()
    )
    duplicates = valid_profiles.join(
        explode_salts(groups.filter("target < last")), ["fingerprint", "salt"]
    )
    return duplicates.selectExpr("doc_id AS source", "target", "1D AS jaccard")


def _find_near_duplicate_edges(
    texts: DataFrame,
    profiles: DataFrame,
    similarity: SimilarityThreshold,
    tile_shingles: int,
) -> DataFrame:
    join_tile = partial(spanning_links, similarity=similarity)
    with _find_candidate_sets(texts, profiles, similarity) as candidates:

        def find_edges(members: DataFrame) -> DataFrame:
            return store(
                join_cells(members, candidates.sets, join_tile, tile_shingles)
            ).rows

        hub_edges = find_edges(_build_hub_cells(candidates.hubs))
        hub_matches = hub_edges.selectExpr("source AS doc_id", "target").distinct()
        labelled = candidates.hubs.join(hub_matches, "doc_id", "left")
        labelled = labelled.withColumn("label", F.coalesce("target", "doc_id"))
        with (
            store(_build_index_rows(labelled)) as index_rows,
            store(_build_probe_rows(index_rows, candidates, similarity)) as probe_rows,
        ):
            return hub_edges.unionByName(find_edges(index_rows.unionByName(probe_rows)))


@contextmanager
def _find_candidate_sets(
    texts: DataFrame, profiles: DataFrame, similarity: SimilarityThreshold
) -> Iterator[_CandidateSets]:
    profile_aggs = [
        F.first(name).alias(name)
        for name in ("size", "shared", "matches", "commonness", "prefix")
    ]
    by_fingerprint = profiles.filter("size(prefix) > 0").groupBy("fingerprint")
    with store(
        by_fingerprint.agg(F.min("doc_id").alias("doc_id"), *profile_aggs)
    ) as distinct_profiles:
        hot_tokens = hot_keys(
            distinct_profiles.select(F.explode("prefix").alias("token")), ["token"]
        )
        hubs = store(_assign_hubs(distinct_profiles, hot_tokens))
        with (
            hubs,
            store(
                _rebuild_shingle_sets(texts, distinct_profiles, hubs, similarity.width)
            ) as shingle_sets,
        ):
            yield _CandidateSets(distinct_profiles, hot_tokens, hubs.rows, shingle_sets)


def _assign_hubs(distinct_profiles: DataFrame, hot_tokens: FrequentKeys) -> DataFrame:
    """Assign a ``hub``, possibly itself, to each document that shares a prefix token."""
    # The tiny hash term breaks ties consistently across tokens.
    rank = F.col("commonness") * (1 + F.hash("doc_id") * 1e-18)
    tokens = F.explode("prefix").alias("token")
    postings = distinct_profiles.select("doc_id", "size", rank.alias("rank"), tokens)
    token_hubs = postings.groupBy("token").agg(
        F.max_by("doc_id", "rank").alias("hub"), F.count("*").alias("holders")
    )
    votes = spread_join(
        postings, token_hubs.filter("holders > 1"), ["token"], "inner", hot=hot_tokens
    )
    return (
        votes.groupBy("doc_id", "size", "hub")
        .count()
        .groupBy("doc_id")
        .agg(F.max_by("hub", "count").alias("hub"), F.max("size").alias("size"))
    )


def _rebuild_shingle_sets(
    texts: DataFrame, distinct_profiles: DataFrame, hubs: MaterializedRows, width: int
) -> DataFrame:
    """Recompute shingle sets from the text of the documents that have a hub."""

    def shingle_batches(batches: Batches) -> Batches:
        for chunk in iter_chunks(batches):
            shingle_sets = compute_shingle_sets(chunk["text"], width)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "fingerprint": [fingerprint(shingles) for shingles in shingle_sets],
                    "shingles": [shingles.tobytes() for shingles in shingle_sets],
                }
            )

    candidate_texts = texts.join(broadcast_if_small(hubs), "doc_id", "left_semi")
    shingle_sets = map_batches(
        candidate_texts,
        shingle_batches,
        "doc_id long, fingerprint binary, shingles binary",
    )
    join_keys = ["doc_id", "fingerprint"]
    sets_with_profiles = shingle_sets.dropDuplicates(join_keys).join(
        distinct_profiles, join_keys
    )
    return sets_with_profiles.select(
        "doc_id", "shared", "matches", "prefix", "shingles"
    )


def _build_hub_cells(hubs: DataFrame) -> DataFrame:
    """Build one cell per hub, in which the hub is indexed and its assigned documents probe it."""
    probe_rows = hubs.filter("doc_id != hub")
    index_rows = (
        probe_rows.select("hub")
        .distinct()
        .selectExpr("hub AS doc_id", "hub", "0L AS size")
    )
    return probe_rows.unionByName(index_rows).selectExpr(
        "hub AS cell",
        "doc_id = hub AS is_resident",
        "doc_id",
        "doc_id AS label",
        "size",
    )


def _build_index_rows(labelled: DataFrame) -> DataFrame:
    """Assign each document to its index cell. ``label`` is its hub if they match, else its id."""
    return labelled.selectExpr(
        "xxhash64(hub, label = hub) AS cell",
        "true AS is_resident",
        "doc_id",
        "label",
        "size",
    )


def _build_probe_rows(
    index_rows: DataFrame, candidates: _CandidateSets, similarity: SimilarityThreshold
) -> DataFrame:
    """Pair each document with the cells where it may match a set of equal or smaller size.

    A posting's ``reach`` is the largest overlap for which its token is still in the prefix. The
    index has one entry per token and cell, using the loosest bounds of any document in that cell.
    """
    postings = (
        candidates.profiles.join(index_rows.select("doc_id", "cell", "label"), "doc_id")
        .select("*", F.posexplode("prefix").alias("place", "token"))
        .withColumn("reach", F.expr("shared - place - 1 + matches"))
        .select("token", "doc_id", "cell", "label", "size", "matches", "reach")
    )
    size = F.col("size")
    max_overlap = F.col("reach")
    min_size = F.col("smallest")
    index = (
        postings.filter(similarity.suffices(max_overlap, size, size))
        .groupBy("token", "cell")
        .agg(
            F.min("size").alias("smallest"),
            F.max("reach").alias("furthest"),
            F.min("matches").alias("fewest"),
            F.when(F.min("label") == F.max("label"), F.min("label")).alias(
                "only_label"
            ),
        )
    )
    is_candidate = (
        ~F.col("label").eqNullSafe(F.col("only_label"))
        & (min_size <= size)
        & similarity.suffices(F.least("reach", "furthest"), size, min_size)
    )
    has_enough_matches = F.count("*") >= F.min(F.least("matches", "fewest"))
    return (
        spread_join(
            postings.drop("cell"),
            index,
            ["token"],
            "inner",
            is_candidate,
            candidates.hot_tokens,
        )
        .groupBy("cell", "doc_id", "label")
        .agg(has_enough_matches.alias("has_matches"), F.max("size").alias("size"))
        .filter("has_matches")
        .selectExpr("cell", "false AS is_resident", "doc_id", "label", "size")
    )
