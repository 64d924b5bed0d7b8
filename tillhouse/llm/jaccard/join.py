"""Jaccard similarity join, connected components and near-duplicate removal.

Texts are lower-cased (A-Z only) and split on ASCII whitespace, and are never truncated. A text shorter than the
shingle width yields one shingle. A text that is null or has no words yields an empty set and matches nothing.
The similarity threshold is inclusive. Rows with a null ``doc_id`` are excluded from matching. Rows that share an id
count as one document, using the text with the smallest hash. Other columns are ignored; empty input returns no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    xxhash64,
)

from tillhouse.llm.jaccard.answers import Cell, compare_cells
from tillhouse.llm.jaccard.cells import build_cells, profile_sets
from tillhouse.llm.jaccard.index import candidate_groups
from tillhouse.llm.jaccard.shingles import COUNTER_BITS, Similarity, count_shingles
from tillhouse.llm.shipping import ship_library
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import join_lookup, matched_rows
from tillhouse.sources.scratch import release, stage, staged

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
TEXT_KEY = ["doc_id", "text_hash"]
NEAR_DUPLICATE = Similarity(shingle_words=5, percent=80)


def similarity_components(
    docs: DataFrame,
    similarity: Similarity = NEAR_DUPLICATE,
    *,
    counter_bits: int = COUNTER_BITS,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component).

    The cost of a group of exact or near duplicates scales with its size, not its number of matching pairs. Increase
    ``counter_bits`` to distinguish rare from common shingles in a larger corpus; it does not affect the result.
    """
    return _compute_components(docs, similarity, counter_bits).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = NEAR_DUPLICATE,
    *,
    counter_bits: int = COUNTER_BITS,
) -> DataFrame:
    """Keep one row with the smallest ``doc_id`` per component, preserving all columns and all rows with a null id."""
    canonical_docs = _compute_components(docs, similarity, counter_bits).where(
        col("doc_id") == col("component_id")
    )
    keyed_docs = docs.select(
        struct("*").alias("row"), "doc_id", xxhash64("text").alias("text_hash")
    )
    deduplicated = keyed_docs.join(
        canonical_docs.select(*TEXT_KEY), TEXT_KEY
    ).dropDuplicates(TEXT_KEY)
    return deduplicated.select("row.*").union(docs.where(isnull("doc_id")))


def similar_pairs(
    docs: DataFrame,
    similarity: Similarity = NEAR_DUPLICATE,
    *,
    counter_bits: int = COUNTER_BITS,
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct sets (``left_id`` < ``right_id``), and each document's ``set_id``.

    ``set_id`` is the smallest ``doc_id`` with that shingle set, so exact duplicates add no pairs.
    """
    with _index_corpus(docs, similarity, counter_bits) as corpus:
        self_join_cells = corpus.cells.where("n_parts > 1 OR size(doc_ids) > 1")
        pairs = corpus.candidates(self_join_cells)
        links = corpus.compare(
            corpus.all_tiles(pairs), corpus.cells_with_text(pairs), all_links=True
        )
        edges = (
            _links_to_edges(links)
            .select(least("node", "other"), greatest("node", "other"))
            .toDF("left_id", "right_id")
        )
        return stage(edges), stage(corpus.documents.select("doc_id", "set_id"))


@dataclass(frozen=True)
class _IndexedCorpus:
    similarity: Similarity
    texts: DataFrame
    documents: DataFrame
    cells: DataFrame
    scratch: ExitStack

    def candidates(self, self_join_cells: DataFrame) -> DataFrame:
        """Return the candidate group pairs, plus a self-pair for each group in ``self_join_cells``."""
        self_pairs = self_join_cells.where("part = 0").select(
            col("group").alias("left"), col("group").alias("right")
        )
        return self._staged(
            candidate_groups(self.cells, self.similarity).unionByName(self_pairs)
        )

    def cells_with_text(self, pairs: DataFrame) -> DataFrame:
        candidate_cells = matched_rows(
            self.cells,
            pairs.select(explode(array("left", "right")).alias("group")),
            ["group"],
        )
        join_keys = ["anchor_id", "anchor_hash"]
        # A large group's cells share one anchor, so join them to just its text, in a join that Spark can split on skew.
        anchors = matched_rows(
            self.texts.toDF(*join_keys, "text"), candidate_cells, join_keys
        ).dropDuplicates(join_keys)
        return self._staged(
            join_lookup(candidate_cells, anchors, join_keys).select(
                *Cell._fields, "part", "text"
            )
        )

    def all_tiles(self, pairs: DataFrame) -> DataFrame:
        for side in ("left", "right"):
            pairs = pairs.join(
                self.cells.select(
                    col("group").alias(side), col("part").alias(f"{side}_part")
                ),
                side,
            )
        return pairs.where(
            (col("left") != col("right")) | (col("left_part") <= col("right_part"))
        )

    def compare(
        self, cell_pairs: DataFrame, cells: DataFrame, *, all_links: bool = False
    ) -> DataFrame:
        return self._staged(
            compare_cells(cell_pairs, cells, self.similarity, all_links=all_links)
        )

    def _staged(self, rows: DataFrame) -> DataFrame:
        return self.scratch.enter_context(staged(rows))


@contextmanager
def _index_corpus(
    docs: DataFrame, similarity: Similarity, counter_bits: int
) -> Iterator[_IndexedCorpus]:
    texts = docs.where(isnotnull("doc_id")).select(
        col("doc_id").cast("bigint"), xxhash64("text").alias("text_hash"), "text"
    )
    ship_library(docs.sparkSession)
    conf = docs.sparkSession.conf
    with ExitStack() as scratch:
        # Every step ends in a staged table, so its shuffle files can be deleted without waiting for garbage collection.
        scratch.callback(conf.set, SHUFFLE_CLEANUP, conf.get(SHUFFLE_CLEANUP))
        conf.set(SHUFFLE_CLEANUP, "true")
        rarity_order = count_shingles(texts, similarity.shingle_words, counter_bits)
        scratch.callback(rarity_order.counters.unpersist)
        profiles = profile_sets(texts, similarity, rarity_order)
        deduplicated_profiles = (
            profiles.groupBy("doc_id")
            .agg(F.min(struct("*")).alias("profile"))
            .select("profile.*")
        )
        with staged(deduplicated_profiles) as profiles:
            set_ids = (
                profiles.where("n_shingles > 0")
                .groupBy("digest")
                .agg(F.min("doc_id").alias("set_id"))
            )
            documents = scratch.enter_context(
                staged(join_lookup(profiles, set_ids, ["digest"], "left"))
            )
        distinct_sets = documents.where(col("doc_id") == col("set_id"))
        cells = build_cells(
            texts.dropDuplicates(TEXT_KEY), distinct_sets, similarity, rarity_order
        )
        documents = documents.withColumn("set_id", coalesce("set_id", "doc_id"))
        yield _IndexedCorpus(
            similarity, texts, documents, scratch.enter_context(staged(cells)), scratch
        )


def _compute_components(
    docs: DataFrame, similarity: Similarity, counter_bits: int
) -> DataFrame:
    with _index_corpus(docs, similarity, counter_bits) as corpus:
        labels = connected_components(_spanning_edges(corpus))
        corpus.scratch.callback(release, labels)
        component_ids = labels.groupBy("component").agg(
            F.min("node").alias("component_id")
        )
        set_components = join_lookup(
            labels, component_ids, ["component"]
        ).withColumnRenamed("node", "set_id")
        documents = corpus.documents.join(set_components, "set_id", "left")
        component_id = coalesce("component_id", "set_id").alias("component_id")
        return stage(documents.select(*TEXT_KEY, "n_shingles", component_id))


def _spanning_edges(corpus: _IndexedCorpus) -> DataFrame:
    """Return enough edges to determine the connected components.

    One edge is enough to merge two connected groups, so their remaining cells are compared only if the first
    pair of cells has no match.
    """
    pairs = corpus.candidates(corpus.cells.where("NOT connected"))
    cells = corpus.cells_with_text(pairs)
    links = corpus.compare(
        pairs.withColumns({"left_part": lit(0), "right_part": lit(0)}), cells
    )
    if not cells.where("part > 0").isEmpty():
        unresolved_pairs = pairs.join(
            links.where("settled"), ["left", "right"], "left_anti"
        )
        links = links.union(
            corpus.compare(
                corpus.all_tiles(unresolved_pairs).where("left_part + right_part > 0"),
                cells,
            )
        )
    intra_group_edges = (
        corpus.cells.where("connected")
        .select(explode("doc_ids"), "group")
        .toDF("node", "other")
    )
    return _links_to_edges(links).unionByName(intra_group_edges)


def _links_to_edges(links: DataFrame) -> DataFrame:
    return links.select(inline(arrays_zip("nodes", "others")).alias("node", "other"))
