"""Incremental clustering of similar texts from candidate pairs, each verified by exact similarity."""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.batches import Batches, Columns, rebatch_by_bytes, map_batches
from footfall.llm.shingles import bag_to_set, build_shingle_bags, weighted_jaccard
from footfall.operators.components import connected_components
from footfall.operators.joins import join_lookup
from footfall.storage.scratch import Materializer

_LINKS_PER_TASK = 1 << 20
# Tolerance so that floating-point rounding does not reject a pair exactly at the threshold.
_EPSILON = 1e-9


class SimilarityClusters:
    """Connected components of ``texts (node, text)``, with verified candidate pairs as edges."""

    def __init__(
        self,
        texts: DataFrame,
        threshold: float,
        shingle_words: int,
        materializer: Materializer,
    ):
        self._texts = texts
        self._threshold = threshold - _EPSILON
        self._width = shingle_words
        self._keep = materializer
        self._roots = texts.sparkSession.range(0).selectExpr("id AS node", "id AS root")

    def label(self, df: DataFrame) -> DataFrame:
        """Add a ``root`` column identifying the cluster of each row's ``node``."""
        return join_lookup(df, self._roots, "node", "left").withColumn(
            "root", F.coalesce("root", "node")
        )

    def propose(self, pairs: DataFrame) -> None:
        """Verify candidate pairs ``(node, other)`` and merge the clusters of those that meet the threshold."""
        pairs = self._keep(pairs.select("node", "other").distinct())
        if pairs.isEmpty():
            return
        edges = self._keep(self._verified(pairs))
        if not edges.isEmpty():
            edges = edges.union(self._roots)
            num_partitions = math.ceil(edges.count() / _LINKS_PER_TASK)
            self._roots = connected_components(
                map_batches(
                    edges.coalesce(num_partitions),
                    _contract_partition,
                    "node bigint, other bigint",
                )
            )

    def complete(self, nodes: DataFrame) -> None:
        """Find every edge among ``nodes`` that would merge two clusters, without an all-pairs comparison.

        Similar texts share one of their rarest shingles (prefix filtering; Xiao et al., 2008), so texts that
        only share a common passage are never compared. Each text is first compared with a representative text
        for each such shingle, which merges large groups in linear time. Only texts still in different clusters
        are then paired.
        """
        prefixes = self._keep(
            self._prefixes(self._texts.join(nodes, "node", "left_semi"))
        )
        if prefixes.isEmpty():
            return
        min_overlap_ratio = self._threshold / (1 + self._threshold)
        # The smaller text of a similar pair must share a shingle from an even shorter prefix, so index only that.
        index_prefixes = prefixes.filter(
            F.col("remaining") >= 2 * min_overlap_ratio * F.col("size")
        )

        representative = F.max(
            F.struct(
                F.expr("remaining / size"),
                F.expr("node AS other"),
                F.expr("root AS other_root"),
            )
        )
        representatives = (
            self.label(index_prefixes)
            .groupBy("token")
            .agg(representative.alias("leader"))
            .select("token", "leader.*")
        )
        self.propose(
            join_lookup(self.label(prefixes), representatives, "token").filter(
                "root != other_root"
            )
        )

        inverted_index = self.label(index_prefixes).selectExpr(
            "token",
            "node AS other",
            "root AS other_root",
            "size AS other_size",
            "remaining AS other_remaining",
        )
        token_clusters = inverted_index.groupBy("token", "other_root").agg(
            F.min("other_size").alias("smallest")
        )
        probes = join_lookup(self.label(prefixes), token_clusters, "token").filter(
            F.expr("root != other_root AND smallest <= size")
            & (F.col("remaining") >= min_overlap_ratio * F.expr("size + smallest"))
        )
        pairs = join_lookup(probes, inverted_index, ["token", "other_root"]).filter(
            F.col("other_size").between(self._threshold * F.col("size"), F.col("size"))
            & (
                F.least("remaining", "other_remaining")
                >= min_overlap_ratio * F.expr("size + other_size")
            )
        )
        self.propose(pairs)

    def _prefixes(self, texts: DataFrame) -> DataFrame:
        """Return the shared tokens in each text's rarest-first prefix; ``remaining`` counts its tokens from there on."""
        width = self._width

        def tokenize(batches: Batches) -> Iterator[Columns]:
            for batch in rebatch_by_bytes(batches, "text"):
                token_sets = [
                    bag_to_set(bag).view(np.int64)
                    for bag in build_shingle_bags(batch["text"], width)
                ]
                sizes = list(map(len, token_sets))
                nodes = np.repeat(batch["node"].to_numpy(), sizes)
                yield {
                    "node": nodes,
                    "size": np.repeat(sizes, sizes),
                    "token": np.concatenate(token_sets),
                }

        tokens = self._keep(
            map_batches(texts, tokenize, "node bigint, size int, token bigint")
        )
        shared_tokens = join_lookup(
            tokens, tokens.groupBy("token").count().filter("count > 1"), "token"
        )
        remaining = F.row_number().over(
            Window.partitionBy("node").orderBy(F.desc("count"), "token")
        )
        ranked_tokens = shared_tokens.select(
            "node", "size", "token", remaining.alias("remaining")
        )
        return ranked_tokens.filter(
            F.col("remaining") >= self._threshold * F.col("size")
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        threshold, width = self._threshold, self._width

        def verify(batches: Batches) -> Iterator[Columns]:
            for batch in rebatch_by_bytes(
                rebatch_by_bytes(batches, "text"), "other_text"
            ):
                bags = build_shingle_bags(batch["text"], width), build_shingle_bags(
                    batch["other_text"], width
                )
                is_similar = (
                    np.fromiter(map(weighted_jaccard, *bags), float) >= threshold
                )
                yield {
                    name: batch[name].filter(is_similar) for name in ("node", "other")
                }

        other_texts = self._texts.selectExpr("node AS other", "text AS other_text")
        text_pairs = join_lookup(
            join_lookup(pairs, self._texts, "node"), other_texts, "other"
        )
        return map_batches(text_pairs, verify, "node bigint, other bigint")


def _contract_partition(batches: Batches) -> Iterator[Columns]:
    """Link each node to the smallest node it reaches within the partition, to reduce distributed iterations."""
    buffer = []
    for batch in batches:
        buffer.append(np.stack([batch["node"].to_numpy(), batch["other"].to_numpy()]))
        if sum(edges.shape[1] for edges in buffer) >= _LINKS_PER_TASK:
            yield _contract_edges(np.hstack(buffer))
            buffer = []
    if buffer:
        yield _contract_edges(np.hstack(buffer))


def _contract_edges(edges: np.ndarray) -> Columns:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return {"node": nodes, "other": nodes[roots]}
