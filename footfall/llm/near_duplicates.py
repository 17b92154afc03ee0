"""Detect near-duplicate documents using DartMinHash signatures of weighted shingles and LSH banding."""

from collections.abc import Iterator
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from footfall.llm.batches import Batches, Columns, rebatch_by_bytes, map_batches
from footfall.llm.bloom import bloom_prefilter
from footfall.llm.dart_minhash import compute_signature
from footfall.llm.documents import (
    DOC_KEY_COLUMNS,
    doc_id,
    key_columns,
    wrap_with_key,
    text_bytes,
)
from footfall.llm.shingles import build_shingle_bags
from footfall.llm.similarity_classes import SimilarityClusters
from footfall.operators.joins import join_lookup
from footfall.storage.scratch import materialize, scratch_tables

_SKETCH_SCHEMA = "doc_id bigint, doc_order bigint, doc_hash bigint, content binary, bands array<bigint>"


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 32,
    band_size: int = 5,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``class_id``, ``class_size`` and ``is_first`` for every row.

    Two texts share an edge if the Jaccard similarity of their shingles, weighted by frequency, is at least
    ``threshold``. A cluster is a connected component, identified by its smallest ``doc_id``. Every edge is
    verified against the full texts. An edge is missed only if no band matches, which with the defaults affects
    3 in a million pairs at the threshold and far fewer above it.

    Buckets are never capped or expanded into all pairs. Documents with identical shingles collapse into one node,
    each node is compared with the leaders of its buckets, and buckets that still span several clusters are
    resolved exactly.

    Texts with no words, including nulls, form a single cluster. Null ids sort last, so ``class_id`` is null only
    if every id in the cluster is null. Rows with the same id and text share the same ``is_first`` value. The
    ``DOC_KEY_COLUMNS`` are appended to the output.
    """
    sketch_fn = partial(
        _compute_sketches, width=shingle_words, bands=bands, band_size=band_size
    )
    texts_df = docs.select(doc_id(), *key_columns(), text_bytes().alias("text"))
    with scratch_tables(docs.sparkSession, "near-duplicates") as checkpoint:
        sketches_df = checkpoint(map_batches(texts_df, sketch_fn, _SKETCH_SCHEMA))
        deduped_df = sketches_df.groupBy("content").agg(
            F.min(F.struct(*DOC_KEY_COLUMNS, "doc_id", "bands")).alias("first"),
            F.count("*").alias("copies"),
        )
        nodes_df = checkpoint(
            deduped_df.select(
                "content",
                "copies",
                "first.*",
                F.monotonically_increasing_id().alias("node"),
            )
        )

        members_df = nodes_df.select("node", F.explode("bands").alias("bucket"))
        buckets_df = members_df.groupBy("bucket").agg(
            F.min("node").alias("other"), F.count("*").alias("members")
        )
        leaders_df = checkpoint(buckets_df.filter("members > 1").drop("members"))
        candidate_pairs_df = checkpoint(
            join_lookup(members_df, leaders_df, "bucket").filter("node != other")
        )

        candidate_nodes_df = candidate_pairs_df.select(
            F.explode(F.array("node", "other")).alias("node")
        ).distinct()
        candidate_keys_df = checkpoint(
            nodes_df.join(candidate_nodes_df, "node").select(*DOC_KEY_COLUMNS, "node")
        )
        candidate_texts_df = (
            bloom_prefilter(texts_df, candidate_keys_df, "doc_hash")
            .dropDuplicates(DOC_KEY_COLUMNS)
            .join(candidate_keys_df, DOC_KEY_COLUMNS)
        )
        clusters = SimilarityClusters(
            checkpoint(candidate_texts_df.select("node", "text")),
            threshold,
            shingle_words,
            checkpoint,
        )
        clusters.propose(candidate_pairs_df)
        bucket_status_df = (
            clusters.label(candidate_pairs_df)
            .groupBy("bucket")
            .agg((F.min("root") != F.max("root")).alias("mixed"))
        )
        clusters.complete(
            join_lookup(
                candidate_pairs_df, bucket_status_df.filter("mixed"), "bucket"
            ).select("node")
        )

        labelled_df = clusters.label(nodes_df.drop("bands"))
        cluster_stats_df = labelled_df.groupBy("root").agg(
            F.min(F.struct(*DOC_KEY_COLUMNS, "doc_id")).alias("first"),
            F.sum("copies").alias("class_size"),
        )
        content_clusters_df = join_lookup(labelled_df, cluster_stats_df, "root").select(
            "content", "first", "class_size"
        )
        is_first = F.expr(
            "doc_order = first.doc_order AND doc_hash = first.doc_hash AS is_first"
        )
        clustered_df = join_lookup(
            sketches_df.drop("bands"), content_clusters_df, "content"
        )
        return materialize(
            clustered_df.select(
                "doc_id",
                F.expr("first.doc_id AS class_id"),
                "class_size",
                is_first,
                *DOC_KEY_COLUMNS
            )
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the first row of each cluster from ``cluster_near_duplicates``, deduplicating it if it is repeated.

    Only keys with rows to drop are joined to the documents, and only duplicated first rows are ranked.
    """
    key_counts_df = (
        cluster_near_duplicates(docs, **options)
        .filter("class_size > 1")
        .groupBy(*DOC_KEY_COLUMNS, "is_first")
        .count()
    )
    duplicate_keys_df = materialize(
        key_counts_df.filter("NOT is_first OR count > 1").drop("count"), "losing-keys"
    )
    deduped_df = join_lookup(
        wrap_with_key(docs), duplicate_keys_df, DOC_KEY_COLUMNS, "left_anti"
    ).select("row")
    repeated_keys_df = duplicate_keys_df.filter("is_first")
    if not repeated_keys_df.isEmpty():
        dedup_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy(
            F.col("row").dropFields("text").cast("string")
        )
        repeated_rows_df = join_lookup(
            wrap_with_key(docs),
            materialize(repeated_keys_df, "repeated-keys"),
            DOC_KEY_COLUMNS,
            "left_semi",
        )
        ranked_df = repeated_rows_df.withColumn(
            "copy", F.row_number().over(dedup_window)
        )
        deduped_df = deduped_df.union(ranked_df.filter("copy = 1").select("row"))
    return deduped_df.select("row.*")


def _compute_sketches(
    batches: Batches, width: int, bands: int, band_size: int
) -> Iterator[Columns]:
    for batch in rebatch_by_bytes(batches, "text"):
        bags = build_shingle_bags(batch["text"], width)
        signatures = (
            compute_signature(*np.unique(bag, return_counts=True), bands * band_size)
            for bag in bags
        )
        yield {
            **{name: batch[name] for name in ("doc_id", *DOC_KEY_COLUMNS)},
            "content": [xxh3_128_digest(bag) for bag in bags],
            # Hash values are random and specific to one signature position, so their sum identifies both the
            # band and its values.
            "bands": [
                signature.reshape(bands, band_size).sum(axis=1).view(np.int64)
                for signature in signatures
            ],
        }
