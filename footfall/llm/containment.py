"""An exact set containment join between token sets and templates, in pure Spark SQL.

Tokens are ordered by document frequency, rarest first. A set must contain ``needed`` of a template's tokens, so:

- length filter: the set has at least ``needed`` tokens;
- prefix filter: the set contains one of the template's first (rarest) ``size - needed + 1`` tokens;
- positional filter: both have at least ``needed`` tokens from their first common token on (Xiao et al., 2008).

The few remaining candidate pairs are verified, so the filters only save work and never change the result.
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.joins import join_lookup

# Templates are embedded in the query plan, which is sent to every task.
_MAX_TEMPLATE_TOKENS = 200_000


def required_overlap(template: frozenset[str], threshold: float) -> int:
    """Return the minimum number of template tokens a set must contain to reach ``threshold``."""
    return max(1, math.ceil(threshold * len(template) - 1e-9))


def containment_join(
    sets_df: DataFrame, templates: Sequence[frozenset[str]], threshold: float
) -> DataFrame:
    """Join each row of ``sets_df`` to every template for which its token containment is at least ``threshold``.

    ``sets_df`` has an array of distinct ``tokens``, and its other columns form a unique key. It is scanned twice.
    Returns the key columns, the ``template`` index, the ``shared`` tokens and the ``containment`` ratio.
    """
    if sum(map(len, templates)) > _MAX_TEMPLATE_TOKENS:
        raise ValueError(f"the templates may have {_MAX_TEMPLATE_TOKENS} tokens in all")
    spark = sets_df.sparkSession
    keys = [name for name in sets_df.columns if name != "tokens"]
    ranks = _rank_tokens_by_frequency(sets_df, frozenset().union(*templates))
    prefix_index = [
        {
            "template": template_id,
            "members": sorted(template),
            "needed": min_overlap,
            "token": token,
            "rank": ranks[token],
        }
        for template_id, template in enumerate(templates)
        if (min_overlap := required_overlap(template, threshold))
        for token in sorted(template, key=ranks.get)[: len(template) - min_overlap + 1]
    ]
    prefixes_df = _literal_table(
        spark, prefix_index, "template int, members array<string>, needed int, rank int"
    )
    ranks_df = _literal_table(
        spark,
        [{"token": token, "rank": ranks[token]} for token in ranks],
        "token string, rank int",
    )

    prefix_tokens = sorted({entry["token"] for entry in prefix_index})
    prefiltered_df = sets_df.filter(
        F.exists("tokens", lambda token: token.isin(prefix_tokens))
    )
    ranked_df = join_lookup(
        prefiltered_df.select(*keys, F.explode("tokens").alias("token")),
        ranks_df,
        "token",
    )
    ordered_df = ranked_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(F.struct("rank", "token"))).alias("ordered")
    )
    probes_df = ordered_df.selectExpr(
        *keys, "ordered.token AS tokens", "posexplode(ordered.rank) AS (at, rank)"
    )
    candidates_df = join_lookup(probes_df, prefixes_df, "rank").filter(
        "size(tokens) >= needed AND size(tokens) - at >= needed"
    )
    # The join emits a pair once per shared prefix token, so deduplicate by keeping only the first.
    verified_df = candidates_df.withColumn(
        "shared", F.array_intersect("tokens", "members")
    ).filter("size(shared) >= needed AND get(shared, 0) = tokens[at]")
    return verified_df.select(
        *keys,
        "template",
        "shared",
        (F.size("shared") / F.size("members")).alias("containment"),
    )


def _rank_tokens_by_frequency(
    sets_df: DataFrame, vocabulary: frozenset[str]
) -> dict[str, int]:
    """Rank the template tokens by the number of sets that contain them, rarest first."""
    tokens_df = sets_df.select(F.explode("tokens").alias("token")).filter(
        F.col("token").isin(sorted(vocabulary))
    )
    counts = dict(tokens_df.groupBy("token").count().collect())
    rarest_first = sorted(vocabulary, key=lambda token: (counts.get(token, 0), token))
    return {token: rank for rank, token in enumerate(rarest_first)}


def _literal_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    parsed = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
