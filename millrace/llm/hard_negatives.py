"""Hard negative mining for contrastive training.

A hard negative scores slightly below a positive. Candidates that score as high as the positive are
excluded, since they are likely to be mislabelled positives. Both positives and negatives are found
by exact search using ``threshold_join``.
"""

import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.threshold_join import top_k_in_score_ranges
from millrace.operators.skew import lookup_join
from millrace.scratch import measured, materialize_with_metrics
from millrace.sizing import row_count

# The inner product of two vectors with norms below this limit cannot overflow 64 bits.
_MAX_NORM = 2.0**31


class MiningConfig(NamedTuple):
    """Positive and negative counts, and the negative score range relative to the positive's score.

    Each vector component ``x`` is quantized to ``floor(scale * x)``. A task holds about
    ``tile_side`` anchors and as many candidates at a time; this affects performance, not results.
    """

    positives: int = 5
    negatives: int = 3
    least_share: Fraction = Fraction(50, 100)
    most_share: Fraction = Fraction(95, 100)
    scale: int = 256
    tile_side: int = 8192


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine training triplets for the anchor rows of ``embeddings (vec_id, embedding, label)``.

    Candidates are ranked by descending inner product with the anchor, with ties broken by smallest
    id. Positives are the top-ranked other rows with the anchor's label. For each positive, the
    negatives are the top-ranked rows with a different label that score between ``least_share`` and
    ``most_share`` of the positive's score. Returns ``anchor_id``, ``positive_id``, a 1-based
    ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``. Fewer triplets are
    returned if too few candidates qualify.

    A row is skipped if its id, label, vector or any component is null, if a component is not
    finite, or if its scores could overflow. Short and empty vectors are zero-padded. Rows are
    deduplicated by id, keeping the smallest by label and vector. Empty input returns no rows.
    Other columns are ignored.
    """
    if min(config.positives, config.negatives, config.tile_side) < 1:
        raise ValueError(
            "Positives, negatives and a tile's side must each be at least 1."
        )
    if not 0 <= config.least_share <= config.most_share <= 1:
        raise ValueError("The two shares must be in order, from 0 to 1.")
    vectors, metrics = materialize_with_metrics(
        _quantize_embeddings(embeddings, is_anchor, config.scale),
        anchors=F.count_if("is_anchor"),
        norm=F.zeroifnull(F.max("norm")),
    )
    positives = _find_positives(vectors, metrics["norm"], config)

    single_group = {
        "group": 0,
        "group_rows": row_count(vectors),
        "group_anchors": metrics["anchors"],
    }
    candidates = vectors.withColumns(
        {name: F.lit(value) for name, value in single_group.items()}
    )
    anchors = candidates.filter("is_anchor").withColumnRenamed("id", "anchor_id")
    score_bounds = {
        "low": -_floor_scaled_score(-F.col("positive_score"), config.least_share),
        "high": _floor_scaled_score(F.col("positive_score"), config.most_share),
    }
    score_ranges = positives.join(anchors, "anchor_id").withColumns(score_bounds)
    negatives = top_k_in_score_ranges(
        score_ranges, candidates, config.negatives, False, config.tile_side
    )
    return negatives.join(positives, ["anchor_id", "window_no"]).select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )


def _quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    # Spark orders NaN above every number, so this comparison also filters out NaN.
    is_valid = F.forall(
        "embedding", lambda x: F.abs(x.cast("double")) * scale < _MAX_NORM
    )
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    row = F.struct("label", vector.alias("vector"), is_anchor.alias("is_anchor"))
    norm = F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    return (
        embeddings.filter(F.isnotnull("vec_id") & F.isnotnull("label") & is_valid)
        .select(F.col("vec_id").cast("long").alias("id"), row.alias("row"))
        .groupBy("id")
        .agg(F.min("row").alias("row"))
        .select("id", "row.*")
        .withColumn("norm", norm)
        .filter(F.col("norm") < _MAX_NORM)
    )


def _find_positives(
    vectors: DataFrame, max_norm: float, config: MiningConfig
) -> DataFrame:
    """Find positives, hashing labels into roughly tile-sized groups to limit cross-label pairs."""
    num_groups = max(1, math.ceil(row_count(vectors) / config.tile_side))
    hashed = vectors.withColumn("group", F.pmod(F.xxhash64("label"), F.lit(num_groups)))
    group_sizes = hashed.groupBy("group").agg(
        F.count("*").alias("group_rows"), F.count_if("is_anchor").alias("group_anchors")
    )
    candidates = lookup_join(hashed, measured(group_sizes), ["group"])
    max_score = F.ceil(F.col("norm") * max_norm * (1 + 1e-9))
    score_ranges = (
        candidates.filter("is_anchor")
        .withColumnRenamed("id", "anchor_id")
        .withColumns({"window_no": F.lit(0), "low": -max_score, "high": max_score})
    )
    return top_k_in_score_ranges(
        score_ranges, candidates, config.positives, True, config.tile_side
    ).selectExpr(
        "anchor_id", "rank AS window_no", "id AS positive_id", "score AS positive_score"
    )


def _floor_scaled_score(score: Column, ratio: Fraction) -> Column:
    scaled = score.cast("decimal(19, 0)") * ratio.numerator
    denominator = F.lit(ratio.denominator)
    return F.call_function("div", scaled - F.pmod(scaled, denominator), denominator)
