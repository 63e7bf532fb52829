"""Mix sources to target weights using pivotal sampling (Deville and Tillé, 1998).

Every document in a source has the same, usually fractional, expected number of copies. Rounding
each independently would add random error to the source's total. Instead, fractional parts are
processed in pairs: weight, measured in words, is randomly transferred between them until one is
0 or 1, which preserves both their sum and their expectations. The other carries over to the next
pair. This runs as a tree aggregation over groups of bounded size, so no task has to hold an entire
source. It is implemented entirely with column expressions.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.values import hashed_fraction
from millrace.operators.ordering import with_position
from millrace.scratch import materialize, measured, materialize_with_metrics
from millrace.sizing import hint_hash_join, broadcast_if_small

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def document_sizes(documents: DataFrame) -> DataFrame:
    """Materialize ``doc_id``, ``source`` and ``size`` (the word count, 0 for null text)."""
    return materialize(
        documents.select("doc_id", "source", _word_count().alias("size"))
    )


def cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` to the sources round-robin, in code-point order, nulls last."""
    sources = sizes.select(
        "source", F.col("source").isNull().alias("is_null")
    ).distinct()
    weight = F.lit([float(value) for value in cycle])[F.col("position") % len(cycle)]
    return with_position(sources, ["is_null", "source"]).select(
        "source", weight.alias("weight")
    )


def source_targets(
    sizes: DataFrame, weights: DataFrame, budget: float = 1.0, max_copies: int = 3
) -> DataFrame:
    """Allocate ``budget`` times the total word count to sources by ``weights (source, weight)``.

    Returns ``source``, ``n_documents``, ``source_size`` and ``target``. Each target is capped at
    ``max_copies`` times its source's size, and the excess is redistributed to the other sources by
    weight. Null is treated as a regular source. Sources without a positive weight get a target of 0.
    """
    source_weights = weights.groupBy(F.col("source").alias("weighed")).agg(
        F.sum("weight").alias("weight")
    )
    sources = materialize(
        sizes.groupBy("source")
        .agg(F.count("*").alias("n_documents"), F.sum("size").alias("source_size"))
        .join(source_weights, F.col("source").eqNullSafe(F.col("weighed")), "left")
    )
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * max_copies
    # Words per unit of weight increase monotonically as more sources reach their cap.
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > cap
        num_capped, remaining_words, remaining_weight = sources.agg(
            F.count_if(is_capped),
            F.sum("source_size") * budget - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not remaining_weight:
            target = F.least(weight * words_per_weight, cap).alias("target")
            return sources.select("source", "n_documents", "source_size", target)
        words_per_weight = remaining_words / remaining_weight
        prev_num_capped = num_capped


def plan_mix(
    sizes: DataFrame, targets: DataFrame, seed: int = 0, fan_in: int = 256
) -> DataFrame:
    """Compute the number of ``copies`` of each document in the mix, and the resulting word count.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and ``taken``
    for each row. ``copies`` is the source's target divided by its size, rounded up or down. Each
    source's final remainder is rounded to the nearest integer, so its total is within half a
    document of the target. Sampling is hash-based, so it is deterministic for any partitioning.

    Documents without words get no copies. Rows with the same id, source and size (compared
    null-safely) are rounded as one document and get the same number of copies. A final remainder
    of exactly one half is rounded up. Empty input produces an empty plan.
    """
    if fan_in < 2:
        raise ValueError("A meeting takes at least two fractions.")
    key_cols = ["doc_id", "source", "size"]
    targets_by_source = broadcast_if_small(
        targets.withColumnRenamed("source", "of_source")
    )
    expected_copies = F.when(
        F.col("size") > 0, F.col("target") / F.col("source_size")
    ).otherwise(0.0)
    with_expected_copies = (
        sizes.select(*key_cols)
        .join(targets_by_source, F.col("source").eqNullSafe(F.col("of_source")))
        .withColumns({"due": expected_copies, "key": F.struct(*key_cols)})
    )
    num_leaf_groups = F.ceil(F.col("n_documents") / fan_in)
    fractions = (
        with_expected_copies.filter(F.col("due") % 1 > 0)
        .groupBy("source", "key", "due", "n_documents")
        .agg(F.sum("size").cast("double").alias("words"))
        .withColumn("draw", F.xxhash64(F.lit(seed), "key"))
        .select(
            "source",
            F.pmod("draw", num_leaf_groups).alias("group"),
            _fraction_struct(
                F.col("draw"), F.col("key"), F.col("words"), F.expr("due % 1 * words")
            ),
        )
    )
    max_groups = targets.agg(F.max(num_leaf_groups)).first()[0] or 1
    rounded_up = _round_fractions(fractions, max_groups, fan_in).withColumn(
        "extra", F.lit(1)
    )
    copies = F.floor("due") + F.zeroifnull("extra")
    sampled_words = copies * F.col("size")
    return with_expected_copies.join(rounded_up, "key", "left").select(
        *key_cols,
        "source_size",
        "target",
        copies.alias("copies"),
        sampled_words.alias("taken"),
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``documents`` by its planned number of copies, keeping all columns.

    Word counts are recomputed only if rows with the same id and source have different copy counts.
    """
    key_cols = [F.col("doc_id"), F.col("source")]
    copy_overrides, metrics = materialize_with_metrics(
        plan.groupBy(F.struct(*key_cols).alias("key"))
        .agg(
            F.min("copies").alias("copies"),
            (F.min("copies") < F.max("copies")).alias("differ"),
        )
        .filter("copies != 1 OR differ"),
        ambiguous=F.count_if("differ"),
    )
    if metrics["ambiguous"]:
        overrides_by_size = plan.filter("copies != 1").select(
            F.struct(*key_cols, "size").alias("key"), "copies"
        )
        copy_overrides = measured(overrides_by_size.distinct())
        key_cols = [*key_cols, _word_count().alias("size")]
    copies = F.coalesce("copies", F.lit(1)).cast("int")
    return (
        documents.select(F.struct("*").alias("row"), F.struct(*key_cols).alias("key"))
        .join(hint_hash_join(copy_overrides), "key", "left")
        .select("row", F.explode(F.array_repeat(F.lit(0), copies)))
        .select("row.*")
    )


def _word_count() -> Column:
    return F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)).cast(
        "long"
    )


def _fraction_struct(
    key_hash: Column, key: Column, word_count: Column, allocated_words: Column
) -> Column:
    """Build the struct for a document's fractional copy, ``allocated_words / word_count``."""
    fields = (
        key_hash.alias("draw"),
        key.alias("key"),
        word_count.alias("words"),
        allocated_words.alias("held"),
    )
    return F.struct(*fields).alias("fraction")


def _round_fractions(fractions: DataFrame, max_groups: int, fan_in: int) -> DataFrame:
    """Return the keys to round up, given at most ``max_groups`` groups of fractions per source."""
    members = F.col("members")
    initial_state = F.struct(
        members[0].alias("open"), F.slice(members["key"], 1, 0).alias("full")
    )
    final_state = F.aggregate(
        F.slice(members, 2, F.size(members)), initial_state, _pivotal_sampling_step
    )
    group_results = materialize(
        fractions.groupBy("source", "group")
        .agg(F.sort_array(F.collect_list("fraction")).alias("members"))
        .select("source", "group", final_state.alias("outcome"))
    )
    rounded_up = group_results.select(F.explode("outcome.full").alias("key"))
    remainders = group_results.select(
        "source",
        F.expr(f"group div {fan_in:d}").alias("group"),
        F.col("outcome.open").alias("fraction"),
    )
    if max_groups > 1:
        return rounded_up.union(
            _round_fractions(remainders, math.ceil(max_groups / fan_in), fan_in)
        )
    rounded_up_remainders = remainders.filter(
        2 * F.col("fraction.held") >= F.col("fraction.words")
    )
    return rounded_up.union(rounded_up_remainders.select("fraction.key"))


def _pivotal_sampling_step(state: Column, second: Column) -> Column:
    """Transfer weight between the carried-over fraction and the next until one is 0 or 1."""
    first = state["open"]
    first_max_gain = F.least(first["words"] - first["held"], second["held"])
    second_max_gain = F.least(second["words"] - second["held"], first["held"])
    # Two documents are paired at most once, so combining their hashes gives a fresh random number.
    random_value = hashed_fraction(first["draw"], second["draw"])
    first_gains = random_value * (first_max_gain + second_max_gain) < second_max_gain
    total_allocated = first["held"] + second["held"]

    def build_state(
        fraction: Column, allocated_words: Column, rounded_up_keys: Column
    ) -> Column:
        remainder = _fraction_struct(
            fraction["draw"], fraction["key"], fraction["words"], allocated_words
        )
        return F.struct(remainder.alias("open"), rounded_up_keys.alias("full"))

    def transfer(recipient: Column, donor: Column) -> Column:
        rounded_up_state = build_state(
            donor,
            total_allocated - recipient["words"],
            F.array_append(state["full"], recipient["key"]),
        )
        return F.when(
            total_allocated >= recipient["words"], rounded_up_state
        ).otherwise(build_state(recipient, total_allocated, state["full"]))

    return F.when(first_gains, transfer(first, second)).otherwise(
        transfer(second, first)
    )
