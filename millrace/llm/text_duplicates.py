"""Near-duplicate text detection with bottom-k sketches (Broder, 1997).

A document's sketch is the k smallest values of one hash function over its word shingles. Candidates
come from an inverted index on those values. The sketch of a pair's union estimates its Jaccard
similarity, and pairs that could reach the threshold are verified on the full sets.

The output is connected components, so only edges that merge two components are needed, and the
candidate pairs are never materialized:

1. Identical sets are deduplicated into one node.
2. Prefix filtering indexes a document under just enough of its rarest values to find every match.
   Boilerplate shared by half the corpus thus indexes only the documents that contain little else.
3. Posting lists with the same minimum node form a group, as those of near duplicates do. A group is
   hash-partitioned into bounded-size blocks, and a task finds the edges in each (``likeness``).
4. Nodes outside a group's largest component then probe its other blocks, nearest first, and stop
   once they merge into it. A large, well-connected group therefore takes roughly linear work.
5. If most of a large group is outside that component, its members are first reindexed on their full
   sets, which prunes those that only share a template.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm import arrays
from millrace.llm.classes import deduplicate_by_digest, assign_component_ids, with_root
from millrace.llm.likeness import ComparisonBlock, SimilarityConfig, find_spanning_edges
from millrace.operators.graphs.reach import find_component_roots
from millrace.operators.skew import lookup_join
from millrace.scratch import (
    materialize,
    measured,
    materialize_with_metrics,
    short_lived_results,
)
from millrace.sizing import (
    ROWS_PER_TASK,
    hint_hash_join,
    row_count,
    get_shuffle_partitions,
)

# Approximate weight of the probe rows a block receives at once, as a multiple of its own weight.
_VISITOR_LOAD = 2


class _ComparisonPlan(NamedTuple):
    """The next round of comparisons for the unresolved ``groups``, and whether it is the last."""

    groups: DataFrame
    are_last: bool


def near_duplicate_texts(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``kept`` per row of ``documents (doc_id, text)``.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text is represented by its set of
    shingles, compared by 64-bit hash; a text shorter than a shingle counts as one shingle. Each
    component is identified by its smallest document id, and that document is kept.

    Texts that are null or have no words match nothing. Duplicate rows each get the same result, and
    long texts are not truncated. A null id never identifies a component, and is kept only if its
    component has no other id. Empty input returns no rows. Other columns are ignored.
    """
    return _assign_duplicate_components(documents, likeness).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per component, with all of its columns, even if ids are duplicated or null."""
    assignments = materialize(_assign_duplicate_components(documents, likeness))
    # Wrap the id in a struct to get a null-safe join key.
    join_key = F.struct("doc_id").alias("name")
    affected_ids, metrics = materialize_with_metrics(
        assignments.groupBy(join_key)
        .agg(F.count("*").alias("rows"), F.bool_or("kept").alias("kept"))
        .filter(~F.col("kept") | (F.col("rows") > 1)),
        ambiguous=F.count_if("kept"),
    )
    rows = documents.select(join_key, "text", F.struct("*").alias("row"))
    unaffected_rows = rows.join(hint_hash_join(affected_ids), "name", "left_anti")
    if not metrics["ambiguous"]:
        return unaffected_rows.select("row.*")
    ambiguous_ids = hint_hash_join(affected_ids).filter("kept").select("name")
    kept_digests = (
        assignments.filter("kept")
        .groupBy(join_key, "group")
        .agg(F.min("digest").alias("digest"))
    )
    deduplicated_rows = (
        _with_shingles(rows.join(ambiguous_ids, "name"), likeness, keep=0)
        .groupBy("name", "digest")
        .agg(F.min_by("row", F.coalesce("text", F.lit(""))).alias("row"))
        .join(kept_digests, ["name", "digest"])
    )
    return unaffected_rows.select("row.*").union(deduplicated_rows.select("row.*"))


def _assign_duplicate_components(
    documents: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    texts = documents.select(F.col("doc_id").alias("id"), "text")
    sketches = materialize(
        _with_shingles(texts, likeness, likeness.sketch_size).drop("text")
    )
    with short_lived_results() as keep:
        nodes = deduplicate_by_digest(sketches.filter(F.col("size") > 0))
        components = assign_component_ids(
            nodes.drop("values"), _find_component_roots(nodes, texts, likeness)
        )
        component_lookup = keep(components.select("digest", "root", "component_id"))
    component_id = F.coalesce("component_id", "id")
    return lookup_join(
        sketches.drop("values"), component_lookup, ["digest"], "left"
    ).select(
        F.col("id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
        "digest",
        F.struct("root", F.when(F.isnull("root"), F.col("digest")).alias("lone")).alias(
            "group"
        ),
    )


def _find_component_roots(
    nodes: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the component ``root`` of every non-root ``node``."""
    min_overlap = _min_overlap(likeness.threshold)
    # A set this small fits entirely in the union sketch, together with any set it matches.
    is_short = F.col("size") <= math.floor(likeness.threshold * likeness.sketch_size)
    min_matches = F.when(is_short, min_overlap).otherwise(
        F.least(min_overlap, F.lit(likeness.least_matches()))
    )
    members, has_multiple_blocks = _assign_blocks(
        _build_candidate_groups(nodes, min_matches)
    )
    sets = _compute_full_shingle_sets(
        nodes.join(members, "node", "left_semi"), texts, likeness
    )
    initial_cols = {"root": F.col("node"), "tile": F.col("home")}
    initial_cols |= dict.fromkeys(["seeks", "hosts"], F.lit(True))
    tiled = sets.join(hint_hash_join(members).drop("size"), "node").withColumns(
        initial_cols
    )
    roots = find_component_roots(measured(_link_tiles(tiled, likeness)))
    if not has_multiple_blocks:
        return roots

    plan = _plan_comparisons(members.withColumn("reach", F.lit(0)), roots)
    if not plan.are_last:
        unresolved = lookup_join(members, plan.groups, ["group"], "left_semi")
        candidates = _build_candidate_groups(
            sets.join(unresolved, "node", "left_semi"), min_overlap
        )
        members, _ = _assign_blocks(
            _apply_positional_filter(materialize(candidates), likeness)
        )
        plan = _plan_comparisons(members.withColumn("reach", F.lit(-1)), roots)
    while row_count(plan.groups):
        planned_members = lookup_join(members, plan.groups, ["group"])
        tasks = measured(_assign_comparison_tasks(with_root(planned_members, roots)))
        tiled = sets.join(hint_hash_join(tasks), "node").select("*", F.inline("seats"))
        roots = find_component_roots(
            measured(_link_tiles(tiled, likeness).union(roots))
        )
        if plan.are_last:
            break
        plan = _plan_comparisons(planned_members, roots)
    return roots


def _with_shingles(
    rows: DataFrame, likeness: SimilarityConfig, keep: int | None
) -> DataFrame:
    """Add the ``size``, ``digest`` and ``keep`` smallest ``values`` of each text's shingle set."""
    width = likeness.shingle_words

    def compute_sketches(texts: pa.Array) -> dict:
        sets = _shingle_sets(texts, width)
        return {
            "size": [len(values) for values in sets],
            "digest": [xxhash.xxh3_128_digest(values.tobytes()) for values in sets],
            "values": [values[:keep] for values in sets],
        }

    return arrays.with_text_columns(
        rows, compute_sketches, "size long, digest binary, values array<long>"
    )


def _shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each text, in ascending order."""
    words = arrays.split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that one shorter than a shingle still fills a single window.
    n_words = np.diff(words.offsets)
    starts = arrays.lengths_to_offsets(n_words + width)
    padded = np.zeros(starts[-1], np.uint64)
    padded[arrays.ranges(starts[:-1], n_words)] = words.hashes()
    hashes = arrays.window_hashes(padded, width).view(np.int64)
    counts = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    sorted_hashes = (
        np.sort(hashes[start : start + count]) for start, count in zip(starts, counts)
    )
    return [
        np.append(values[:1], values[1:][values[1:] != values[:-1]])
        for values in sorted_hashes
    ]


def _min_overlap(ratio: Fraction) -> Column:
    """Return ``ratio`` times a set's ``size``, rounded up."""
    return F.expr(
        f"(size * {ratio.numerator} + {ratio.denominator - 1}) div {ratio.denominator}"
    )


def _build_candidate_groups(sets: DataFrame, min_overlap: Column) -> DataFrame:
    """Assign each ``node`` to the ``group`` of every posting list in its prefix.

    Values are ordered by ascending frequency. Two nodes that share ``min_overlap`` values have at
    least that many ``remaining`` at their first shared value (prefix filtering; Xiao et al., 2008).
    """
    postings = sets.select("node", "size", F.explode("values").alias("value"))
    value_stats = postings.groupBy("value").agg(
        F.count("*").alias("count"), F.min("node").alias("group")
    )
    groups_by_frequency = F.sort_array(
        F.collect_list(F.struct("count", "value", "group"))
    )["group"]
    n_shared = F.size("groups")
    prefix_groups = F.slice("groups", 1, n_shared - min_overlap + 1)
    return (
        lookup_join(postings, measured(value_stats.filter("count > 1")), ["value"])
        .groupBy("node", "size")
        .agg(groups_by_frequency.alias("groups"))
        .filter(n_shared >= min_overlap)
        .withColumn("group", F.explode(F.array_distinct(prefix_groups)))
        .withColumn(
            "remaining", n_shared - F.array_position("groups", F.col("group")) + 1
        )
        .drop("groups")
    )


def _apply_positional_filter(
    members: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Keep members with enough remaining values to match the smallest eligible set in their group.

    The smaller set of a similar pair shares at least 2t / (1 + t) of its values.
    """
    overlap_ratio = 2 * likeness.threshold / (1 + likeness.threshold)
    eligible = members.filter(F.col("remaining") >= _min_overlap(overlap_ratio))
    min_sizes = measured(
        eligible.groupBy("group").agg(F.min("size").alias("least_size"))
    )
    can_match = likeness.is_reached(
        F.col("remaining"), F.col("size") + F.col("least_size")
    )
    return lookup_join(members, min_sizes, ["group"]).filter(can_match)


def _assign_blocks(members: DataFrame) -> tuple[DataFrame, bool]:
    """Hash each member to a ``home`` block, one of its group's ``blocks``.

    Returns the assignments and whether any group has multiple blocks.
    """
    capacity = ROWS_PER_TASK.of(members.sparkSession)
    # A minimum weight bounds the number of pairs in a block as well as the number of values.
    weight = F.greatest("size", F.lit(math.isqrt(capacity))).alias("weight")
    weighted = materialize(members.select("group", "node", "size", weight))
    n_blocks = F.least(F.ceil(F.sum("weight") / capacity), F.count("*")).alias("blocks")
    groups, metrics = materialize_with_metrics(
        weighted.groupBy("group")
        .agg(n_blocks, F.count("*").alias("n"))
        .filter("n > 1")
        .drop("n"),
        several=F.count_if(F.col("blocks") > 1),
    )
    block_id = F.pmod(F.xxhash64("group", "node"), F.col("blocks"))
    assignments = measured(
        lookup_join(weighted, groups, ["group"]).withColumn("home", block_id)
    )
    return assignments, metrics["several"] > 0


def _compute_full_shingle_sets(
    candidates: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Recompute the full set of shingle ``values`` for each candidate node from its text."""
    join_key = F.struct("id").alias("name")
    node_keys = hint_hash_join(measured(candidates.select("node", "digest", join_key)))
    node_texts = texts.select(join_key, "text").join(
        node_keys.select("name"), "name", "left_semi"
    )
    sets = _with_shingles(node_texts, likeness, keep=None).select(
        "digest", "size", "values"
    )
    nodes = node_keys.selectExpr("node", "digest AS wanted")
    return materialize(
        sets.dropDuplicates(["digest"])
        .join(nodes, F.col("digest").eqNullSafe(F.col("wanted")))
        .select("node", "size", "values")
    )


def _plan_comparisons(members: DataFrame, roots: DataFrame) -> _ComparisonPlan:
    """Plan each group's next probe radius, once all blocks within ``reach`` have been compared.

    The fewer nodes probe, the larger the radius. It grows at least fourfold per round, until it
    covers the whole group.
    """
    probe_ratio = F.col("share")
    prev_radius = F.col("reach")
    max_radius = F.expr("blocks div 2")
    radius = F.least(
        max_radius,
        prev_radius + F.greatest(3 * prev_radius, F.ceil(_VISITOR_LOAD / probe_ratio)),
    )
    n_salts = F.ceil(
        F.least(2 * (radius - prev_radius), "blocks") * probe_ratio / _VISITOR_LOAD
    )
    groups, metrics = materialize_with_metrics(
        with_root(members, roots)
        .groupBy("group", "blocks", "reach", "root")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group", "blocks", "reach")
        .agg(
            F.max_by("root", "weight").alias("largest"),
            (1 - F.max("weight") / F.sum("weight")).alias("share"),
        )
        .filter((probe_ratio > 0) & (prev_radius < max_radius))
        .select(
            "group",
            "largest",
            prev_radius.alias("done"),
            radius.alias("reach"),
            n_salts.alias("shifts"),
            (radius < max_radius).alias("goes_on"),
        ),
        going_on=F.count_if("goes_on"),
    )
    return _ComparisonPlan(groups, not metrics["going_on"])


def _assign_comparison_tasks(planned_members: DataFrame) -> DataFrame:
    """Assign each node to the tiles in which it is compared.

    Every node is replicated to the build side of each salt bucket of its own block. Nodes outside
    the largest component also probe the blocks in the planned range.
    """

    def make_task(offset: Column, salt: Column, is_probe: bool) -> Column:
        tile = F.pmod(F.col("home") + offset, F.col("blocks")) * F.col("shifts") + salt
        roles = F.lit(is_probe).alias("seeks"), F.lit(not is_probe).alias("hosts")
        return F.struct(tile.alias("tile"), *roles)

    node_salt = F.pmod(F.xxhash64("node"), F.col("shifts"))
    offsets = F.expr("concat(sequence(-reach, -done - 1), sequence(done + 1, reach))")
    probe_tasks = F.array_distinct(
        F.transform(offsets, lambda offset: make_task(offset, node_salt, True))
    )
    salts = F.expr("sequence(0, shifts - 1)")
    build_tasks = F.transform(salts, lambda salt: make_task(F.lit(0), salt, False))
    tasks = F.when(F.expr("root = largest"), build_tasks).otherwise(
        F.concat(build_tasks, probe_tasks)
    )
    return planned_members.select("group", "node", "root", tasks.alias("seats"))


def _link_tiles(seated: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return the edges ``(u, v)`` that merge components within each ``tile`` of each ``group``."""
    min_matches = likeness.least_matches()
    tile_key = ["group", "tile"]

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_edges() -> Iterator[tuple[int, int]]:
            for tile in arrays.iter_tables_by_key(batches, *tile_key):
                nodes = tile["node"].to_numpy()
                node_attrs = (
                    tile[name].to_numpy() for name in ("root", "seeks", "hosts")
                )
                block = ComparisonBlock(
                    *arrays.flat_values(tile["values"]), *node_attrs
                )
                for src, dst in find_spanning_edges(block, likeness, min_matches):
                    yield nodes[src], nodes[dst]

        for edge_batch in batched(iter_edges(), 4096):
            yield pa.record_batch(list(np.array(edge_batch).T), ["u", "v"])

    return (
        seated.select(*tile_key, "node", "root", "seeks", "hosts", "values")
        .repartition(get_shuffle_partitions(seated.sparkSession), *tile_key)
        .sortWithinPartitions(*tile_key, "node", "seeks")
        .mapInArrow(find_edges, "u long, v long")
    )
