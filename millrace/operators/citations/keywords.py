"""Author keyword trends and co-occurrence graphs across publications."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.values import append_null
from millrace.operators.citations.records import keywords, get_latest_records, pub_year
from millrace.operators.graphs.components import with_components
from millrace.operators.graphs.multigraph import node_degrees
from millrace.operators.skew import lookup_join
from millrace.scratch import materialize
from millrace.sizing import get_shuffle_partitions

# Number of keywords along each side of a tile in the keyword pair matrix.
TILE_SIZE = 64


def keyword_set() -> Column:
    """Return a record's distinct non-empty keywords, lowercased and sorted."""
    lowercased = F.transform(keywords(), lambda keyword: F.lower(keyword))
    return F.sort_array(F.array_distinct(F.array_remove(lowercased, ""))).alias(
        "keywords"
    )


def compute_keyword_trends(records: DataFrame) -> DataFrame:
    """Count publications per keyword and year, with their share of that year's total."""
    records_with_year = get_latest_records(records, pub_year(), keyword_set()).filter(
        F.isnotnull("pub_year")
    )
    # Also count every publication under a null keyword to get the yearly totals.
    counts = materialize(
        records_with_year.select(
            "pub_year", F.explode(append_null("keywords")).alias("keyword")
        )
        .groupBy("keyword", "pub_year")
        .agg(F.count("*").alias("citation_count"))
    )
    # Safe to broadcast: years have four digits, so there are at most 10,000 rows.
    totals = counts.filter(F.isnull("keyword")).select(
        "pub_year", F.col("citation_count").alias("year_total")
    )
    return (
        counts.filter(F.isnotnull("keyword"))
        .join(F.broadcast(totals), "pub_year")
        .select(
            *counts.columns,
            F.try_divide("citation_count", "year_total").alias("year_share")
        )
    )


def count_cooccurrences(keyword_sets: DataFrame) -> DataFrame:
    """Count the sorted keyword sets in which each pair of keywords co-occurs."""
    pairs = generate_keyword_pairs(keyword_sets).groupBy("keyword_a", "keyword_b")
    return pairs.agg(F.sum("copies").alias("citation_count"))


def generate_keyword_pairs(keyword_sets: DataFrame) -> DataFrame:
    """Generate the keyword pairs within each sorted set, with partial counts in ``copies``.

    The output requires every pair, so large sets are split into tiles and repartitioned to keep a
    single task from generating all of a set's pairs. Identical tiles are exploded only once.
    """
    keyword_count = F.size("keywords")
    tiles = (
        keyword_sets.filter(keyword_count > 1)
        .withColumn(
            "row", F.explode(F.sequence(F.lit(1), keyword_count, F.lit(TILE_SIZE)))
        )
        .withColumn(
            "column", F.explode(F.sequence("row", keyword_count, F.lit(TILE_SIZE)))
        )
        .groupBy(
            F.slice("keywords", "row", TILE_SIZE).alias("lesser"),
            F.slice("keywords", "column", TILE_SIZE).alias("greater"),
        )
        .agg(F.count("*").alias("copies"))
        .repartition(
            get_shuffle_partitions(keyword_sets.sparkSession),
            F.xxhash64("lesser", "greater"),
        )
    )
    return (
        tiles.withColumn("keyword_a", F.explode("lesser"))
        .withColumn("keyword_b", F.explode("greater"))
        .filter(F.col("keyword_a") < F.col("keyword_b"))
        .select("keyword_a", "keyword_b", "copies")
    )


def find_keyword_components(
    records: DataFrame, min_cooccurrences: int = 2
) -> DataFrame:
    """Return each keyword's degree and connected component in the co-occurrence graph.

    An edge connects two keywords that share at least ``min_cooccurrences`` publications.
    """
    occurrences = materialize(
        get_latest_records(records, keyword_set()).select(
            "pmid", F.explode("keywords").alias("keyword")
        )
    )
    keyword_counts = occurrences.groupBy("keyword").agg(
        F.count("*").alias("publications")
    )
    # Keywords below the threshold can't form an edge, so prune them before generating pairs.
    frequent_keywords = keyword_counts.filter(
        F.col("publications") >= min_cooccurrences
    )
    pruned_sets = (
        lookup_join(occurrences, frequent_keywords, ["keyword"], "left_semi")
        .groupBy("pmid")
        .agg(F.sort_array(F.collect_list("keyword")).alias("keywords"))
    )
    graph_id = F.lit(0).cast("long").alias("map_id")
    edges = materialize(
        count_cooccurrences(pruned_sets)
        .filter(F.col("citation_count") >= min_cooccurrences)
        .select(
            graph_id, F.col("keyword_a").alias("src"), F.col("keyword_b").alias("dst")
        )
    )
    nodes = node_degrees(
        edges, occurrences.select(graph_id, F.col("keyword").alias("landmass"))
    )
    return with_components(nodes, edges).select(
        F.col("landmass").alias("keyword"), "degree", "component", "component_size"
    )
