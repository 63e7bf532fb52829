"""Substring search using an inverted trigram index.

An n-gram starts at every position in a text: three characters, or fewer at the end. A posting is a
bitmap of the records that contain an n-gram within a 64-record ``segment``, so even an n-gram that
occurs in every record is spread over many small rows.

Most phrases share an n-gram with most segments, so phrase-segment pairs are never materialized as
rows. Instead, a search shuffles postings and texts into blocks of segments, and phrases into
batches. Blocks are cross joined with batches to form tiles, and each task intersects the bitmaps
and verifies the candidates locally.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from millrace.sizing import row_count

GRAM_LENGTH = 3
SEGMENT_RECORDS = 64
# A phrase's more frequent n-grams would prune few extra candidates, and all are verified anyway.
RAREST_GRAMS = 8
# Size of a task's working set: segments per block, and approximate lookup n-grams per batch.
BLOCK_SEGMENTS = 64
BATCH_GRAMS = 400_000
_PHRASES_PER_STEP = 256


def postings(records: DataFrame, *text_columns: str) -> DataFrame:
    """Build a ``bits`` bitmap of ``record_id`` per ``pub_year``, ``gram`` and ``segment``."""
    grams = F.array_distinct(
        F.concat(
            *(_extract_ngrams(F.coalesce(name, F.lit("")), 1) for name in text_columns)
        )
    )
    entries = records.select(
        "pub_year",
        F.explode(grams).alias("gram"),
        F.expr(f"record_id div {SEGMENT_RECORDS}").alias("segment"),
        F.expr(f"shiftleft(1L, int(record_id % {SEGMENT_RECORDS}))").alias("bit"),
    )
    return entries.groupBy("pub_year", "gram", "segment").agg(
        F.bit_or("bit").alias("bits")
    )


def count_ngrams(posting_lists: DataFrame) -> DataFrame:
    """Count the ``records`` that contain each n-gram, per year."""
    return posting_lists.groupBy("pub_year", "gram").agg(
        F.sum(F.bit_count("bits")).alias("records")
    )


def select_lookup_ngrams(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Select the n-grams to look up for each distinct ``phrase``, and the number ``needed``.

    A match must contain all of the phrase's rarest trigrams. If the phrase is shorter than a
    trigram, ``needed`` is null and a match may contain any n-gram with the phrase as its prefix.
    """
    is_short = F.length("phrase") < GRAM_LENGTH
    phrase_grams = F.when(is_short, F.array("phrase")).otherwise(
        _extract_ngrams(F.col("phrase"), GRAM_LENGTH)
    )
    terms = phrases.withColumn("terms", F.array_distinct(phrase_grams)).select(
        "phrase",
        F.when(~is_short, F.least(F.size("terms"), F.lit(RAREST_GRAMS))).alias(
            "needed"
        ),
        F.explode("terms").alias("term"),
    )
    prefixes = F.array(
        *(F.substring("gram", 1, length + 1) for length in range(GRAM_LENGTH))
    )
    prefix_lookup = counts.select(
        "gram", "records", F.explode(F.array_distinct(prefixes)).alias("term")
    )
    frequency_window = Window.partitionBy("phrase").orderBy(
        F.asc_nulls_first("records"), "gram"
    )
    return (
        terms.join(prefix_lookup, "term", "left")
        .withColumn("place", F.row_number().over(frequency_window))
        .withColumn("can_match", F.first("gram").over(frequency_window).isNotNull())
        .filter("can_match AND (needed IS NULL OR place <= needed)")
        .select("phrase", "needed", "gram")
    )


def find_candidate_records(grams: DataFrame, posting_lists: DataFrame) -> DataFrame:
    """Return each distinct ``record_id`` matching any phrase's ``select_lookup_ngrams`` output."""
    find_candidates = _make_candidate_finder()

    def find_record_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in (row for batch in batches for row in batch.to_struct_array()):
            candidate_ids = np.empty(0, np.int64)
            for _, _, record_ids in find_candidates(tile):
                candidate_ids = np.union1d(candidate_ids, record_ids)
            yield pa.record_batch({"record_id": candidate_ids})

    empty_records = posting_lists.sparkSession.range(0).toDF("record_id")
    return (
        _build_tiles(grams, posting_lists, empty_records)
        .mapInArrow(find_record_ids, "record_id long")
        .distinct()
    )


def verify_candidates(
    grams: DataFrame, posting_lists: DataFrame, records: DataFrame, *text_columns: str
) -> DataFrame:
    """Return each ``phrase`` with the ``pmid`` of every candidate among the given records.

    Candidates match the phrase's n-grams from ``select_lookup_ngrams``. For each text column,
    ``in_<column>`` indicates whether it actually contains the phrase.
    """
    find_candidates = _make_candidate_finder()

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in (row for batch in batches for row in batch.to_struct_array()):
            block_records = tile["records"].values
            texts_by_column = {
                name: block_records.field(name).fill_null("").to_pylist()
                for name in text_columns
            }
            for phrases, phrase_indices, record_ids in find_candidates(tile):
                rows = (
                    pc.index_in(record_ids, block_records.field("record_id"))
                    .fill_null(-1)
                    .to_numpy()
                )
                phrase_indices = phrase_indices[rows >= 0]
                rows = rows[rows >= 0]
                result = {
                    "phrase": phrases.take(phrase_indices),
                    "pmid": block_records.field("pmid").take(rows),
                }
                phrase_list = phrases.to_pylist()
                for name, values in texts_by_column.items():
                    pairs = zip(phrase_indices.tolist(), rows.tolist())
                    matches = [
                        phrase_list[phrase_index] in values[row]
                        for phrase_index, row in pairs
                    ]
                    result[f"in_{name}"] = pa.array(matches, pa.bool_())
                yield pa.record_batch(result)

    schema = ", ".join(
        ["phrase string, pmid string", *(f"in_{name} boolean" for name in text_columns)]
    )
    tiles = _build_tiles(
        grams, posting_lists, records.select("record_id", "pmid", *text_columns)
    )
    return tiles.mapInArrow(verify_partition, schema)


def _build_tiles(
    grams: DataFrame, posting_lists: DataFrame, records: DataFrame
) -> DataFrame:
    """Build one row per block and batch, with ``postings``, ``records`` and ``phrases`` arrays."""
    batch_count = max(1, math.ceil(row_count(grams) / BATCH_GRAMS))
    batches = (
        grams.groupBy("phrase", F.isnull("needed").alias("is_short"))
        .agg(F.collect_list("gram").alias("grams"))
        .withColumn("batch", F.pmod(F.hash("phrase"), F.lit(batch_count)))
        .repartitionById(batch_count, "batch")
        .groupBy("batch")
        .agg(F.collect_list(F.struct("phrase", "is_short", "grams")).alias("phrases"))
    )
    # Each task keeps its partition's single phrase batch in memory and streams the blocks.
    return _build_blocks(posting_lists, records).crossJoin(
        batches.drop("batch").hint("shuffle_replicate_nl")
    )


def _build_blocks(posting_lists: DataFrame, records: DataFrame) -> DataFrame:
    """Build one row per block. Unlike ``collect_list``, this holds only one block in memory."""
    posting_lists = posting_lists.selectExpr(
        "gram", "segment", "bits", f"segment div {BLOCK_SEGMENTS} AS block"
    )
    records = records.selectExpr(
        "*", f"record_id div {BLOCK_SEGMENTS * SEGMENT_RECORDS} AS block"
    )
    schema = (
        StructType()
        .add("postings", ArrayType(posting_lists.schema.toNullable()))
        .add("records", ArrayType(records.schema.toNullable()))
    )

    def to_struct_list(table: pa.Table) -> pa.ListArray:
        columns = [column.combine_chunks() for column in table.columns]
        values = pa.StructArray.from_arrays(columns, table.column_names)
        return pa.ListArray.from_arrays([0, len(table)], values)

    def pack_block(left: pa.Table, right: pa.Table) -> pa.Table:
        return pa.table(
            {"postings": to_struct_list(left), "records": to_struct_list(right)}
        )

    return (
        posting_lists.groupBy("block")
        .cogroup(records.groupBy("block"))
        .applyInArrow(pack_block, schema)
    )


def _make_candidate_finder() -> Callable[[pa.StructScalar], Iterator[tuple]]:
    """Return a function that finds a tile's candidate records.

    It yields chunks of phrases, along with each candidate's phrase index within the chunk and its
    record ID. The function is nested so executors don't need to import this package.
    """

    def find_candidates(tile: pa.StructScalar) -> Iterator[tuple]:
        posting_lists = tile["postings"].values
        batch = tile["phrases"].values
        posting_lists = posting_lists.filter(
            pc.is_in(posting_lists.field("gram"), batch.field("grams").flatten())
        )
        if not len(posting_lists):
            return
        encoded_grams = posting_lists.field("gram").dictionary_encode()
        blocks, segment_offsets = np.divmod(
            posting_lists.field("segment").to_numpy(), BLOCK_SEGMENTS
        )
        # The last row is an all-zero sentinel for n-grams that don't occur in this block.
        bitmaps = np.zeros(
            (len(encoded_grams.dictionary) + 1, segment_offsets.max() + 1), "<i8"
        )
        bitmaps[encoded_grams.indices.to_numpy(), segment_offsets] = (
            posting_lists.field("bits").to_numpy()
        )
        for is_short, bitwise_op in ((True, np.bitwise_or), (False, np.bitwise_and)):
            phrase_group = batch.filter(pc.equal(batch.field("is_short"), is_short))
            phrases = phrase_group.field("phrase")
            grams = phrase_group.field("grams")
            rows = (
                pc.index_in(grams.values, encoded_grams.dictionary)
                .fill_null(-1)
                .to_numpy()
            )
            offsets = grams.offsets.to_numpy()
            for start in range(0, len(phrases), _PHRASES_PER_STEP):
                bounds = offsets[start : start + _PHRASES_PER_STEP + 1]
                bits = bitwise_op.reduceat(
                    bitmaps[rows[bounds[0] : bounds[-1]]], bounds[:-1] - bounds[0]
                )
                phrase_indices, segments = np.nonzero(bits)
                flags = np.unpackbits(
                    bits[phrase_indices, segments].view(np.uint8), bitorder="little"
                )
                word_indices, bit_offsets = np.divmod(
                    np.flatnonzero(flags.view(bool)), SEGMENT_RECORDS
                )
                record_ids = (
                    blocks[0] * BLOCK_SEGMENTS + segments[word_indices]
                ) * SEGMENT_RECORDS + bit_offsets
                yield phrases.slice(start, _PHRASES_PER_STEP), phrase_indices[
                    word_indices
                ], record_ids

    return find_candidates


def _extract_ngrams(text: Column, min_length: int) -> Column:
    return F.regexp_extract_all(
        text, F.lit(f"(?s)(?=(.{{{min_length},{GRAM_LENGTH}}}))."), 1
    )
