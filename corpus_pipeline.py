"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the input table directory. Every stage
except the last returns a DataFrame of documents. To run the full pipeline::

    spark-submit corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import build_session
from millrace.llm import language, line_quality, mixing, packing, text_duplicates
from millrace.llm.queries import cyclic_mix, is_held_out, read_corpus_table
from millrace.llm.tokens import Encoder
from millrace.scratch import shared_root, short_lived_results
from millrace.session import temporary_settings
from millrace.sizing import ensure_parallelism
from millrace.sources.folders import TemporaryFolder
from millrace.sources.tables import write_and_read_back

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 2 MB for the session, unless a size is already configured.

    Spark defaults to 64 MB, and executors hold several copies of each batch off-heap.
    """
    spark.conf.set(_ARROW_BATCH_BYTES, _get_arrow_batch_bytes(spark))


def keep_content(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that are too short, too repetitive or mostly boilerplate.

    Null and empty texts are dropped, and long texts are scored without truncation. Lines with tied
    scores count as content. Duplicate rows are all kept or all dropped. Other columns pass through
    unchanged, regardless of their names or null values. Empty input produces empty output.
    """
    configure_arrow_batch_size(spark)
    model = line_quality.train_line_model(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return (
        line_quality.with_line_quality(_wrap_row_in_struct(docs), model)
        .filter("kept")
        .select("row.*")
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents whose language can't be identified with confidence.

    Texts are dropped if they are null, empty, contain no letters or tie between two languages. Long
    texts are classified without truncation. Rows with a null id or ``lang`` are classified but
    excluded from training. Duplicate rows are all kept or all dropped. Other columns pass through
    unchanged. Empty input produces empty output.
    """
    configure_arrow_batch_size(spark)
    model = language.train_language_model(docs.filter(~is_held_out()))
    return (
        language.with_language(_wrap_row_in_struct(docs), model)
        .filter("accepted")
        .select("row.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id (nulls last) in each near-duplicate cluster.

    Ties on id are broken by the smallest text, and identical rows are reduced to one. Null and
    empty texts never match another document, and long texts are compared without truncation. Other
    columns pass through unchanged. Empty input produces empty output.
    """
    configure_arrow_batch_size(spark)
    return text_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so each source reaches its target share of the word count.

    Null and empty texts have no words and are dropped, and long texts are counted in full. Null is
    treated as a regular id or source value. Duplicate rows get the same number of copies, and a
    final half copy is rounded up. Other columns pass through unchanged. Empty input produces empty
    output.
    """
    return mixing.apply_mix(docs, cyclic_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into segments of 1,024-token sequences, with token ids and a checksum.

    A null or empty text becomes a single end token, and long texts span multiple sequences. Every
    row is packed, including duplicates and rows with a null id. Ties in curve order are broken by
    id. Other columns are ignored. Empty input produces no segments.
    """
    configure_arrow_batch_size(spark)
    return packing.pack_documents(docs, Encoder(spark)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("quality_rules", keep_content),
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table.

    Each stage's output is written to the shared scratch directory and read back. Once it is
    written, the stage's intermediate tables and the previous stage's output are deleted. The
    session configuration is restored afterwards.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_folder = None
    arrow_conf = {_ARROW_BATCH_BYTES: _get_arrow_batch_bytes(spark)}
    for name, stage in STAGES:
        folder = TemporaryFolder(spark, shared_root(spark))
        with short_lived_results(), temporary_settings(spark, arrow_conf):
            docs = write_and_read_back(
                stage(spark, docs, sf_dir), f"{folder.path}/{name}"
            )
        if previous_folder is not None:
            previous_folder.remove()
        previous_folder = folder
    return docs


def _get_arrow_batch_bytes(spark: SparkSession) -> str:
    return spark.conf.get(_ARROW_BATCH_BYTES, "2m")


def _wrap_row_in_struct(docs: DataFrame) -> DataFrame:
    """Select ``text`` plus the full row as a struct, so filters can't overwrite input columns."""
    return ensure_parallelism(docs).select("text", F.struct("*").alias("row"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    arguments = parser.parse_args()
    pieces = run(build_session("corpus-pipeline"), arguments.tables)
    packing.assemble_sequences(pieces).write.parquet(arguments.output)
