"""Jobs that export citations to JSON and SQL, and merge them into a stored table.

An export writes to a new ``output`` folder, using these subfolders as needed:

* ``records``: full records as JSON array files.
* ``keywords``: ids and keywords, as JSON array files or as a Parquet table.
* ``sql``: ``INSERT`` statements.
* ``quarantine``: rejected input, as Parquet.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.citations import exports, records, suggestion, topics
from millrace.operators.citations.records import RECORD_ORDER
from millrace.operators.citations.search import search
from millrace.operators.ordering import get_latest_rows
from millrace.operators.profiling import compute_checksum
from millrace.operators.skew import lookup_join
from millrace.scratch import materialize
from millrace.sizing import row_count
from millrace.sources.folders import Folder
from millrace.sources.json_arrays import MalformedArrayError, split_arrays
from millrace.sources.stored_table import StoredTable
from millrace.sources.tables import write_and_read_back
from millrace.sources.text_files import (
    read_json_arrays,
    write_json_arrays,
    write_sql_script,
)

log = logging.getLogger(__name__)

RECORD_ORDER_SCHEMA = "fetched_at timestamp_ntz, fetch_id bigint, record_no bigint"


class ExportMismatchError(RuntimeError):
    """The keyword files don't match the ids and keywords of the full records."""


class JsonExport(NamedTuple):
    """The full and keyword-only JSON exports, read back from storage."""

    full: DataFrame
    keywords: DataFrame


class SearchExport(NamedTuple):
    """The number of matching publications, and each one's row in the SQL script."""

    hit_count: int
    rows: DataFrame


def export_json(fetches: DataFrame, output: str) -> JsonExport:
    """Export every record that has an id to JSON, both in full and as id and keywords only."""
    raw_records = materialize(records.split_records(fetches))
    records.without_id(raw_records).write.parquet(f"{output}/quarantine")
    return _write_json(raw_records.filter(F.isnotnull("pmid")), output)


def export_search(
    fetches: DataFrame, phrase: str, year: int, output: str
) -> SearchExport:
    """Search by phrase and year, then export the hits as JSON and their keywords as SQL."""
    hits, rejected = search(records.split_records(fetches), phrase, year)
    rejected.write.parquet(f"{output}/quarantine")
    exported = _write_json(hits, output).keywords
    keywords = exported.select(
        F.col("PMID").alias("pmid"), *exports.keyword_list_columns("OT")
    )
    literals = exports.with_row_literals(keywords, ["pmid"])
    write_sql_script(exports.build_insert_statements(literals), f"{output}/sql")
    hit_count = exported.count()
    log.info("%d publications of %d contain %r.", hit_count, year, phrase)
    return SearchExport(
        hit_count, literals.select("pmid", "batch_no", "keyword_count", "value_sql")
    )


def load_keyword_table(files: DataFrame, output: str) -> DataFrame:
    """Normalize JSON keyword exports into a Parquet table, and read it back."""
    return write_and_read_back(_clean_exports(files, output), f"{output}/keywords")


def load_single_export(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Load one JSON array file of any size into a table with a row per citation keyword.

    A file that isn't a single complete array is rejected before anything is written.
    """
    arrays = split_arrays(spark, path)
    if row_count(arrays.files) != 1:
        raise MalformedArrayError(f"{path} is not one file that holds a JSON array.")
    return write_and_read_back(
        exports.explode_keywords(arrays.complete_elements()), f"{output}/keywords"
    )


def export_keyword_sql(files: DataFrame, output: str) -> DataFrame:
    """Convert JSON keyword exports to a SQL script, and return its statements."""
    literals = exports.with_row_literals(
        _clean_exports(files, output), ["file_id", "record_no"]
    )
    statements = materialize(exports.build_insert_statements(literals))
    write_sql_script(statements, f"{output}/sql")
    return statements


def open_quarantine(spark: SparkSession, path: str) -> StoredTable:
    """Open the quarantine table for records without an id."""
    schema = "fetch_id bigint, record_no bigint, record string"
    return StoredTable(spark, path, schema, ["fetch_id", "record_no"])


def merge_fetches(fetches: DataFrame, location: str) -> DataFrame:
    """Upsert responses into the citation table under ``location``, and return the full table.

    A side table counts each id's occurrences per response. ``times_fetched`` is summed from it
    rather than incremented, so duplicate or out-of-order responses and retries are safe.
    """
    spark = fetches.sparkSession
    citations = StoredTable(
        spark,
        f"{location}/citations",
        f"pmid string, {RECORD_ORDER_SCHEMA}, "
        "pub_year int, title string, keyword_count bigint, times_fetched bigint",
        ["pmid"],
    )
    fetch_counts = StoredTable(
        spark,
        f"{location}/sightings",
        "pmid string, fetch_id bigint, count bigint",
        ["pmid", "fetch_id"],
    )
    keyword_count = F.size(records.keywords()).cast("long").alias("keyword_count")
    incoming, rejected = records.parse_records(
        records.split_records(fetches),
        records.pub_year(),
        records.title(),
        keyword_count,
    )
    open_quarantine(spark, f"{location}/quarantine").append_missing(rejected)
    fetch_counts.append_missing(incoming.groupBy("pmid", "fetch_id").count())
    incoming_ids = incoming.select("pmid").distinct()
    totals = (
        lookup_join(fetch_counts.read(), incoming_ids, ["pmid"], "left_semi")
        .groupBy("pmid")
        .agg(F.sum("count").alias("times_fetched"))
    )
    existing = citations.read_for(incoming_ids).join(incoming_ids, "pmid", "left_semi")
    latest = get_latest_rows(
        incoming.unionByName(existing.drop("times_fetched")), ["pmid"], RECORD_ORDER
    )
    citations.upsert(latest.join(totals, "pmid"))
    return citations.read()


def train_keyword_suggestion(fetches: DataFrame, output: str) -> DataFrame:
    """Train the keyword suggestion model, and score the held-out publications.

    Writes the ``rules`` and the held-out accuracy, ``evaluation.json``, to a new folder.
    """
    spark = fetches.sparkSession
    examples = materialize(suggestion.build_examples(records.split_records(fetches)))
    suggestion.learn_rules(examples.filter("is_training")).write.parquet(
        f"{output}/rules"
    )
    rules = load_suggestion_rules(spark, output)
    scored = materialize(suggestion.score(examples.filter("NOT is_training"), rules))
    evaluation = suggestion.accuracy(scored).asDict()
    Folder(spark, output).publish_json("evaluation.json", evaluation)
    log.info("Keyword suggestions on held-out publications: %s", evaluation)
    return scored


def load_suggestion_rules(spark: SparkSession, path: str) -> DataFrame:
    """Load the rules saved by ``train_keyword_suggestion`` for ``suggestion.suggest_keywords``."""
    return spark.read.schema(suggestion.RULE_SCHEMA).parquet(f"{path}/rules")


def model_topics(fetches: DataFrame, output: str, topic_count: int = 8) -> DataFrame:
    """Fit topics to all publications, save the ``model`` in a new folder, and return topic mixtures."""
    publications = topics.tokenize_publications(records.split_records(fetches))
    return topics.discover_topics(
        publications, topic_count, model_folder=f"{output}/model"
    )


def _clean_exports(files: DataFrame, output: str) -> DataFrame:
    keywords, rejected = exports.normalize_keywords(files)
    rejected.write.parquet(f"{output}/quarantine")
    return keywords


def _write_json(valid_records: DataFrame, output: str) -> JsonExport:
    def write_and_reload(rows: DataFrame, name: str) -> DataFrame:
        write_json_arrays(rows, f"{output}/{name}")
        return read_json_arrays(rows.sparkSession, f"{output}/{name}", rows.schema)

    full_records = write_and_reload(
        records.build_full_records(valid_records), "records"
    )
    expected = materialize(records.to_keyword_records(full_records))
    keywords = write_and_reload(expected, "keywords")
    if compute_checksum(keywords) != compute_checksum(expected):
        raise ExportMismatchError(f"The two sets of JSON files in {output} differ.")
    return JsonExport(full_records, keywords)
