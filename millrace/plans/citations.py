"""Citation and keyword queries. Exports are written to new shared scratch subdirectories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.jobs import citations as jobs
from millrace.jobs.citation_index import CitationIndex
from millrace.operators import words
from millrace.operators.citations import keywords, records, search
from millrace.scratch import new_folder
from millrace.sources.tables import read_table

PHRASE = "graph database"
YEAR = 2025


def medline_parse_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse MEDLINE records into one row per field, joining continuation lines."""
    return records.explode_fields(_read_records(spark, data_dir))


def citation_fetch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records, incomplete records and malformed lines in each response."""
    return records.audit_fetches(_read_fetches(spark, data_dir))


def citation_id_batches(
    spark: SparkSession, data_dir: str, size: int = records.BATCH_SIZE
) -> DataFrame:
    """Split all known PMIDs into consecutive batches for paginated requests."""
    return records.batch_ids(_read_records(spark, data_dir), size)


def citation_search_counts(
    spark: SparkSession, data_dir: str, phrase: str = PHRASE
) -> DataFrame:
    """Count the publications containing ``phrase`` per publication year."""
    return search.count_hits_per_year(_read_records(spark, data_dir), phrase)


def citation_search_to_sql(
    spark: SparkSession, data_dir: str, phrase: str = PHRASE, year: int = YEAR
) -> DataFrame:
    """Export search results to JSON, convert them to a SQL script and return its rows."""
    output_dir = new_folder(spark, "citation-search")
    return jobs.export_search(
        _read_fetches(spark, data_dir), phrase, year, output_dir
    ).rows


def citation_index_search(
    spark: SparkSession, data_dir: str, phrase: str = PHRASE, year: int = YEAR
) -> DataFrame:
    """Build a citation index and search one year for ``phrase`` and every author keyword."""
    index = CitationIndex.build(
        _read_fetches(spark, data_dir), new_folder(spark, "citation-index")
    )
    return index.search(
        index.keywords().union(spark.range(1).select(F.lit(phrase))), year
    ).hits


def citation_records_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export records to JSON and summarize each one as read back from the files."""
    export = jobs.export_json(
        _read_fetches(spark, data_dir), new_folder(spark, "citation-json")
    )
    fields = F.col("fields")
    return export.full.select(
        "fetch_id",
        "record_no",
        fields["PMID"][0].alias("pmid"),
        F.size(fields).cast("long").alias("tag_count"),
        fields["TI"][0].alias("title"),
        F.coalesce(F.to_json(fields["OT"]), F.lit("[]")).alias("keywords_json"),
    )


def citation_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all responses into the citation table and return its rows."""
    table = jobs.merge_fetches(
        _read_fetches(spark, data_dir), new_folder(spark, "citations")
    )
    return table.select(
        "pmid", "fetch_id", "pub_year", "title", "keyword_count", "times_fetched"
    )


def abstract_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's count and document frequency across all abstracts."""
    abstracts = records.get_latest_records(
        _read_records(spark, data_dir), records.abstract()
    )
    return words.count_words_and_lines(abstracts, "abstract", "citation_count")


def keyword_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the JSON keyword exports into a table of PMIDs and keyword lists."""
    files = read_table(spark, data_dir, "keyword_files")
    return jobs.load_keyword_table(files, new_folder(spark, "keywords"))


def keyword_json_to_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the JSON keyword exports to multi-row ``INSERT`` statements."""
    files = read_table(spark, data_dir, "keyword_files")
    return jobs.export_keyword_sql(files, new_folder(spark, "keyword-sql"))


def keyword_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each author keyword's yearly publication count and share of that year's total."""
    return keywords.compute_keyword_trends(_read_records(spark, data_dir))


def keyword_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the publications in which each pair of author keywords co-occurs."""
    latest_records = records.get_latest_records(
        _read_records(spark, data_dir), keywords.keyword_set()
    )
    return keywords.count_cooccurrences(latest_records)


def keyword_graph_components(
    spark: SparkSession, data_dir: str, min_shared: int = 2
) -> DataFrame:
    """Return each keyword's degree and connected component in the co-occurrence graph."""
    return keywords.find_keyword_components(_read_records(spark, data_dir), min_shared)


def citation_keyword_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and predict a keyword for each unlabeled or held-out publication."""
    output_dir = new_folder(spark, "keyword-model")
    return jobs.train_keyword_suggestion(_read_fetches(spark, data_dir), output_dir)


def citation_topics(
    spark: SparkSession, data_dir: str, topic_count: int = 8
) -> DataFrame:
    """Return each publication's topic distribution, with the top terms for each topic."""
    return jobs.model_topics(
        _read_fetches(spark, data_dir), new_folder(spark, "topics"), topic_count
    )


def _read_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "citation_fetches")


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.split_records(_read_fetches(spark, data_dir))
