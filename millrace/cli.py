"""Run the library's queries and jobs from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.jobs import (
    citations,
    graphs,
    measurements,
    order_changes,
    order_loads,
    vault,
    vault_database,
)
from millrace.jobs.citation_index import CitationIndex
from millrace.jobs.clustered_orders import ClusteredOrders
from millrace.jobs.vault_shards import DEFAULT_SHARDS, ShardedVault
from millrace.operators.citations import records
from millrace.operators.measurements.series import get_weight_readings
from millrace.plans import all_queries
from millrace.session import build_session
from millrace.sources import statistics
from millrace.sources.catalog import Database
from millrace.sources.jdbc import Connection
from millrace.sources.stored_table import StoredTable
from millrace.sources.tables import (
    read_table,
    read_tables,
    table_path,
    write_and_read_back,
)
from millrace.sources.text_files import read_keyword_files, read_medline_files

_OPTION_TYPES = {int: int, int | None: int, date: date.fromisoformat}


def list_queries(spark: SparkSession) -> None:
    """List the predefined queries."""
    for name, query_func in all_queries().items():
        print(f"{name:34}{_get_docstring_summary(query_func)}")


def query(
    spark: SparkSession,
    name: str,
    *,
    data: str,
    output: str | None = None,
    param: Sequence[str] = (),
) -> DataFrame | None:
    """Run a predefined query and write the result as Parquet, or show its first rows."""
    query_func = all_queries().get(name)
    if query_func is None:
        raise SystemExit(f"There is no query {name!r}; see list-queries.")
    result = query_func(spark, data, **_parse_query_parameters(query_func, param))
    if output is None:
        return result
    result.write.parquet(output)
    return None


def refresh_mart(spark: SparkSession, *, data: str, mart: str) -> DataFrame:
    """Append readings that are not yet in the data mart."""
    table = measurements.open_mart(spark, mart).start_from(
        table_path(data, "dm_measurements")
    )
    added = measurements.refresh_mart(
        table, *read_tables(spark, data, "measurement", "concept")
    )
    return added.groupBy("concept_name").count()


def train_forecast(spark: SparkSession, *, data: str, output: str) -> None:
    """Train and save the weight forecasting model."""
    weights = get_weight_readings(*read_tables(spark, data, "measurement", "concept"))
    measurements.train_forecast(weights, output)


def load_orders(
    spark: SparkSession,
    *,
    database: str,
    location: str | None = None,
    count: int = order_loads.DEFAULT_ORDER_COUNT,
) -> DataFrame:
    """Load synthetic orders into a new typed table in a catalog database."""
    return order_loads.load_generated_orders(Database(spark, database, location), count)


def database_footprint(spark: SparkSession, *, tables: str | None = None) -> DataFrame:
    """Analyze the current database's tables, or a comma-separated subset, and report sizes."""
    return Database(spark).footprint(None if tables is None else tables.split(","))


def analyze_table(
    spark: SparkSession, *, table: str, bins: int = statistics.DEFAULT_BINS
) -> DataFrame:
    """Store histograms of a catalog table's numeric and date columns for query planning."""
    statistics.analyze_columns(spark, table, bins)
    return statistics.read_histograms(spark, table)


def cluster_orders(spark: SparkSession, *, data: str, location: str) -> None:
    """Write orders clustered for lookups by id, by customer and date range, and by status."""
    ClusteredOrders.store(read_table(spark, data, "order_ledger"), location)


def find_orders(
    spark: SparkSession,
    *,
    location: str,
    order_id: int | None = None,
    customer_id: int | None = None,
    first_day: date = date.min,
    last_day: date = date.max,
    status: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Run a lookup against the clustered orders and report the number of rows scanned."""
    if [order_id, customer_id, status].count(None) != 2:
        raise SystemExit("Give one of --order-id, --customer-id and --status.")
    clustered = ClusteredOrders(spark, location)
    if customer_id is not None:
        result = clustered.by_customer_dates(customer_id, first_day, last_day)
    else:
        result = (
            clustered.by_order(order_id)
            if status is None
            else clustered.by_status(status)
        )
    print(statistics.collect_scan_metrics(result))
    return result if output is None else write_and_read_back(result, output)


def insert_orders(
    spark: SparkSession, *, data: str, orders: str, refusals: str, strict: bool = False
) -> DataFrame:
    """Insert new orders from the feed into the stored table without overwriting existing rows."""
    inputs = _load_order_inputs(spark, data, orders, refusals)
    return order_changes.insert_new_orders(*inputs, strict).groupBy("outcome").count()


def merge_orders(
    spark: SparkSession, *, data: str, orders: str, refusals: str
) -> DataFrame:
    """Upsert the latest valid version of each order into the stored table."""
    origins = order_changes.merge_feed(
        *_load_order_inputs(spark, data, orders, refusals)
    )
    return origins.groupBy("origin").count()


def export_orders(
    spark: SparkSession, *, data: str, url: str, user: str, password_file: str
) -> None:
    """Recreate the orders table in a relational database."""
    connection = Connection.with_password_file(url, user, password_file)
    order_loads.export_orders(read_table(spark, data, "order_ledger"), connection)


def parse_citations(
    spark: SparkSession,
    *,
    output: str,
    data: str | None = None,
    files: str | None = None,
) -> None:
    """Write one Parquet row per citation field, from the table or a directory of text files."""
    records.explode_fields(
        records.split_records(_read_fetches(spark, data, files))
    ).write.parquet(output)


def export_citations(
    spark: SparkSession,
    *,
    output: str,
    data: str | None = None,
    files: str | None = None,
) -> None:
    """Export all citation records, plus a keywords-only extract, as JSON files."""
    citations.export_json(_read_fetches(spark, data, files), output)


def search_citations(
    spark: SparkSession,
    *,
    phrase: str,
    year: int,
    output: str,
    data: str | None = None,
    files: str | None = None,
) -> None:
    """Search citations and write the hits as JSON files and a SQL script."""
    citations.export_search(_read_fetches(spark, data, files), phrase, year, output)


def index_citations(
    spark: SparkSession,
    *,
    index: str,
    data: str | None = None,
    files: str | None = None,
) -> None:
    """Build a search index over the titles and abstracts of all publications."""
    CitationIndex.build(_read_fetches(spark, data, files), index)


def refresh_index(
    spark: SparkSession,
    *,
    index: str,
    data: str | None = None,
    files: str | None = None,
) -> DataFrame:
    """Incrementally update a search index with new and revised publications."""
    outcomes = CitationIndex(spark, index).refresh(_read_fetches(spark, data, files))
    return outcomes.groupBy("outcome").count()


def compact_index(spark: SparkSession, *, index: str) -> None:
    """Compact a search index by merging the batches added by incremental refreshes."""
    CitationIndex(spark, index).compact()


def search_index(
    spark: SparkSession, *, index: str, phrases: str, year: int, output: str
) -> DataFrame:
    """Search an index for the phrases in a text file (one per line) and write hits and counts."""
    results = CitationIndex(spark, index).search(
        spark.read.text(phrases).toDF("phrase"), year
    )
    results.hits.write.parquet(f"{output}/hits")
    return write_and_read_back(results.counts, f"{output}/counts")


def load_keyword_export(spark: SparkSession, *, file: str, output: str) -> None:
    """Load a single JSON array file of any size into a table with one row per citation keyword."""
    citations.load_single_export(spark, file, output)


def merge_citations(
    spark: SparkSession,
    *,
    location: str,
    data: str | None = None,
    files: str | None = None,
) -> None:
    """Upsert fetched citations into the stored table, keeping the latest record per publication."""
    citations.merge_fetches(_read_fetches(spark, data, files), location)


def keywords_to_sql(
    spark: SparkSession,
    *,
    output: str,
    data: str | None = None,
    files: str | None = None,
) -> None:
    """Convert JSON keyword exports, from the table or a directory of files, to a SQL script."""
    exports = _read_table_or_files(
        spark, "keyword_files", data, files, read_keyword_files
    )
    citations.export_keyword_sql(exports, output)


def import_vault(spark: SparkSession, *, data: str, keys: str, documents: str) -> None:
    """Initialize a vault from existing key and document tables."""
    vault.Vault.at(spark, keys, documents).start_from(data)


def add_documents(
    spark: SparkSession, *, data: str, keys: str, documents: str, report: str
) -> DataFrame:
    """Finish any interrupted adds, then encrypt the inbox's new documents into the vault."""
    store = vault.Vault.at(spark, keys, documents)
    inbox = read_table(spark, data, "doc_inbox")
    report_table = vault.open_report(spark, report)
    vault.resume_interrupted_adds(store, inbox, report_table)
    vault.add_documents(store, inbox, report_table)
    return (
        report_table.read()
        .join(inbox, "submission_id", "left_semi")
        .groupBy("outcome")
        .count()
    )


def get_documents(
    spark: SparkSession, *, ids: str, keys: str, documents: str, output: str
) -> None:
    """Decrypt the documents listed in a text file (one id per line) to JSON Lines."""
    requested_ids = spark.read.text(ids).toDF("doc_id")
    vault.get_documents(
        vault.Vault.at(spark, keys, documents), requested_ids
    ).write.json(output)


def decrypt_documents(
    spark: SparkSession, *, keys: str, documents: str, location: str
) -> DataFrame:
    """Decrypt the entire vault into queryable tables."""
    tables = vault.materialize_decrypted(
        *vault.Vault.at(spark, keys, documents).read(), location
    )
    return tables.skipped.groupBy("reason").count()


def rotate_keys(
    spark: SparkSession, *, keys: str, documents: str, new_keys: str, new_documents: str
) -> None:
    """Copy the vault to new tables, re-encrypting each readable document with a new key."""
    target = vault.Vault.at(spark, new_keys, new_documents)
    vault.rotate_keys(*vault.Vault.at(spark, keys, documents).read(), target)


def purge_documents(
    spark: SparkSession,
    *,
    cutoff: str,
    keys: str,
    documents: str,
    new_keys: str,
    new_documents: str,
    report: str,
) -> DataFrame:
    """Copy the vault, omit documents encrypted before an ISO timestamp, and report on each id."""
    source = vault.Vault.at(spark, keys, documents)
    target = vault.Vault.at(spark, new_keys, new_documents)
    outcomes = vault.purge_documents(
        *source.read(), datetime.fromisoformat(cutoff), target
    )
    saved_report = StoredTable(spark, report, outcomes.schema.toDDL()).replace(outcomes)
    return saved_report.groupBy("outcome", "key_survives").count()


def shard_vault(
    spark: SparkSession,
    *,
    keys: str,
    documents: str,
    new_keys: str,
    new_documents: str,
    shards: int = DEFAULT_SHARDS,
) -> None:
    """Copy the vault into co-partitioned shards that can be decrypted independently."""
    tables = vault.Vault.at(spark, keys, documents).read()
    ShardedVault.store(*tables, new_keys, new_documents, shards)


def verify_shards(
    spark: SparkSession, *, keys: str, documents: str, shard: int | None = None
) -> DataFrame:
    """Decrypt one or all shards in memory, and count ids and decrypted documents per shard."""
    decrypted = ShardedVault(spark, keys, documents).decrypt(shard)
    counts = F.count("*").alias("ids"), F.count("text").alias("opened")
    return decrypted.groupBy("shard_no").agg(*counts).orderBy("shard_no")


def add_to_database(
    spark: SparkSession,
    *,
    data: str,
    url: str,
    user: str,
    password_file: str,
    report: str,
) -> DataFrame:
    """Encrypt the inbox's new documents into the store in a relational database."""
    connection = Connection.with_password_file(url, user, password_file)
    outcomes = vault_database.add_documents(
        read_table(spark, data, "doc_inbox"), connection
    )
    vault.open_report(spark, report).append_missing(outcomes)
    return outcomes.groupBy("outcome").count()


def get_from_database(
    spark: SparkSession,
    *,
    ids: str,
    url: str,
    user: str,
    password_file: str,
    output: str,
) -> None:
    """Decrypt the database documents listed in a text file (one id per line) to JSON Lines."""
    connection = Connection.with_password_file(url, user, password_file)
    requested_ids = spark.read.text(ids).toDF("doc_id")
    vault_database.get_documents(spark, connection, requested_ids).write.json(output)


def export_vault(
    spark: SparkSession,
    *,
    keys: str,
    documents: str,
    url: str,
    user: str,
    password_file: str,
) -> None:
    """Upsert the vault's new and changed keys and documents into a relational database."""
    connection = Connection.with_password_file(url, user, password_file)
    vault_database.export_to_database(
        *vault.Vault.at(spark, keys, documents).read(), connection
    )


def rotate_database_keys(
    spark: SparkSession,
    *,
    url: str,
    user: str,
    password_file: str,
    report: str,
    sealed_before: str | None = None,
) -> DataFrame:
    """Rotate keys for all database documents, or only those encrypted before an ISO timestamp."""
    connection = Connection.with_password_file(url, user, password_file)
    cutoff = None if sealed_before is None else datetime.fromisoformat(sealed_before)
    outcomes = vault_database.rotate_keys(spark, connection, cutoff)
    saved_report = StoredTable(spark, report, "doc_id string, outcome string").replace(
        outcomes
    )
    return saved_report.groupBy("outcome").count()


def decrypt_database(
    spark: SparkSession, *, url: str, user: str, password_file: str, report: str
) -> DataFrame:
    """Decrypt a database vault into tables in the same database, and report skipped ids."""
    connection = Connection.with_password_file(url, user, password_file)
    skipped = vault_database.decrypt_database(spark, connection).skipped
    saved_report = StoredTable(spark, report, "doc_id string, reason string").replace(
        skipped
    )
    return saved_report.groupBy("reason").count()


def classify_maps(spark: SparkSession, *, data: str, output: str) -> None:
    """Write each node's degree and each map's Eulerian classification."""
    classifications = graphs.classify_maps(
        *read_tables(spark, data, "bridges", "landmasses"), output
    )
    classifications.write.parquet(f"{output}/verdicts")


COMMANDS = (
    list_queries,
    query,
    refresh_mart,
    train_forecast,
    load_orders,
    database_footprint,
    analyze_table,
    cluster_orders,
    find_orders,
    insert_orders,
    merge_orders,
    export_orders,
    parse_citations,
    export_citations,
    search_citations,
    index_citations,
    refresh_index,
    compact_index,
    search_index,
    load_keyword_export,
    merge_citations,
    keywords_to_sql,
    import_vault,
    add_documents,
    get_documents,
    decrypt_documents,
    rotate_keys,
    purge_documents,
    shard_vault,
    verify_shards,
    add_to_database,
    get_from_database,
    export_vault,
    rotate_database_keys,
    decrypt_database,
    classify_maps,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one of ``COMMANDS``."""
    run_command(build_parser("millrace", __doc__, COMMANDS), argv)


def run_command(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> None:
    """Run the selected command and, if it returns a DataFrame, show the first rows."""
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("millrace").setLevel(logging.INFO)
    result = options.pop("command")(build_session(), **options)
    if result is not None:
        result.show(truncate=60)


def build_parser(
    program: str, description: str, commands: Sequence[Callable]
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per command and one option per keyword-only parameter."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command in commands:
        name = command.__name__.replace("_", "-")
        summary = _get_docstring_summary(command)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            flag = f"--{parameter.name.replace('_', '-')}"
            if parameter.kind is not parameter.KEYWORD_ONLY:
                subparser.add_argument(parameter.name)
            elif parameter.annotation is bool:
                subparser.add_argument(flag, action="store_true")
            elif parameter.default == ():
                subparser.add_argument(
                    flag, action="append", default=[], metavar="NAME=VALUE"
                )
            else:
                subparser.add_argument(
                    flag,
                    type=_OPTION_TYPES.get(parameter.annotation, str),
                    required=parameter.default is parameter.empty,
                    default=parameter.default,
                )
    return parser


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _parse_query_parameters(
    query_func: Callable, assignments: Sequence[str]
) -> dict[str, object]:
    """Parse ``NAME=VALUE`` strings, inferring each type from the parameter's default value."""
    converters = {
        int: int,
        float: float,
        bool: lambda text: text.lower() == "true",
        date: date.fromisoformat,
        datetime: datetime.fromisoformat,
        tuple: lambda text: text.split(","),
    }
    parameters = dict(list(inspect.signature(query_func).parameters.items())[2:])
    values = {}
    for assignment in assignments:
        name, _, raw_value = assignment.partition("=")
        if name not in parameters:
            raise SystemExit(
                f"The query has no parameter {name!r}; it has {list(parameters)}."
            )
        values[name] = converters.get(type(parameters[name].default), str)(raw_value)
    return values


def _load_order_inputs(
    spark: SparkSession, data: str, orders: str, refusals: str
) -> tuple[StoredTable, DataFrame, StoredTable]:
    return (
        order_changes.open_orders(spark, orders).start_from(
            table_path(data, "order_ledger")
        ),
        read_table(spark, data, "order_feed"),
        order_changes.open_rejected_messages(spark, refusals),
    )


def _read_fetches(
    spark: SparkSession, data: str | None, files: str | None
) -> DataFrame:
    return _read_table_or_files(
        spark, "citation_fetches", data, files, read_medline_files
    )


def _read_table_or_files(
    spark: SparkSession,
    table: str,
    data: str | None,
    files: str | None,
    read_files: Callable,
) -> DataFrame:
    if (data is None) == (files is None):
        raise SystemExit("Give either --data or --files.")
    return read_table(spark, data, table) if data else read_files(spark, files)
