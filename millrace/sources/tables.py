"""Schemas and batch and streaming readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

ORDER_SCHEMA = (
    "order_id bigint, customer_id bigint, order_date date, amount_cents bigint, "
    "status string, notes string"
)

# Declare only the columns the library uses. Amounts stored as 32-bit values are widened on read.
SCHEMAS = {
    "measurement": (
        "measurement_id bigint, person_id bigint, measurement_concept_id bigint, "
        "value_as_number double, measurement_date date, loaded_at timestamp_ntz"
    ),
    "dm_measurements": (
        "person_id bigint, concept_name string, value_as_number double, measurement_date date"
    ),
    "concept": "concept_id bigint, concept_name string",
    "order_ledger": ORDER_SCHEMA,
    "order_feed": (
        f"feed_id bigint, {ORDER_SCHEMA}, changed_at timestamp_ntz, received_at timestamp_ntz"
    ),
    "citation_fetches": "fetch_id bigint, fetched_at timestamp_ntz, medline string",
    "keyword_files": "file_id bigint, content string",
    "doc_inbox": "submission_id bigint, doc_id string, content string",
    "key_store": "doc_id string, doc_key binary",
    "sealed_documents": "doc_id string, content binary",
    "landmasses": "map_id bigint, landmass string",
    "bridges": "bridge_id bigint, map_id bigint, src string, dst string",
    "documents": "doc_id bigint, text string",
    "lineitem": "l_partkey bigint, l_quantity double, l_extendedprice double",
    "part": "p_partkey bigint, p_type string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder of files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid opening files for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read multiple tables and return them in the given order."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's files as a stream, oldest first."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # File streams require a folder or glob. Braces make a glob that also matches a single file.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))


def write_and_read_back(
    df: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. The folder must not already exist."""
    df.write.parquet(folder, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
