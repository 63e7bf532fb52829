"""Streaming ingestion of citation responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.jobs.citations import RECORD_ORDER_SCHEMA, open_quarantine
from millrace.operators.citations import records
from millrace.operators.ordering import filter_newer_rows
from millrace.sources.stored_table import ChangeId, StoredTable
from millrace.streaming.runner import StreamJob


def current_keywords(fetches: DataFrame, location: str) -> StreamJob:
    """Upsert each publication's latest keywords into ``keywords``; quarantine records with no ID."""
    spark = fetches.sparkSession
    schema = f"pmid string, {RECORD_ORDER_SCHEMA}, keywords_json string"
    table = StoredTable(spark, f"{location}/keywords", schema, ["pmid"])
    quarantine = open_quarantine(spark, f"{location}/quarantine")

    def process_batch(batch_df: DataFrame, change_id: ChangeId) -> None:
        keywords = F.to_json(records.keywords()).alias("keywords_json")
        valid_df, rejected_df = records.parse_records(
            records.split_records(batch_df), keywords
        )
        quarantine.append(rejected_df, change_id)
        latest_df = records.get_latest_records(valid_df, "keywords_json")
        table.upsert(
            filter_newer_rows(
                latest_df, table.read_for(valid_df), ["pmid"], records.RECORD_ORDER
            )
        )

    return StreamJob(fetches, process_batch, table, location)
