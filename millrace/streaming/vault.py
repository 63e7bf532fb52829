"""Streaming encryption of submitted documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.jobs.vault import Vault, add_documents, open_report
from millrace.sources.stored_table import ChangeId, StoredTable
from millrace.sources.tables import read_table, stream_table
from millrace.streaming.runner import StreamJob


class LateSubmissionError(RuntimeError):
    """Raised when a submission arrives after one with a higher ID has been processed."""


def add_submissions(
    spark: SparkSession,
    data_dir: str,
    vault: Vault,
    location: str,
    files_per_batch: int | None = None,
) -> StreamJob:
    """Add ``doc_inbox`` submissions to the vault in ID order and record outcomes in ``report``.

    Files are streamed by modification time, which may differ from ID order, so each batch also
    includes all lower IDs from pending files. A submission that arrives after a higher ID was
    processed fails the stream, since it might have taken precedence.

    If a batch fails between writing its keys and its tokens, the retry reuses the stored keys.
    """
    report = open_report(spark, f"{location}/report")

    def process_batch(batch_df: DataFrame, change_id: ChangeId) -> None:
        committed_df = report.written_by(change_id)
        min_id, max_id = _id_range(batch_df if committed_df is None else committed_df)
        if committed_df is None and max_id is not None:
            min_id = _next_unprocessed_id(report, batch_df, min_id)
        inbox_df = read_table(spark, data_dir, "doc_inbox")
        pending_df = inbox_df.filter(F.col("submission_id").between(min_id, max_id))
        add_documents(vault, pending_df, report, change_id)

    submissions = stream_table(spark, data_dir, "doc_inbox", files_per_batch)
    return StreamJob(submissions, process_batch, report, location)


def _id_range(df: DataFrame) -> tuple[int | None, int | None]:
    return tuple(df.agg(F.min("submission_id"), F.max("submission_id")).first())


def _next_unprocessed_id(report: StoredTable, batch_df: DataFrame, min_id: int) -> int:
    high_water_mark = None if report.is_absent() else _id_range(report.read())[1]
    if high_water_mark is None:
        return -(2**63)
    if min_id <= high_water_mark:
        earlier_ids = batch_df.filter(F.col("submission_id") <= high_water_mark).select(
            "submission_id"
        )
        late_row = earlier_ids.join(
            report.read_for(earlier_ids), "submission_id", "left_anti"
        ).first()
        if late_row is not None:
            raise LateSubmissionError(
                f"Submission {late_row[0]} came after {high_water_mark} was decided."
            )
    return high_water_mark + 1
