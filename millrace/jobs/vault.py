"""Insert, read, decrypt, key rotation and purge operations on a stored vault."""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions import fernet
from millrace.operators import vault as operators
from millrace.operators.skew import lookup_join
from millrace.scratch import materialize
from millrace.session import temporary_settings
from millrace.sources.stored_table import ChangeId, StoredTable
from millrace.sources.tables import SCHEMAS, table_path

_VARIANT_SETTINGS = {
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Shredding would turn JSON field names, which are data here, into Parquet column names.
    "spark.sql.variant.inferShreddingSchema": "false",
}


class Vault(NamedTuple):
    """A key table and a document table. Store them under separate access controls."""

    keys: StoredTable
    documents: StoredTable

    @classmethod
    def at(cls, spark: SparkSession, keys_path: str, documents_path: str) -> Vault:
        """Open the vault at the given paths. Missing tables are created on first write."""
        return cls(
            StoredTable(spark, keys_path, SCHEMAS["key_store"], ["doc_id"]),
            StoredTable(spark, documents_path, SCHEMAS["sealed_documents"], ["doc_id"]),
        )

    @classmethod
    def working_copy(cls, spark: SparkSession, data_dir: str, location: str) -> Vault:
        """Open the vault under ``location``, initializing it from the input tables if missing."""
        return cls.at(spark, f"{location}/keys", f"{location}/documents").start_from(
            data_dir
        )

    def start_from(self, data_dir: str) -> Vault:
        """Initialize each missing table from its input table."""
        self.keys.start_from(table_path(data_dir, "key_store"))
        self.documents.start_from(table_path(data_dir, "sealed_documents"))
        return self

    def read(self) -> tuple[DataFrame, DataFrame]:
        """Read the current keys and documents."""
        return self.keys.read(), self.documents.read()

    def read_for(self, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Read the current keys and documents for each given ``doc_id``; may include other rows."""
        return self.keys.read_for(ids), self.documents.read_for(ids)

    def require_unused(self, change_id: ChangeId) -> None:
        """Raise if either table exists and wasn't written by an earlier attempt at this change."""
        if not all(
            table.is_absent() or table.written_by(change_id) is not None
            for table in self
        ):
            raise ValueError(
                f"A {change_id.writer} fills a new vault, never one that is in use."
            )


class DecryptedTables(NamedTuple):
    """The documents with their exact ``content_json``, each ``key_text``, and the skipped ids."""

    documents: DataFrame
    keys: DataFrame
    skipped: DataFrame


def open_report(spark: SparkSession, path: str) -> StoredTable:
    """Open the report table, which has one outcome row per submission."""
    schema = "submission_id bigint, doc_id string, outcome string"
    return StoredTable(spark, path, schema, ["submission_id"])


def add_documents(
    vault: Vault,
    submissions: DataFrame,
    report: StoredTable,
    change_id: ChangeId | None = None,
) -> DataFrame:
    """Encrypt the valid submissions with new ids, and return each ``outcome`` for this run.

    Outcomes, keys and tokens are written in that order, and each step reads the previous step's
    stored output, so nothing is encrypted with an unpersisted key. The report keeps a submission's
    first outcome. To resume an interrupted call, retry with the same ``change_id``, whose
    submissions must be new to the report. Without a ``change_id``, use ``resume_interrupted_adds``.
    """
    outcomes = report.written_by(change_id)
    if outcomes is None:
        outcomes = operators.validate_submissions(
            submissions, *vault.read_for(submissions)
        )
        if change_id is not None or report.is_absent():
            outcomes = report.append(outcomes, change_id)
        else:
            outcomes = materialize(outcomes)
            report.append_missing(outcomes)
    added = outcomes.filter("outcome = 'added'")
    keys = vault.keys.append(operators.generate_keys(added), change_id)
    plaintext = submissions.join(added, "submission_id", "left_semi")
    vault.documents.append(operators.encrypt_documents(plaintext, keys), change_id)
    return outcomes


def resume_interrupted_adds(
    vault: Vault, submissions: DataFrame, report: StoredTable | None = None
) -> DataFrame:
    """Encrypt resubmitted content with keys that have no document; return each key's outcome.

    If ``report`` is given, the submissions used are upserted with the outcome ``completed``.
    """
    outcomes = materialize(
        operators.classify_interrupted_inserts(submissions, *vault.read())
    )
    if report is not None:
        report.upsert(outcomes.filter("outcome = 'completed'"))
    plaintext = submissions.join(outcomes, "submission_id", "left_semi")
    vault.documents.append(operators.encrypt_documents(plaintext, vault.keys.read()))
    return outcomes


def get_documents(vault: Vault, ids: DataFrame, strict: bool = False) -> DataFrame:
    """Fetch, verify and decrypt the documents with the given ``doc_id`` values."""
    return operators.get_documents(ids, *vault.read(), strict)


def materialize_decrypted(
    keys: DataFrame, documents: DataFrame, location: str
) -> DecryptedTables:
    """Decrypt documents into tables under ``location``, skipping any that fail to decrypt.

    ``content_json`` is a document's exact text. The variant column ``content`` is for queries:
    it rounds numbers beyond 38 digits, and is null for a document that exceeds the limits of
    Spark's parser. Only missing ids are appended, so a rerun resumes an interrupted run.
    """
    spark = keys.sparkSession

    def open_table(name: str, columns: str) -> StoredTable:
        return StoredTable(
            spark, f"{location}/{name}", f"doc_id string, {columns}", ["doc_id"]
        )

    plaintext_table = open_table(
        "documents_decrypt", "content variant, content_json string"
    )
    remaining = documents.join(plaintext_table.read(), "doc_id", "left_anti")
    decrypted = operators.decrypt_documents(keys, remaining).withColumnRenamed(
        "text", "content_json"
    )
    with temporary_settings(spark, _VARIANT_SETTINGS):
        plaintext_table.append(
            decrypted.withColumn("content", F.try_parse_json("content_json"))
        )

    decrypted_ids = plaintext_table.read().select("doc_id")
    key_table = open_table("key_store_decrypt", "key_text string")
    keys_as_text = keys.withColumn("key_text", F.col("doc_key").cast("string"))
    key_table.append_missing(keys_as_text.join(decrypted_ids, "doc_id", "left_semi"))

    skipped_table = open_table("skipped", "reason string")
    skipped_table.replace(operators.find_skipped_ids(keys, documents, decrypted_ids))
    return DecryptedTables(
        plaintext_table.read(), key_table.read(), skipped_table.read()
    )


def rotate_keys(keys: DataFrame, documents: DataFrame, target: Vault) -> None:
    """Re-encrypt each decryptable document with a new key into a new vault; copy the rest as is.

    The source tables are never modified, so they stay decryptable if this is interrupted. Switch
    to the target once this returns. A rerun starts over unless the rotation already completed.
    """
    change_id = ChangeId("key rotation")
    target.require_unused(change_id)
    if not target.documents.is_absent():
        return

    plaintext = operators.decrypt_documents(keys, documents)
    decryptable = plaintext.select("doc_id", F.lit(True).alias("opens"))
    rotated_key = F.when(F.col("opens"), fernet.new_key()).otherwise(F.col("doc_key"))
    new_keys = target.keys.stage(
        keys.join(decryptable, "doc_id", "left").withColumn("doc_key", rotated_key),
        "replace",
        change_id,
    )
    new_keys.commit()

    both_keys = keys.join(
        new_keys.rows.withColumnRenamed("doc_key", "new_key"), "doc_id"
    )
    to_rotate = both_keys.filter(F.col("doc_key") != F.col("new_key"))
    decrypted = operators.with_decrypted(documents.join(to_rotate, "doc_id", "left"))
    reencrypted = operators.with_token(decrypted, "decrypted", "new_key")
    target.documents.replace(
        reencrypted.withColumn("content", F.coalesce("token", "content")), change_id
    )


def purge_documents(
    keys: DataFrame, documents: DataFrame, cutoff: datetime, target: Vault
) -> DataFrame:
    """Write a new vault that excludes documents encrypted before the cutoff, and their keys.

    No version of the target ever contains a purged row. The source tables are never modified:
    switch to the target once this returns, then delete them. A rerun resumes an interrupted run.

    Returns each id's ``outcome`` (``unverified`` if it has no authenticated token), which tables
    still contain it, and for a purged id whether its key is still stored under another id.
    """
    change_id = ChangeId(f"purge up to {cutoff.isoformat()}")
    target.require_unused(change_id)
    outcomes = materialize(operators.evaluate_retention(keys, documents, cutoff))
    purged = outcomes.filter("outcome = 'erased'")
    if target.documents.is_absent():
        for table, rows in zip(target, (keys, documents)):
            table.replace(rows.join(purged, "doc_id", "left_anti"), change_id)

    retained_keys = (
        target.keys.read().select("doc_key", F.lit(True).alias("remains")).distinct()
    )
    purged_keys = lookup_join(
        keys.join(purged, "doc_id", "left_semi"), retained_keys, ["doc_key"], "left"
    )
    key_status = purged_keys.select(
        "doc_id", F.isnotnull("remains").alias("key_survives")
    )
    flags = ["has_key_row", "has_document_row"]
    return (
        operators.join_keys_and_documents(*target.read())
        .join(outcomes, "doc_id", "full")
        .join(key_status, "doc_id", "left")
        .fillna({"outcome": "unverified"} | dict.fromkeys(flags, False))
        .select("doc_id", "outcome", *flags, "key_survives")
    )
