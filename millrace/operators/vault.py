"""Operators for JSON documents encrypted with per-document Fernet keys.

``keys`` has columns ``doc_id`` and ``doc_key``. ``documents`` has ``doc_id`` and the Fernet token
in ``content``. IDs are unique in both tables and are matched exactly. ``submissions`` has
``submission_id``, ``doc_id`` and plaintext JSON in ``content``.

Decryption always runs after the joins, so decrypted documents are never written to shuffle files.
"""

from datetime import UTC, datetime
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import fernet
from millrace.functions.values import append_null
from millrace.operators.columns import compute_once, with_json_outline
from millrace.operators.skew import lookup_join
from millrace.operators.words import count_words_and_lines
from millrace.scratch import materialize
from millrace.sizing import can_broadcast, is_small, ensure_parallelism


def join_keys_and_documents(keys: DataFrame, documents: DataFrame) -> DataFrame:
    """Full outer join keys and documents on ``doc_id``, flagging which tables contain each ID."""
    flag_cols = ["has_key_row", "has_document_row"]
    return (
        keys.withColumn(flag_cols[0], F.lit(True))
        .join(documents.withColumn(flag_cols[1], F.lit(True)), "doc_id", "full")
        .fillna(False, flag_cols)
    )


def find_incomplete_records(keys: DataFrame, documents: DataFrame) -> DataFrame:
    """Return IDs with a missing key (checked first) or document, without reading tokens."""
    checked = join_keys_and_documents(keys, documents).withColumn(
        "problem", _missing_reason()
    )
    return checked.filter(F.isnotnull("problem")).select(
        "doc_id", "problem", "has_document_row"
    )


def verify_tokens(keys: DataFrame, documents: DataFrame) -> DataFrame:
    """Verify each token's signature without decrypting it, and report the reason for any failure."""
    raw_token = F.col("raw_token")
    is_authentic = F.col("outcome") == "authentic"
    outcome = (
        F.when(_has_no_key(), "no_key")
        .when(F.isnull("raw_key"), "bad_key")
        .when(raw_token.isNull() | ~fernet.is_well_formed(raw_token), "bad_token")
        .when(fernet.is_signed_by(raw_token, F.col("raw_key")), "authentic")
        .otherwise("bad_signature")
    )
    decoded = _decode_keys_and_tokens(
        ensure_parallelism(documents.join(keys, "doc_id", "left"))
    )
    return compute_once(decoded, "outcome", outcome).select(
        "doc_id",
        "outcome",
        F.when(is_authentic, fernet.sealed_seconds(raw_token)).alias("sealed_seconds"),
        F.when(is_authentic, fernet.ciphertext_size(raw_token))
        .cast("long")
        .alias("ciphertext_bytes"),
    )


def evaluate_retention(
    keys: DataFrame, documents: DataFrame, cutoff: datetime
) -> DataFrame:
    """Label each authentic token ``erased`` if encrypted before the cutoff, otherwise ``kept``.

    Only signed timestamps are trusted, and nothing is decrypted. A naive cutoff is treated as UTC.
    """
    is_expired = _is_before(F.col("sealed_seconds"), cutoff)
    verified = verify_tokens(keys, documents).filter(F.col("outcome") == "authentic")
    return verified.select(
        "doc_id", F.when(is_expired, "erased").otherwise("kept").alias("outcome")
    )


def find_reused_keys(keys: DataFrame) -> DataFrame:
    """Return IDs that share a key, labeled with their group's smallest ID. Keys are not exposed."""
    non_empty_keys = keys.filter(~_has_no_key())
    reused_keys = (
        non_empty_keys.groupBy("doc_key")
        .agg(F.min("doc_id").alias("first_doc_id"), F.count("*").alias("sharing_count"))
        .filter(F.col("sharing_count") > 1)
    )
    return lookup_join(non_empty_keys, reused_keys, ["doc_key"]).drop("doc_key")


def with_decrypted(df: DataFrame, in_place: bool = False) -> DataFrame:
    """Decrypt each row's token with its key into ``decrypted`` bytes (null if not authentic).

    Input with too few partitions is repartitioned first, unless ``in_place`` is set.
    """
    decoded = _decode_keys_and_tokens(df if in_place else ensure_parallelism(df))
    return compute_once(decoded, "decrypted", _decrypt_if_authentic()).drop(
        "raw_token", "raw_key"
    )


def with_decrypted_json(df: DataFrame, in_place: bool = False) -> DataFrame:
    """Add each document's ``text`` and JSON outline (null unless it decrypts to UTF-8 JSON)."""
    text = F.try_validate_utf8(F.col("decrypted").cast("string"))
    decrypted = with_decrypted(df, in_place).withColumn("text", text).drop("decrypted")
    parsed = with_json_outline(decrypted, "text")
    return parsed.withColumn("text", F.when(F.isnotnull("json_type"), F.col("text")))


def decrypt_documents(keys: DataFrame, documents: DataFrame) -> DataFrame:
    """Decrypt documents and return their ``doc_id``, ``text``, ``json_type`` and ``members``.

    Documents that don't decrypt to valid JSON are dropped.
    """
    decrypted = with_decrypted_json(documents.join(keys, "doc_id"))
    return decrypted.filter(F.isnotnull("json_type")).select(
        "doc_id", "text", "json_type", "members"
    )


def get_documents(
    ids: DataFrame, keys: DataFrame, documents: DataFrame, strict: bool = False
) -> DataFrame:
    """Fetch each distinct ID, returning its ``outcome`` and, if ``ok``, its decrypted ``content``.

    With ``strict``, the query fails if a document has a key but can't be decrypted and parsed.
    """
    joined = requested_ids = materialize(ids.select("doc_id").dropna().distinct())
    # If the ID list is small, prefilter with a broadcast semi join to avoid shuffling large tables.
    should_prefilter = not is_small(documents) and can_broadcast(requested_ids)
    for table in (keys, documents.withColumn("has_document_row", F.lit(True))):
        filtered = (
            table.join(F.broadcast(requested_ids), "doc_id", "left_semi")
            if should_prefilter
            else table
        )
        joined = joined.join(filtered, "doc_id", "left")
    error = F.raise_error(F.format_string("Document %s is unreadable.", "doc_id"))
    read_outcome = F.when(
        F.isnull("text"), error if strict else "unreadable"
    ).otherwise("ok")
    return with_decrypted_json(joined.fillna(False, ["has_document_row"])).select(
        "doc_id",
        F.coalesce(_missing_reason(), read_outcome).alias("outcome"),
        F.col("text").alias("content"),
    )


def read_back(ids: DataFrame, keys: DataFrame, documents: DataFrame) -> DataFrame:
    """Add each stored ID's ``doc_key``, ``token`` and plaintext (``read_back``) as strings."""
    decrypted = with_decrypted(ids.join(keys, "doc_id").join(documents, "doc_id"))
    return decrypted.select(
        *ids.columns,
        F.col("doc_key").cast("string"),
        F.col("content").cast("string").alias("token"),
        F.col("decrypted").cast("string").alias("read_back"),
    )


def find_skipped_ids(
    keys: DataFrame, documents: DataFrame, decrypted_ids: DataFrame
) -> DataFrame:
    """Return stored IDs missing from ``decrypted_ids``, with the ``reason`` each was skipped."""
    reason = F.coalesce(_missing_reason(), F.lit("unreadable")).alias("reason")
    return (
        join_keys_and_documents(keys, documents)
        .join(decrypted_ids, "doc_id", "left_anti")
        .select("doc_id", reason)
    )


def generate_keys(ids: DataFrame) -> DataFrame:
    """Generate a new key for each ID.

    Each evaluation produces different keys, so write the result and read it back before use.
    """
    return ids.select("doc_id", fernet.new_key().alias("doc_key"))


def with_token(df: DataFrame, text_col: str, key_col: str) -> DataFrame:
    """Add a ``token`` by encrypting a text column with a stored key and a fresh IV per row."""
    prepared = df.withColumns(
        {"_iv": fernet.new_iv(), "_raw_key": fernet.decode_key(F.col(key_col))}
    )
    token = fernet.encrypt(
        F.col(text_col).cast("binary"),
        F.col("_raw_key"),
        F.col("_iv"),
        F.unix_timestamp(),
    )
    return prepared.select(*df.columns, token.alias("token"))


def encrypt_documents(plaintext: DataFrame, keys: DataFrame) -> DataFrame:
    """Encrypt rows of ``doc_id`` and JSON ``content`` into rows for the documents table."""
    joined = ensure_parallelism(
        plaintext.select("doc_id", "content").join(keys, "doc_id")
    )
    return with_token(joined, "content", "doc_key").select(
        "doc_id", F.col("token").alias("content")
    )


def rotate_keys(df: DataFrame, encrypted_before: datetime | None = None) -> DataFrame:
    """Re-encrypt rows from ``join_keys_and_documents`` with their already stored ``new_key``.

    The ``outcome`` is ``rotated`` for readable documents, with the new key and token in
    ``doc_key`` and ``content``. If ``encrypted_before`` is given, those encrypted at or after that
    time are ``recent`` instead. All other rows are ``no_key``, ``no_document`` or ``unreadable``.
    """
    skip_reason = F.when(F.isnull("text"), "unreadable")
    if encrypted_before is not None:
        epoch_seconds = fernet.sealed_seconds(fernet.decode_token(F.col("content")))
        skip_reason = skip_reason.when(
            ~_is_before(epoch_seconds, encrypted_before), "recent"
        )
    outcome = F.coalesce(_missing_reason(), skip_reason.otherwise("rotated"))
    is_rotated = F.col("outcome") == "rotated"
    return with_token(
        with_decrypted_json(df).withColumn("outcome", outcome), "text", "new_key"
    ).select(
        "doc_id",
        "outcome",
        F.when(is_rotated, F.col("new_key")).alias("doc_key"),
        F.when(is_rotated, F.col("token")).alias("content"),
    )


def validate_submissions(
    submissions: DataFrame, keys: DataFrame, documents: DataFrame
) -> DataFrame:
    """Assign each submission an ``outcome``: ``invalid``, ``exists``, ``repeated`` or ``added``."""
    is_valid = F.isnotnull("doc_id") & F.isnotnull("json_type")
    checked = materialize(
        with_json_outline(ensure_parallelism(submissions), "content").select(
            "submission_id", "doc_id", is_valid.alias("is_valid")
        )
    )
    existing_ids = keys.select("doc_id").union(documents.select("doc_id"))
    first_submissions = (
        checked.filter("is_valid")
        .unionByName(existing_ids, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.min("submission_id").alias("first_id"),
            F.bool_or(F.isnull("submission_id")).alias("is_stored"),
        )
        .filter(F.isnotnull("first_id"))
    )
    outcome = (
        F.when(~F.col("is_valid"), "invalid")
        .when(F.col("is_stored"), "exists")
        .when(F.col("submission_id") > F.col("first_id"), "repeated")
        .otherwise("added")
    )
    return lookup_join(checked, first_submissions, ["doc_id"], "left").select(
        "submission_id", "doc_id", outcome.alias("outcome")
    )


def classify_interrupted_inserts(
    submissions: DataFrame, keys: DataFrame, documents: DataFrame
) -> DataFrame:
    """Determine whether a resubmission can complete the insert for each key without a document.

    If so, ``outcome`` is ``completed`` and ``submission_id`` is the first submission with valid
    JSON. Otherwise, ``outcome`` is ``bad_key`` or ``no_content``.
    """
    orphaned_keys = keys.join(documents, "doc_id", "left_anti")
    resubmissions = lookup_join(
        submissions, orphaned_keys.select("doc_id"), ["doc_id"], "left_semi"
    )
    first_resubmissions = (
        with_json_outline(resubmissions, "content")
        .filter(F.isnotnull("json_type"))
        .groupBy("doc_id")
        .agg(F.min("submission_id").alias("submission_id"))
    )
    is_valid_key = fernet.decode_key(F.col("doc_key")).isNotNull()
    outcome = (
        F.when(~is_valid_key, "bad_key")
        .when(F.isnull("submission_id"), "no_content")
        .otherwise("completed")
    )
    return orphaned_keys.join(first_resubmissions, "doc_id", "left").select(
        "doc_id",
        outcome.alias("outcome"),
        F.when(is_valid_key, F.col("submission_id")).alias("submission_id"),
    )


def count_body_words(decrypted: DataFrame) -> DataFrame:
    """Count the words in the ``body`` strings of documents from ``decrypt_documents``."""
    bodies = decrypted.select(F.col("members")["body"]["text"].alias("body"))
    return count_words_and_lines(bodies, "body", "document_count")


def profile_json_members(decrypted: DataFrame) -> DataFrame:
    """Compute how often each top-level member has each JSON type across JSON object documents."""
    members = F.map_entries("members")
    # Append a null sentinel member to each object to count all objects in the same pass.
    counts = materialize(
        decrypted.select(F.explode(append_null(members)).alias("member"))
        .select(F.col("member.key").alias("member_name"), "member.value.json_type")
        .groupBy("member_name", "json_type")
        .agg(F.count("*").alias("document_count"))
    )
    object_count = (
        counts.filter(F.isnull("member_name")).select("document_count").scalar()
    )
    return counts.filter(F.isnotnull("member_name")).withColumn(
        "document_share", F.col("document_count") / object_count
    )


def _has_no_key() -> Column:
    return F.zeroifnull(F.octet_length("doc_key")) == 0


def _is_before(epoch_seconds: Column, cutoff: datetime) -> Column:
    # Fernet timestamps are unsigned, so a value that reads as negative is in the far future.
    return (epoch_seconds >= 0) & (
        epoch_seconds < cutoff.replace(tzinfo=cutoff.tzinfo or UTC).timestamp()
    )


def _missing_reason() -> Column:
    return F.when(_has_no_key(), "no_key").when(
        ~F.col("has_document_row"), "no_document"
    )


@cache
def _decrypt_if_authentic() -> Column:
    raw_token = F.col("raw_token")
    raw_key = F.col("raw_key")
    is_authentic = fernet.is_well_formed(raw_token) & fernet.is_signed_by(
        raw_token, raw_key
    )
    return F.when(is_authentic, fernet.decrypt(raw_token, raw_key))


def _decode_keys_and_tokens(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "raw_key": fernet.decode_key(F.col("doc_key")),
            "raw_token": fernet.decode_token(F.col("content")),
        }
    )
