"""Tests for vault job idempotency and failure recovery. All keys and documents are synthetic."""

import json
from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from millrace.jobs import vault as jobs
from millrace.jobs.vault import Vault
from millrace.operators.vault import profile_json_members, decrypt_documents
from millrace.sources.tables import read_table
from tests import plain_fernet
from tests.support import Stopped, collect_dict, make_df, collect_rows, stopping_at


@pytest.fixture
def vault(spark, awkward_dir, tmp_path):
    return Vault.working_copy(spark, awkward_dir, tmp_path)


@pytest.fixture
def inbox(spark, awkward_dir):
    return read_table(spark, awkward_dir, "doc_inbox")


@pytest.fixture
def report(spark, tmp_path):
    return jobs.open_report(spark, tmp_path / "report")


def collect_vault_tables(vault: Vault) -> list[list[tuple]]:
    return [collect_rows(table.reopen().read()) for table in vault]


def collect_decrypted_documents(vault: Vault) -> dict:
    return collect_dict(decrypt_documents(*vault.read()), "doc_id", "text")


def test_single_character_tampering_is_detected_at_every_position(spark):
    key = plain_fernet.made_up_key("tamper")
    token = plain_fernet.encrypt(key, b"1")
    tampered = [
        token[:i] + bytes([token[i] + 1]) + token[i + 1 :] for i in range(len(token))
    ]
    documents_df = make_df(
        spark, "sealed_documents", [(t.hex(), t) for t in [token, *tampered]]
    )
    keys_df = documents_df.select("doc_id", F.lit(key).alias("doc_key"))
    assert collect_rows(decrypt_documents(keys_df, documents_df), "doc_id") == [
        (token.hex(),)
    ]


def test_documents_round_trip_through_new_vault(spark, tmp_path, report):
    plaintext = json.dumps({"title": "Minutes", "body": "Nothing was decided."})
    paths = tmp_path / "keys", tmp_path / "documents"
    jobs.add_documents(
        Vault.at(spark, *paths),
        make_df(spark, "doc_inbox", [(1, "a", plaintext)]),
        report,
    )
    ids_df = make_df(spark, "doc_id string", [("a",), ("a",), ("b",), (None,)])
    fetched_df = jobs.get_documents(Vault.at(spark, *paths), ids_df)
    assert collect_rows(fetched_df) == [("a", "ok", plaintext), ("b", "no_key", None)]


def test_strict_fetch_fails_on_corrupt_but_not_missing_documents(spark, vault):
    def fetch_outcomes(*doc_ids):
        ids_df = make_df(spark, "doc_id string", zip(doc_ids))
        return collect_rows(jobs.get_documents(vault, ids_df, strict=True), "outcome")

    assert fetch_outcomes("id", "retried", "unknown") == [
        ("no_document",),
        ("no_key",),
        ("ok",),
    ]
    with pytest.raises(SparkRuntimeException, match="Document altered is unreadable"):
        fetch_outcomes("id", "altered")


def test_add_documents_preserves_existing_rows_and_is_idempotent(vault, inbox, report):
    before = collect_vault_tables(vault)
    jobs.add_documents(vault, inbox, report)
    jobs.resume_interrupted_adds(vault, inbox)
    after = collect_vault_tables(vault)
    assert all(
        set(old_rows) < set(new_rows) for old_rows, new_rows in zip(before, after)
    )

    assert (
        jobs.add_documents(vault, inbox, report).filter("outcome = 'added'").isEmpty()
    )
    jobs.resume_interrupted_adds(vault, inbox)
    assert collect_vault_tables(vault) == after


def test_interrupted_add_resumes_with_stored_keys(spark, vault, report):
    submissions_df = make_df(
        spark, "doc_inbox", [(1, "fresh", "[1]"), (2, "fresh", "[2]")]
    )
    with stopping_at("documents"), pytest.raises(Stopped):
        jobs.add_documents(vault, submissions_df, report)
    keys = collect_vault_tables(vault)[0]
    assert "fresh" in dict(keys) and "fresh" not in collect_decrypted_documents(vault)
    jobs.resume_interrupted_adds(vault, submissions_df)
    assert (
        collect_vault_tables(vault)[0],
        collect_decrypted_documents(vault)["fresh"],
    ) == (keys, "[1]")


def test_decryption_recovers_from_failure_between_table_writes(vault, tmp_path):
    with stopping_at("key_store_decrypt"), pytest.raises(Stopped):
        jobs.materialize_decrypted(*vault.read(), tmp_path)
    jobs.materialize_decrypted(*vault.read(), tmp_path)
    tables = jobs.materialize_decrypted(*vault.read(), tmp_path)

    plaintexts = collect_decrypted_documents(vault)
    stored = collect_dict(
        tables.documents.withColumn("json", F.to_json("content")), "doc_id", "json"
    )
    assert (
        stored.keys()
        == collect_dict(tables.keys, "doc_id", "key_text").keys()
        == plaintexts.keys()
    )
    assert json.loads(stored["doc2"]) == json.loads(plaintexts["doc2"])
    skipped = collect_dict(tables.skipped, "doc_id", "reason")
    assert skipped.keys().isdisjoint(plaintexts)
    expected = {
        "no key row": "no_key",
        "retried": "no_document",
        "altered": "unreadable",
    }
    assert expected.items() <= skipped.items()


def test_interrupted_key_rotation_preserves_all_documents(
    spark, vault, report, tmp_path
):
    before = collect_vault_tables(vault)
    paths = tmp_path / "new keys", tmp_path / "new documents"
    with stopping_at("new documents"), pytest.raises(Stopped):
        jobs.rotate_keys(*vault.read(), Vault.at(spark, *paths))
    assert collect_vault_tables(vault) == before

    jobs.add_documents(
        vault, make_df(spark, "doc_inbox", [(1, "added meanwhile", "1")]), report
    )
    before = collect_vault_tables(vault)
    plaintexts = collect_decrypted_documents(vault)
    target = Vault.at(spark, *paths)
    jobs.rotate_keys(*vault.read(), target)
    after = collect_vault_tables(target)
    jobs.rotate_keys(*vault.read(), target)
    assert collect_vault_tables(target) == after
    assert collect_decrypted_documents(target) == plaintexts
    for old_rows, new_rows in zip(before, after):
        assert len(old_rows) == len(new_rows)
        assert set(old_rows) & set(new_rows) == {
            row for row in old_rows if row[0] not in plaintexts
        }


def test_in_place_key_rotation_is_rejected(vault):
    with pytest.raises(ValueError, match="new vault"):
        jobs.rotate_keys(*vault.read(), vault)


def test_documents_exceeding_jvm_parser_limits_are_valid(spark, tmp_path, report):
    plaintexts = {
        "long string": json.dumps({"body": "x" * 21_000_000}),
        "deep": '{"deep": ' + "[" * 20_000 + "]" * 20_000 + "}",
        "long number": "9" * 5000,
        "long name": json.dumps({"n" * 50_001: 1}),
        "exact": '{"count": 1234567890123456789012345678901234567890}',
    }
    submissions = [
        (i, *row) for i, row in enumerate([*plaintexts.items(), ("cut", "[" * 2000)])
    ]
    source, target = (
        Vault.at(spark, tmp_path / f"keys{n}", tmp_path / f"documents{n}")
        for n in (1, 2)
    )
    outcomes_df = jobs.add_documents(
        source, make_df(spark, "doc_inbox", submissions), report
    )
    expected = dict.fromkeys(plaintexts, "added") | {"cut": "invalid"}
    assert collect_dict(outcomes_df, "doc_id", "outcome") == expected
    jobs.rotate_keys(*source.read(), target)
    assert not set(collect_rows(source.keys.read())) & set(
        collect_rows(target.keys.read())
    )
    decrypted_df = jobs.materialize_decrypted(*target.read(), tmp_path).documents
    assert collect_dict(decrypted_df, "doc_id", "content_json") == plaintexts
    profile_df = profile_json_members(decrypt_documents(*target.read()))
    assert collect_rows(profile_df, "json_type") == [
        ("array",),
        ("number",),
        ("number",),
        ("string",),
    ]


def test_report_keeps_one_correct_outcome_per_submission_after_rerun(
    spark, vault, report
):
    submissions_df = make_df(
        spark,
        "doc_inbox",
        [(1, "retried", "1"), (2, "retried", "2"), (3, "fresh", "3")],
    )
    for _ in range(2):
        jobs.resume_interrupted_adds(vault, submissions_df, report)
        jobs.add_documents(vault, submissions_df, report)
    outcomes = collect_dict(report.reopen().read(), "submission_id", "outcome")
    assert outcomes == {1: "completed", 2: "exists", 3: "added"}


def test_purge_removes_only_documents_signed_before_cutoff(spark, tmp_path):
    dedicated_key, shared_key = map(plain_fernet.made_up_key, ["own", "shared"])

    def make_token(key, epoch_seconds, signing_key=None):
        iv_and_ciphertext = plain_fernet.decode(
            plain_fernet.encrypt(key, b"not even JSON")
        )[9:-32]
        return plain_fernet.sign(
            signing_key or key, b"\x80" + epoch_seconds.to_bytes(8) + iv_and_ciphertext
        )

    tokens = {
        "old": make_token(dedicated_key, 59),
        "old ": make_token(shared_key, 0),
        "at the cutoff": make_token(shared_key, 60),
        "far future": make_token(shared_key, 2**63),
        "forged": make_token(shared_key, 0, signing_key=dedicated_key),
        "no key": make_token(dedicated_key, 0),
    }
    keys = dict.fromkeys(tokens.keys() - {"no key"}, shared_key) | {
        "old": dedicated_key,
        "no token": None,
    }
    source_dfs = (
        make_df(spark, "key_store", keys.items()),
        make_df(spark, "sealed_documents", tokens.items()),
    )
    paths = (tmp_path / "keys", tmp_path / "documents")
    cutoff = datetime(1970, 1, 1, 0, 1)
    with stopping_at("documents"), pytest.raises(Stopped):
        jobs.purge_documents(*source_dfs, cutoff, Vault.at(spark, *paths))
    assert collect_rows(
        jobs.purge_documents(*source_dfs, cutoff, Vault.at(spark, *paths))
    ) == [
        ("at the cutoff", "kept", True, True, None),
        ("far future", "kept", True, True, None),
        ("forged", "unverified", True, True, None),
        ("no key", "unverified", False, True, None),
        ("no token", "unverified", True, False, None),
        ("old", "erased", False, False, False),
        ("old ", "erased", False, False, True),
    ]
    for path, original in zip(paths, (keys, tokens)):
        all_versions = dict(collect_rows(spark.read.parquet(f"{path}/data/*")))
        assert all_versions == {
            doc_id: value for doc_id, value in original.items() if "old" not in doc_id
        }
    with pytest.raises(ValueError, match="new vault"):
        jobs.purge_documents(*source_dfs, datetime(2000, 1, 1), Vault.at(spark, *paths))
