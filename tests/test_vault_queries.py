"""Tests for vault queries, verifying each document with an independent Fernet implementation."""

import hashlib
from dataclasses import dataclass
from functools import cached_property

import pytest

from millrace.plans import streams
from tests import plain_fernet as fernet
from tests.support import sort_rows, query_rows

JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bool: "boolean",
    type(None): "null",
}


def json_type(value) -> str:
    return JSON_TYPES.get(type(value), "number")


def get_string_member(value, name: str) -> str | None:
    member = value.get(name) if isinstance(value, dict) else None
    return member if isinstance(member, str) else None


@dataclass
class ReferenceVault:
    keys: dict
    tokens: dict
    inbox: list

    @cached_property
    def texts(self) -> dict:
        decrypted = {
            doc_id: fernet.decrypt_json_text(self.keys.get(doc_id), token)
            for doc_id, token in self.tokens.items()
        }
        return {doc_id: text for doc_id, text in decrypted.items() if text is not None}

    @cached_property
    def values(self) -> dict:
        return {doc_id: fernet.parse_json(text) for doc_id, text in self.texts.items()}

    def add_one_by_one(self) -> list[tuple]:
        outcomes, added_ids = [], set()
        for submission_id, doc_id, content in self.inbox:
            if doc_id is None or fernet.parse_json(content) is fernet.NOT_JSON:
                outcomes.append((submission_id, doc_id, "invalid", None))
            elif doc_id in self.keys or doc_id in self.tokens:
                outcomes.append((submission_id, doc_id, "exists", None))
            elif doc_id in added_ids:
                outcomes.append((submission_id, doc_id, "repeated", None))
            else:
                outcomes.append((submission_id, doc_id, "added", content))
                added_ids.add(doc_id)
        return outcomes


@pytest.fixture
def store(data_dir) -> ReferenceVault:
    return ReferenceVault(
        dict(query_rows("FROM key_store", data_dir)),
        dict(query_rows("FROM sealed_documents", data_dir)),
        query_rows("SELECT submission_id, doc_id, content FROM doc_inbox", data_dir),
    )


def assert_encrypted_with_fresh_keys(rows, plaintexts, store):
    for row, plaintext in zip(rows, plaintexts, strict=True):
        assert (
            fernet.decrypt(row.doc_key.encode(), row.token.encode())
            == plaintext.encode()
        )
    assert len(
        {row.doc_key.encode() for row in rows} - set(store.keys.values())
    ) == len(rows)
    assert len({fernet.extract_iv(row.token.encode()) for row in rows}) == len(rows)


def test_stream_add_documents_matches_reference(spark, data_dir, store):
    rows = streams.stream_vault_add_documents(spark, data_dir).collect()
    actual = [(row.submission_id, row.doc_id, "added", row.read_back) for row in rows]
    assert sort_rows(actual) == [
        row for row in store.add_one_by_one() if row[2] == "added"
    ]
    assert_encrypted_with_fresh_keys(rows, [row.read_back for row in rows], store)
