"""DuckDB SQL that defines the expected results of the vault queries that need no cryptography."""

VAULT_MISSING_KEY_OR_DOCUMENT = """
SELECT doc_id, if(octet_length(doc_key) > 0, 'no_document', 'no_key') AS problem,
       d.doc_id IS NOT NULL AS has_document_row
FROM key_store FULL JOIN sealed_documents d USING (doc_id)
WHERE coalesce(octet_length(doc_key), 0) = 0 OR d.doc_id IS NULL
"""

VAULT_REUSED_KEYS = """
SELECT doc_id, min(doc_id) OVER same_key AS first_doc_id, count(*) OVER same_key AS sharing_count
FROM key_store WHERE octet_length(doc_key) > 0
WINDOW same_key AS (PARTITION BY doc_key) QUALIFY sharing_count > 1
"""

VAULT_DATABASE_ROUND_TRIP = """
SELECT doc_id, k.doc_id IS NOT NULL AS has_key_row, d.doc_id IS NOT NULL AS has_document_row,
       sha256(doc_key) AS key_sha256, sha256(content) AS content_sha256
FROM key_store k FULL JOIN sealed_documents d USING (doc_id)
"""
