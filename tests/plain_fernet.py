"""Per-token Fernet reference implementation and synthetic vault for testing column expressions.

The Python standard library has no AES, so the block cipher comes from the running JVM.
"""

import base64
import hashlib
import hmac
import json

from pyspark import SparkContext

NOT_JSON = object()


def decode(encoded: bytes | None) -> bytes | None:
    """Decode canonical padded base64url, returning ``None`` for any other input."""
    try:
        raw = base64.urlsafe_b64decode(encoded)
    except (TypeError, ValueError):
        return None
    return raw if base64.urlsafe_b64encode(raw) == encoded else None


def is_valid_key(key: bytes | None) -> bool:
    return len(decode(key) or b"") == 32


def verdict(key: bytes | None, token: bytes | None) -> str:
    raw = decode(token) or b""
    if not key:
        return "no_key"
    if not is_valid_key(key):
        return "bad_key"
    if len(raw) < 73 or raw[0] != 0x80 or len(raw) % 16 != 9:
        return "bad_token"
    signature = hmac.digest(decode(key)[:16], raw[:-32], "sha256")
    return "authentic" if signature == raw[-32:] else "bad_signature"


def decrypt(key: bytes | None, token: bytes | None) -> bytes | None:
    if verdict(key, token) != "authentic":
        return None
    padded = _aes("DECRYPT_MODE", key, extract_iv(token), decode(token)[25:-32])
    pad_len = padded[-1]
    return (
        padded[:-pad_len]
        if 1 <= pad_len <= 16 and padded.endswith(bytes([pad_len]) * pad_len)
        else None
    )


def encrypt(
    key: bytes, plaintext: bytes, padded: bool = False, timestamp: int = 5 * 10**9
) -> bytes:
    pad_len = 0 if padded else 16 - len(plaintext) % 16
    iv = hashlib.sha256(key + plaintext).digest()[:16]
    ciphertext = _aes("ENCRYPT_MODE", key, iv, plaintext + bytes([pad_len]) * pad_len)
    return sign(key, b"\x80" + timestamp.to_bytes(8) + iv + ciphertext)


def sign(key: bytes, body: bytes) -> bytes:
    return base64.urlsafe_b64encode(
        body + hmac.digest(decode(key)[:16], body, "sha256")
    )


def extract_iv(token: bytes) -> bytes:
    return decode(token)[9:25]


def parse_json(text: str | None):
    """Parse strict JSON, returning ``NOT_JSON`` if the text is invalid."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return NOT_JSON


def decrypt_json_text(key: bytes | None, token: bytes | None) -> str | None:
    try:
        text = (decrypt(key, token) or b"").decode()
    except UnicodeDecodeError:
        return None
    return None if parse_json(text) is NOT_JSON else text


def made_up_key(name: str) -> bytes:
    """Derive a key from ``name``. For tests only: anyone who knows the name can reproduce it."""
    return base64.urlsafe_b64encode(hashlib.sha256(name.encode()).digest())


VALID_JSON_TEXTS = [
    '{"title": "Plain", "body": "a b  a"}',
    ' {"body": 1, "title": "first", "title": "l\\u00e4st", "body": "a\\nb \\ud835\\udefc"}\n',
    '{"Title": "other case", "title": 5, "body": null, "": [], "a.b": {"body": "inner"}}',
    '{"b\\u006fdy": "", "count": "5", "big": 1e999, "exact": 1.50, "done": false}',
    "{"
    + ", ".join(f'"member{number}": {number}' for number in range(40))
    + ', "body": "wide"}',
    '{"body": "' + "long " * 9000 + '"}',
    "{}",
    '["body"]',
    '"a single block"',
    "-0.5",
    "true",
    "null",
]
INVALID_JSON_TEXTS = [
    *["", " ", "see attachment", '{"a": 1', '{"a": 1} x', "{} {}", "1 2", "1]", "1}"],
    *['1,"value":2', "1, 2", "[1,]", "{'a': 1}", "NaN", "01", '"a\tb"', "\ufeff{}"],
]


def make_edge_case_vault() -> dict[str, list[tuple]]:
    """Build synthetic keys, tokens and submissions, many of them deliberately corrupted."""
    invalid_utf8 = [b'"\xff"', b'"\xed\xa0\x80"']
    plaintexts = [
        text.encode() for text in VALID_JSON_TEXTS + INVALID_JSON_TEXTS
    ] + invalid_utf8
    keys = {
        f"doc{index}": made_up_key(f"doc{index}") for index in range(len(plaintexts))
    }
    tokens = {
        name: encrypt(keys[name], plaintext)
        for name, plaintext in zip(keys, plaintexts)
    }

    key = made_up_key("shared")
    valid_token = encrypt(key, b'{"body": "shared key"}')
    body = decode(valid_token)[:-32]
    edge_case_tokens = {
        "id": valid_token,
        "id ": valid_token,
        "null token": None,
        "empty token": b"",
        "junk": b"\x00\xfe junk!!",
        "cut": valid_token[:-4],
        "unpadded": valid_token.rstrip(b"="),
        "line feed": valid_token + b"\n",
        "altered": valid_token[:40] + valid_token[40:48][::-1] + valid_token[48:],
        "other version": sign(key, b"\x81" + body[1:]),
        "no ciphertext": sign(key, body[:25]),
        "half a block": sign(key, body[:-8]),
        "bad padding": encrypt(key, b'"sixteen  bytes"', padded=True),
    }
    edge_case_keys = {
        "ID": made_up_key("wrong"),
        "null key": None,
        "empty key": b"",
        "cut key": key[:32],
        "long key": key + b"\n",
        "raw key": b"\xff" * 44,
    }
    keys |= dict.fromkeys(edge_case_tokens, key) | edge_case_keys
    tokens |= edge_case_tokens | dict.fromkeys(
        [*edge_case_keys, "no key row"], valid_token
    )
    keys |= {
        "retried": made_up_key("retried"),
        "never retried": key,
        "bad": b"x",
        "none": None,
    }

    submissions = [
        (f"new{index}", text)
        for index, text in enumerate(VALID_JSON_TEXTS + INVALID_JSON_TEXTS)
    ]
    submissions += [
        ("retried", "oops"),
        ("retried", '"é"'),
        ("retried", "2"),
        ("bad", "3"),
    ]
    submissions += [
        ("never retried", None),
        ("no key row", "4"),
        ("Id", "5"),
        ("", "6"),
    ]
    submissions += [
        ("hot", "oops"),
        *[("hot", str(n)) for n in range(15)],
        *[(None, "7")] * 15,
    ]
    return {
        "key_store": list(keys.items()),
        "sealed_documents": list(tokens.items()),
        "doc_inbox": [(index, *row) for index, row in enumerate(submissions)][::-1],
    }


def _aes(mode: str, key: bytes, iv: bytes, data: bytes) -> bytes:
    crypto = SparkContext._jvm.javax.crypto
    cipher = crypto.Cipher.getInstance("AES/CBC/NoPadding")
    key_spec = crypto.spec.SecretKeySpec(decode(key)[16:], "AES")
    cipher.init(getattr(crypto.Cipher, mode), key_spec, crypto.spec.IvParameterSpec(iv))
    return bytes(cipher.doFinal(data))
