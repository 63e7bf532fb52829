"""Test tokenization, packing and token counting with exact round trips against the tokenizer."""

import os
import random
import zlib
from collections import defaultdict
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from millrace.llm import queries
from millrace.llm.arrays import mix64
from millrace.llm.packing import assemble_sequences, hilbert_keys, pack_documents
from millrace.llm.token_counts import count_document_tokens, write_token_files
from millrace.llm.tokens import DEFAULT_TOKENIZER, Encoder
from millrace.session import temporary_settings
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, make_documents, generate_text
from tests.support import (
    make_df,
    sort_rows,
    large_scale_settings,
    hadoop_only_path,
    collect_rows,
)

TEXT_FRAGMENTS = [*"ab Z1 .,!'\n\r\té漢😀\u00a0\u2003\u3000\x85\x1c", "  ", "'s"]


def tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts: list, name: str = DEFAULT_TOKENIZER) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]


def decode_token_ids(content: bytes) -> list[int]:
    return np.frombuffer(content, "<u4").tolist()


def assert_full_sequences(pieces: list, length: int) -> None:
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert divmod(position, length) == (piece.sequence_id, piece.offset)
        assert 0 < piece.length <= length - piece.offset
        position += piece.length


@pytest.fixture(scope="module")
def encoder(spark):
    return Encoder(spark)


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(spark, name):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(20_000)
    ]
    texts += EDGE_CASE_TEXTS[1:]
    ids, offsets = Encoder(spark, tokenizer_path(name)).encode(
        pa.array(texts), end_id=0
    )
    assert [
        ids[start:stop].tolist() for start, stop in pairwise(offsets)
    ] == reference_token_ids(texts, name)


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert set(np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1)) == {1}


@pytest.mark.usefixtures("any_scale")
def test_packing_round_trips_every_row(spark, encoder):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (None, "nor here"),
        *[(50, "again")] * 9,
    ]
    documents = make_df(spark, "doc_id long, text string", rows)
    with_name_collisions = documents.withColumns(
        dict.fromkeys(["ids", "row", "copy", "offset"], F.lit("x"))
    )
    pieces = pack_documents(with_name_collisions, encoder, length=64).collect()
    assert_full_sequences(pieces, 64)
    reassembled = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        token_ids = reassembled[piece.doc_id, piece.copy, piece.doc_tokens]
        assert piece.start == len(token_ids)
        token_ids += decode_token_ids(piece.ids)
    encoded = reference_token_ids([text for _, text in rows])
    expected = [(row[0], len(ids), ids) for row, ids in zip(rows, encoded)]
    assert sort_rows(
        (key[0], key[2], ids) for key, ids in reassembled.items()
    ) == sort_rows(expected)


def test_similar_documents_are_adjacent_regardless_of_partitioning(spark, encoder):
    languages = list(SYLLABLES)
    documents = make_documents(
        spark, [generate_text(n, 300, languages[n % 3]) for n in range(90)]
    )
    pieces = pack_documents(documents, encoder)
    starts = collect_rows(pieces.filter("start = 0"), "sequence_id", "offset", "doc_id")
    order = [doc_id % 3 for *_, doc_id in starts]
    assert sum(a != b for a, b in pairwise(order)) < 15
    no_coalesce_settings = large_scale_settings(5, 5) | {
        "spark.sql.adaptive.coalescePartitions.enabled": "false"
    }
    with temporary_settings(spark, no_coalesce_settings):
        assert collect_rows(
            pack_documents(documents.repartition(7), encoder)
        ) == collect_rows(pieces)


def test_assembles_sequences_and_pads_only_the_last(spark, encoder):
    pieces = pack_documents(
        make_documents(spark, ["one two", "one two"]), encoder, length=4
    )
    one_id, two_id, end_id = reference_token_ids(["one two"])[0]
    sequences = collect_rows(assemble_sequences(pieces, length=4, pad_id=70_000))
    assert [(*row[:2], decode_token_ids(row[2]), *row[3:]) for row in sequences] == [
        (0, 4, [one_id, two_id, end_id, one_id], [0, 1], [0, 3]),
        (1, 2, [two_id, end_id, 70_000, 70_000], [1], [0]),
    ]


def test_empty_input_returns_no_sequences(spark, encoder):
    assert (
        assemble_sequences(pack_documents(make_documents(spark, []), encoder)).collect()
        == []
    )


def test_sample_checksums_match_reference_tokens(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = dict(
        collect_rows(
            queries.read_corpus_table(spark, data_dir, "documents"), "doc_id", "text"
        )
    )
    ids = dict(zip(texts, reference_token_ids(list(texts.values()))))
    pieces = queries.packed_pieces(spark, data_dir).collect()
    assert_full_sequences(pieces, 1024)
    assert sum(piece.length for piece in pieces) == sum(map(len, ids.values()))
    for piece in pieces:
        expected_ids = ids[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(np.array(expected_ids, "<u4").tobytes())


def test_documents_are_ordered_by_hilbert_key(spark):
    texts = [generate_text(n, 5 + n, list(SYLLABLES)[n % 3]) for n in range(60)] + [
        generate_text(0, 5)
    ]
    projection = np.random.default_rng(0).normal(size=(1024, 4))
    points = []
    for ids in reference_token_ids(texts):
        counts = np.bincount((mix64(np.array(ids)) % 1024).astype(int), minlength=1024)
        points.append(np.sqrt(counts / len(ids)) @ projection)
    keys = hilbert_keys(32767 / (1 + np.exp(-np.array(points))), 15)
    starts = pack_documents(make_documents(spark, texts), Encoder(spark), 64).filter(
        "start = 0"
    )
    order = [row[2] for row in collect_rows(starts, "sequence_id", "offset", "doc_id")]
    assert order == sorted(range(len(texts)), key=keys.__getitem__)


@pytest.mark.parametrize(
    ("id_type", "block_tokens"), [("<u2", 1), ("<u2", 7), (">u4", 1000)]
)
def test_counts_document_tokens_across_block_boundaries(
    spark, tmp_path, id_type, block_tokens
):
    # Adjacent IDs 256 and 1 contain the bytes of separator 257, but at an unaligned offset.
    # The other two IDs have the block delimiter as their first or last byte.
    lengths_by_file = {
        "a b": [0, 3, 0, 0, 40, 6, 1],
        "cut": [5, 20],
        "one": [30],
        "empty": [],
    }
    expected = []
    for name, doc_lengths in lengths_by_file.items():
        ids = []
        for document_no, length in enumerate(doc_lengths):
            terminated = name == "a b" or document_no < len(doc_lengths) - 1
            expected.append(
                (name.replace(" ", "%20"), document_no, len(ids), length, terminated)
            )
            ids += ([256, 1, 0x0A00, 0x0A] * length)[:length] + [257] * terminated
        np.array(ids, id_type).tofile(tmp_path / name)
    split_settings = {"spark.sql.files.maxPartitionBytes": 2 * block_tokens + 1}
    with temporary_settings(
        spark, split_settings | {"spark.sql.files.maxPartitionNum": 8}
    ):
        counts = count_document_tokens(spark, str(tmp_path), 257, id_type)
    actual = counts.withColumn("path", F.substring_index("path", "/", -1))
    assert collect_rows(actual) == sorted(expected)


def test_empty_directory_returns_no_rows_and_truncated_token_raises(spark, tmp_path):
    assert count_document_tokens(spark, str(tmp_path), 0).collect() == []
    (tmp_path / "cut").write_bytes(b"abc")
    with pytest.raises(SparkRuntimeException, match="middle of a token"):
        count_document_tokens(spark, str(tmp_path), 0)


def test_preserves_leading_bytes_matching_byte_order_mark(spark, tmp_path):
    np.array([0xBBEF, 0xBF, 7, 0xBF, 0x0A00], "<u2").tofile(tmp_path / "ids")
    counts = count_document_tokens(spark, str(tmp_path), 0xBF).drop("path")
    assert collect_rows(counts) == [(0, 0, 1, True), (1, 2, 1, True), (2, 4, 1, False)]


def test_writes_and_counts_tokens_on_hadoop_only_filesystem(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 5000), generate_text(0, 5000)]
    output_dir = f"{hadoop_only_path(spark, tmp_path)}/tokens"
    write_token_files(make_documents(spark, texts), Encoder(spark), output_dir, 50256)
    expected = [ids[:-1] for ids in reference_token_ids(texts)]
    [file] = (tmp_path / "tokens").glob("part-*")
    assert np.fromfile(file, "<u2").tolist() == [
        n for ids in expected for n in (*ids, 50256)
    ]
    counts = collect_rows(
        count_document_tokens(spark, output_dir, 50256), "document_no", "n_tokens"
    )
    assert counts == list(enumerate(map(len, expected)))
