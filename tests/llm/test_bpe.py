import base64
import hashlib
import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    column_values_preserved,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import get_physical_plan
from tillbook.llm.batches import iter_slices
from tillbook.llm.bpe import SPLIT_PATTERN, Vocabulary, decode_tokens, encode_texts
from tillbook.llm.merge_tree import REMOVED_TOKEN, PairRanks, merge_piece, merge_pieces
from tillbook.llm.queries import token_round_trip

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def load_encoders(name):
    path = Path(os.environ["TOKENIZER_DIR"], f"{name}.tiktoken")
    entries = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    reference = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return Vocabulary.load(path), reference.encode_ordinary


@pytest.fixture(scope="module")
def encoders():
    return load_encoders("byte_bpe_50k")


def assert_matches_tiktoken(encoders, texts):
    vocabulary, reference_encode = encoders
    encoded = vocabulary.encode(pa.array(texts, pa.binary()))
    assert encoded.to_pylist() == [reference_encode(text) for text in texts]
    assert vocabulary.decode(encoded).to_pylist() == [text.encode() for text in texts]


@settings(deadline=None, max_examples=60, database=None, derandomize=True)
@given(st.lists(st.text() | st.text("ab 's\n1é"), max_size=40))
def test_arbitrary_texts_match_tiktoken_and_round_trip(encoders, texts):
    assert_matches_tiktoken(encoders, texts)


@pytest.mark.parametrize("name", ["byte_bpe_50k", "byte_bpe_multi_50k"])
def test_short_and_very_long_pieces_match_tiktoken(name):
    texts = [
        generate_text(1, 3000, language) for language in ("north", "south", "east")
    ]
    texts += [text.replace(" ", "").replace(".", "") for text in texts]
    texts += [
        "a" * 30_001,
        " " * 5000 + "x",
        " ".join("=" * length for length in range(1, 140)),
    ]
    assert_matches_tiktoken(load_encoders(name), texts)


def test_encode_merges_leftmost_pair_on_tie_and_prefers_whole_token_match():
    vocabulary = Vocabulary(
        BYTE_RANKS | {b"bc": 256, b"aa": 257, b"ab": 258, b"xyz": 259}
    )
    encoded = vocabulary.encode(pa.array([b"aaa", b"abc", b"aab", b"xyz", b"xyzx"]))
    assert encoded.to_pylist() == [
        [257, 97],
        [97, 256],
        [257, 98],
        [259],
        [120, 121, 122, 120],
    ]


def test_batched_merge_matches_sequential_merge():
    rng = random.Random(1)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(150)
    )
    ranks = PairRanks(
        BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, 256)}
    )
    batched = np.full((200, 32), REMOVED_TOKEN)
    for row in batched:
        length = rng.randint(0, 30)
        row[1 : 1 + length] = rng.choices(b"abc", k=length)
    sequential = batched.copy()
    merge_pieces(batched, ranks)
    for row in sequential:
        merge_piece(row, ranks)
    assert batched.max() > 255
    assert batched.tolist() == sequential.tolist()


def test_slices_are_bounded_and_cover_all_texts():
    texts = pa.array([b"aaa", b"", b"bb", b"c" * 20, b"d", b""])
    assert [len(chunk) for chunk in iter_slices(texts, 4)] == [3, 1, 2]
    assert [len(chunk) for chunk in iter_slices(texts[:0], 4)] == [0]


def test_sample_corpus_digests_match_tiktoken(spark, data_dir, encoders):
    expected = {}
    for doc in pq.read_table(data_dir / "sf0.01" / "documents.parquet").to_pylist():
        token_ids = encoders[1](doc["text"])
        digests = (
            hashlib.sha256(value.encode())
            for value in (" ".join(map(str, token_ids)), doc["text"])
        )
        expected[doc["doc_id"]] = (
            len(token_ids),
            *(digest.hexdigest() for digest in digests),
        )
    result_df = token_round_trip(spark, data_dir / "sf0.01")
    assert get_physical_plan(result_df).count("by_slice(") == 1
    assert (
        collect_by_id(result_df, "n_tokens", "ids_sha256", "decoded_sha256") == expected
    )


def test_handles_edge_case_rows(spark, encoders):
    vocabulary, reference_encode = encoders
    records = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "again"),
        (20, "again"),
        (None, "no id"),
    ]
    docs = with_conflicting_columns(table(spark, records), "token_ids", "decoded")
    result_df = decode_tokens(encode_texts(docs, vocabulary), vocabulary)
    assert [
        (row.doc_id, row.token_ids, row.decoded) for row in result_df.collect()
    ] == [
        (doc_id, reference_encode(text or ""), (text or "").encode())
        for doc_id, text in records
    ]
    assert column_values_preserved(result_df)
    assert decode_tokens(
        encode_texts(table(spark, []), vocabulary), vocabulary
    ).isEmpty()


def test_invalid_token_lists_decode_to_null(spark):
    token_lists = [None, [104, None], [104, 256], [-1], [], [104, 105]]
    encoded_df = table(
        spark, enumerate(token_lists), "doc_id long, token_ids array<int>"
    ).coalesce(1)
    decoded = [
        row.decoded
        for row in decode_tokens(encoded_df, Vocabulary(BYTE_RANKS)).collect()
    ]
    assert decoded == [None, None, None, None, b"", b"hi"]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})
