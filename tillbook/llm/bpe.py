"""Byte-level BPE encoding and decoding using a given table of token ranks."""

from __future__ import annotations

import base64
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.batches import map_slices
from tillbook.llm.columns import text_bytes, with_struct_fields
from tillbook.llm.merge_tree import REMOVED_TOKEN, PairRanks, merge_piece, merge_pieces

# Pre-tokenization pattern for the 50k byte-level vocabularies. Each piece is encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

_BYTES_PER_BATCH = 4 << 20
_IDS_PER_BATCH = 1 << 20
_CELLS_PER_BATCH = 1 << 16
# Below this many pieces, vectorized merging is slower than merging them one at a time.
_MIN_VECTORIZED_PIECES = 32


class Vocabulary:
    """A byte-level BPE vocabulary. A token's rank is its id, and lower ranks are merged first."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        byte_tokens = [bytes([byte]) for byte in range(256)]
        if not all(token in ranks for token in byte_tokens):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            [tokens_by_id.get(i) for i in range(max(tokens_by_id) + 1)], pa.binary()
        )
        self._id_of_byte = np.array([ranks[token] for token in byte_tokens], np.int32)
        self._pair_ranks = PairRanks(ranks)
        self._pattern = regex.compile(pattern)

    @classmethod
    def load(
        cls, path: str | Path | None = None, pattern: str = SPLIT_PATTERN
    ) -> Vocabulary:
        """Load a file with one base64 token and rank per line, by default from TOKENIZER_DIR."""
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
        entries = (line.split() for line in path.read_bytes().splitlines() if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode UTF-8 ``texts`` as lists of token ids, merging each distinct piece only once."""
        pieces = [
            pa.array(
                self._pattern.findall(text.as_py().decode(errors="replace")),
                pa.binary(),
            )
            for text in texts
        ]
        indexed_pieces = (
            pa.chunked_array(pieces, pa.binary()).combine_chunks().dictionary_encode()
        )
        encoded = self._merge(indexed_pieces.dictionary).take(indexed_pieces.indices)
        text_offsets = np.cumsum([0, *map(len, pieces)])
        return pa.ListArray.from_arrays(
            encoded.offsets.take(text_offsets), encoded.values
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes; null if the list is null or contains an unknown id."""
        ids = id_lists.values
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        tokens = self._tokens.take(pc.if_else(in_range, ids, None))
        decoded = pc.binary_join(
            pa.ListArray.from_arrays(id_lists.offsets, tokens), b""
        )
        return pc.if_else(id_lists.is_valid(), decoded, None)

    def _merge(self, pieces: pa.Array) -> pa.Array:
        lengths = pc.binary_length(pieces).to_numpy()
        offsets = np.append(0, lengths.cumsum())
        ids = self._id_of_byte[
            np.frombuffer(pieces.buffers()[2], np.uint8, offsets[-1])
        ]

        # A piece in the vocabulary becomes a single token, even if merges would not produce it.
        piece_token_ids = (
            pc.index_in(pieces, self._tokens).fill_null(REMOVED_TOKEN).to_numpy()
        )
        in_vocab = piece_token_ids != REMOVED_TOKEN
        ids[np.repeat(in_vocab, lengths)] = REMOVED_TOKEN
        ids[offsets[:-1][in_vocab]] = piece_token_ids[in_vocab]

        padded_widths = 1 << np.ceil(np.log2(lengths + 2)).astype(int)
        for width in np.unique(padded_widths[~in_vocab]).tolist():
            bucket_indices = np.flatnonzero((padded_widths == width) & ~in_vocab)
            batch_size = max(1, _CELLS_PER_BATCH // width)
            for start in range(0, len(bucket_indices), batch_size):
                batch_indices = bucket_indices[start : start + batch_size]
                self._merge_in_place(
                    ids, offsets[batch_indices], lengths[batch_indices], width
                )

        keep_mask = ids != REMOVED_TOKEN
        return pa.ListArray.from_arrays(
            np.append(0, keep_mask.cumsum())[offsets], ids[keep_mask]
        )

    def _merge_in_place(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
    ) -> None:
        positions = np.arange(-1, width - 1)
        in_bounds = (positions >= 0) & (positions < lengths[:, None])
        flat_indices = (starts[:, None] + positions)[in_bounds]
        rows = np.full(in_bounds.shape, REMOVED_TOKEN, np.int64)
        rows[in_bounds] = ids[flat_indices]
        if len(rows) >= _MIN_VECTORIZED_PIECES:
            merge_pieces(rows, self._pair_ranks)
        else:
            for row in rows:
                merge_piece(row, self._pair_ranks)
        ids[flat_indices] = rows[in_bounds]


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, *, round_trip: bool = False
) -> DataFrame:
    """Add ``token_ids``, the encoding of the whole ``text``, without special tokens.

    With ``round_trip`` the same pass also adds ``decoded``, as ``decode_tokens`` would.

    Null and empty texts produce no ids, and invalid UTF-8 is replaced with U+FFFD. Pairs of equal
    rank are merged leftmost first. A single-piece text takes O(n log n) time. Rows are encoded
    independently, including duplicates, and an empty input produces an empty result.
    """
    schema = (
        "token_ids array<int>, decoded binary" if round_trip else "token_ids array<int>"
    )

    def encode(texts: pa.Array) -> pa.Array:
        fields = {"token_ids": vocabulary.encode(texts)}
        if round_trip:
            fields["decoded"] = vocabulary.decode(fields["token_ids"])
        return pa.record_batch(fields).to_struct_array()

    return with_struct_fields(
        docs, map_slices(encode, text_bytes(), schema, _BYTES_PER_BATCH)
    )


def decode_tokens(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``decoded``, the bytes of ``token_ids``; null for a null list, or a null or unknown id.

    The result is binary because a partial token sequence may end inside a multi-byte character.
    """
    decoded = map_slices(
        vocabulary.decode, F.col("token_ids"), "binary", _IDS_PER_BATCH
    )
    return encoded_df.withColumn("decoded", decoded)
