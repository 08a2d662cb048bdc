"""Tokenize text with a `tokenizers` file, caching token ids to avoid re-encoding repeated words."""

import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from skyledger.llm.workers import (
    lengths_to_offsets,
    pack_binary_column,
    unpack_binary_column,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Limits the cache to about 45 MB per Python worker.
MAX_REMEMBERED_PIECES = 300_000
_PIECES_PER_CALL = 64


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, broadcast so that executors do not need a local copy of the file."""

    definition: Broadcast
    size: int

    @classmethod
    def load(cls, spark: SparkSession, file: str | None = None) -> "Vocabulary":
        """Load and broadcast `file`, which defaults to the byte-level vocabulary in TOKENIZER_DIR."""
        definition = Path(
            file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ).read_text(encoding="utf-8")
        return cls(
            spark.sparkContext.broadcast(definition), _get_encoder(definition).size
        )

    @property
    def dtype(self) -> np.dtype:
        """The smallest supported dtype that fits every token id."""
        return _token_id_dtype(self.size)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, with `end_id` appended to each text."""
        ids, offsets = _get_encoder(self.definition.value).encode(texts)
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


class Encoder:
    """A caching wrapper that produces the same token ids as the underlying tokenizer.

    No special tokens are added, and any that appear in the input are encoded as plain text.

    A byte-level tokenizer always splits before a space that starts a word, and between an ASCII letter and a
    following ASCII non-letter. The resulting pieces are cached. Other tokenizers encode whole texts without caching.
    """

    def __init__(self, definition: str):
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.size = tokenizer.get_vocab_size()
        self._dtype = _token_id_dtype(self.size)
        pre_tokenizer = tokenizer.pre_tokenizer
        self._by_pieces = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        )
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self._token_bytes = np.array(
            [
                len(tokenizer.id_to_token(token_id) or "")
                for token_id in range(self.size)
            ]
        )
        self._remembered: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets."""
        if not self._by_pieces:
            return self._encode_whole(texts.to_pylist())
        data, text_offsets = unpack_binary_column(texts, np.uint8)
        split_points = _find_safe_split_points(data, text_offsets)
        pieces = (
            pack_binary_column(data, split_points).view(pa.string()).dictionary_encode()
        )
        ids, offsets = unpack_binary_column(
            self._ids_of(pieces.dictionary).take(pieces.indices), self._dtype
        )
        return ids, offsets[np.searchsorted(split_points, text_offsets)]

    def _ids_of(self, distinct_pieces: pa.Array) -> pa.Array:
        pieces = distinct_pieces.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(
            map(self._remembered.get, pieces), pa.binary(), size=len(pieces)
        )
        is_cache_miss = cached_ids.is_null()
        uncached_pieces = pieces[is_cache_miss.to_numpy(zero_copy_only=False)]
        ids = self._encode_pieces(
            uncached_pieces,
            pc.binary_length(distinct_pieces).filter(is_cache_miss).to_numpy(),
        )
        self._remembered.update(
            zip(uncached_pieces, ids.to_numpy(zero_copy_only=False))
        )
        if len(self._remembered) > MAX_REMEMBERED_PIECES:
            # Evict the newest entries first, since frequent pieces tend to be cached early.
            while len(self._remembered) > 0.9 * MAX_REMEMBERED_PIECES:
                self._remembered.popitem()
        return pc.replace_with_mask(cached_ids, is_cache_miss, ids)

    def _encode_pieces(self, pieces: np.ndarray, byte_lengths: np.ndarray) -> pa.Array:
        """Encode pieces in chunks. A piece that starts a word can be appended to any other without changing the ids."""
        chunks: list[str] = []
        for index, piece in enumerate(pieces):
            if index % _PIECES_PER_CALL and piece[0] == " " and piece[1:2].strip():
                chunks[-1] += piece
            else:
                chunks.append(piece)
        ids, _ = self._encode_whole(chunks)
        return pack_binary_column(
            ids,
            np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]),
                lengths_to_offsets(byte_lengths),
            ),
        )

    def _encode_whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(
            chain.from_iterable(encoded), self._dtype
        ), lengths_to_offsets([len(ids) for ids in encoded])


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    # Disable tokenizer parallelism by default, since Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _token_id_dtype(size: int) -> np.dtype:
    return np.dtype("<u2" if size <= 2**16 else "<u4")


def _find_safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_letter = (data | 32) - ord("a") < 26
    # In UTF-8, non-ASCII whitespace has a lead byte of C2, E1, E2 or E3.
    is_non_whitespace = (data > 32) & (data != 0xC2) & (data - 0xE1 > 2)
    is_split_point = np.zeros(len(data) + 1, bool)
    is_split_point[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)
    is_split_point[:-2] |= (data[:-1] == 32) & is_non_whitespace[1:]
    is_split_point[text_offsets] = True
    return np.flatnonzero(is_split_point)
