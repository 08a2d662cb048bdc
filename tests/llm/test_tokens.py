"""Tests that encoding with the piece cache produces the same ids as tokenizing the full text."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import tokens
from tests.llm.corpora import tokenize_texts

FRAGMENTS = (
    *" " * 6,
    *"ab'sZ1.\n\t\r\0é€—𠮷",
    *"\x1c\x85\xa0\u1680\u2003\u3000\u0301",
    "'ll",
    "the",
    "<|endoftext|>",
)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_tokenizer_even_when_cache_overflows(name, monkeypatch):
    monkeypatch.setattr(tokens, "MAX_REMEMBERED_PIECES", 500)
    encoder = tokens.Encoder(Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8"))
    rng = random.Random(1)
    for batch_size in (0, 1, 3000, 3000):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=index % 25)) for index in range(batch_size)
        ]
        ids, offsets = encoder.encode(pa.array(["sliced off", *texts])[1:])
        actual = [
            [*ids[start:end].tolist(), 0] for start, end in zip(offsets, offsets[1:])
        ]
        assert actual == tokenize_texts(texts, 0, name) and ids.dtype == np.uint16
