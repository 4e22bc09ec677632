"""Text encoding with a ``tokenizers`` tokenizer and a per-word cache of token ids.

This is several times faster than tokenizing whole texts. It produces the same ids for any tokenizer that
drops whitespace and treats each run of letters as one pre-token, as those with end-of-word markers do.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from layerloom.llm import arrays
from layerloom.session import ship_package, apply_default_settings

Encoder = Callable[[pa.Array], pa.Array]

MAX_TOKENIZER_BYTES = 64 * 2**20

_WORD_CACHE_SIZE = 2**20
_MAX_CACHED_WORD_LENGTH = 64
# Code points below this limit cover the Latin, Greek and Cyrillic letters.
_SPELLED_CODE_POINTS = 0x500
_SPACE, _LETTER, _SIGN = 1, 2, 3
_PROBE_TEXT = " It's Zoë's  turn,\n\nisn't it?! See: NAÏVE(x)+y2, don't\tstop... "


def broadcast_encoder(spark: SparkSession, tokenizer_path: str) -> Encoder:
    """Return an executor-side function that encodes an Arrow array of texts as packed ids, adding no special tokens.

    The file is read on the driver and broadcast. The tokenizer is rejected if a probe text shows that it does not
    encode words independently.
    """
    definition = Path(tokenizer_path).read_text("utf-8")
    if len(definition) > MAX_TOKENIZER_BYTES:
        raise ValueError(
            f"{tokenizer_path} is too large to broadcast; the limit is {MAX_TOKENIZER_BYTES} bytes"
        )
    encoder = WordEncoder(definition)
    if encoder.encode(pa.array([_PROBE_TEXT]))[0].as_py() != _pack_ids(
        encoder.whole_ids(_PROBE_TEXT)
    ):
        raise ValueError(
            f"{tokenizer_path} does not encode words independently of each other"
        )
    ship_package(apply_default_settings(spark))
    definition_bc = spark.sparkContext.broadcast(definition)
    job = uuid.uuid4()

    def encode(texts: pa.Array) -> pa.Array:
        return _get_worker_encoder(job, definition_bc.value).encode(texts)

    return encode


class WordEncoder(dict):
    """A cache of packed token ids by word. It stores the first 2^20 words seen, which include the frequent ones."""

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenize = self.tokenizer.model.tokenize
        self.spelling = [
            self._spelled(chr(code)) for code in range(_SPELLED_CODE_POINTS)
        ]
        self.letters = {
            chr(code) for code, normalized in enumerate(self.spelling) if normalized
        }
        # Never split at a character that could be part of a contraction or an added token.
        added_chars = "".join(
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        char_classes = {
            " \n": _SPACE,
            string.ascii_letters: _LETTER,
            frozenset(string.punctuation) - {"'", *added_chars}: _SIGN,
        }
        self.classes = bytes(
            sum(kind for chars, kind in char_classes.items() if chr(byte) in chars)
            for byte in range(256)
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's packed ids. Words start at a space or newline, or at punctuation after a letter."""
        data, text_offsets = arrays.bytes_and_bounds(texts)
        char_classes = np.frombuffer(
            data.tobytes().translate(self.classes) + b"\0", np.uint8
        )
        is_boundary = char_classes == _SPACE
        is_boundary[1:] |= (char_classes[:-1] == _LETTER) & (char_classes[1:] == _SIGN)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = arrays.split_at_offsets(data, word_offsets).dictionary_encode()
        id_lookup = pa.array(
            list(
                map(self.__getitem__, words.dictionary.to_numpy(zero_copy_only=False))
            ),
            pa.binary(),
        )
        return arrays.take_and_concat(
            id_lookup, words.indices, np.searchsorted(word_offsets, text_offsets)
        )

    def whole_ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode().lstrip(" \n")
        if text and self.letters.issuperset(text):
            ids = _pack_ids(
                [token.id for token in self.tokenize(text.translate(self.spelling))]
            )
        else:
            ids = _pack_ids(self.whole_ids(text))
        if len(self) < _WORD_CACHE_SIZE and len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids

    def _spelled(self, character: str) -> str | None:
        """Return a letter's normalized, pre-tokenized form, or None. Words of such letters can skip both steps."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        normalized = normalizer.normalize_str(character) if normalizer else character
        pre_tokens = pre_tokenizer.pre_tokenize_str(normalized) if pre_tokenizer else []
        return (
            pre_tokens[0][0]
            if character.isalpha() and normalized.isalpha() and len(pre_tokens) == 1
            else None
        )


@lru_cache(1)
def _get_worker_encoder(job: uuid.UUID, definition: str) -> WordEncoder:
    """Return one encoder per Python worker and job, so the job's later tasks reuse its word cache."""
    return WordEncoder(definition)


def _pack_ids(ids: list[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)
