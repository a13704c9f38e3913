"""Encode text to token ids using a ``tokenizers`` definition file, with a per-worker word cache."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from crosstally.llm.arrays import buffers_to_array, texts_to_buffers

ID_TYPE = np.dtype("<u4")

# Approximate per-worker cache limit (about 100 MB). Uncached words are re-encoded when they recur.
_MAX_CACHED_WORDS = 690_000
_MAX_CACHED_WORD_LENGTH = 40
_WORDS_PER_CALL = 2048
_SPACE, _MAYBE_SPACE, _LETTER, _MARK, _OTHER = range(5)
# The bytes in each class above. _MAYBE_SPACE covers the leading bytes of control characters and other whitespace.
_BYTE_CLASSES = (
    b" \n",
    bytes([*range(0x20), 0xC2, 0xE1, 0xE2, 0xE3]),
    ascii_letters.encode(),
    b'.,;:!?)"#$%&*',
)
_BYTE_CLASS_TABLE = bytes(
    next((i for i, members in enumerate(_BYTE_CLASSES) if byte in members), _OTHER)
    for byte in range(256)
)
_PROBE_TEXT = "It's one  of the 12 345 best, isn't it ?\n\n Señor \u00a0 Σ \u0301 in a\t (b) . Yes!! No;\nend.\n"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def read_tokenizer(path: str) -> str:
    """Read a tokenizer's JSON definition."""
    return Path(path).read_text(encoding="utf-8")


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Broadcast the tokenizer and return a getter for the per-worker encoder. Executors need no access to the file.

    Python workers retain broadcast values across tasks, so the encoder and its word cache are reused.
    """
    broadcast_state = spark.sparkContext.broadcast({"definition": read_tokenizer(path)})

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"]
            )
        return broadcast_state.value["encoder"]

    return get_encoder


class Encoder:
    """Caching encoder that produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level and word-level tokenizers never merge across the space before a word or the
    punctuation after it, so texts are split there and each distinct word is encoded once. If
    splitting changes the ids of a probe text, the encoder falls back to encoding whole texts.
    """

    def __init__(self, definition: str):
        # Disable tokenizer parallelism by default, since each Spark task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {}
        self._by_word = True
        probe = _PROBE_TEXT + " ".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._by_word = (
            self.encode(pa.array([probe]))[0].tobytes() == self._ids([probe])[0]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = texts_to_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            byte_classes = np.frombuffer(
                data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8
            )
            is_boundary[:-2] = (byte_classes[:-1] == _SPACE) & (
                byte_classes[1:] > _MAYBE_SPACE
            )
            is_boundary[1:-1] |= (byte_classes[:-1] == _LETTER) & (
                byte_classes[1:] == _MARK
            )
            # Never split at a text's last byte, where the lookahead reads into the next text.
            is_boundary[text_offsets - 1] = False
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = buffers_to_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = texts_to_buffers(
            self._recalled(words.dictionary.to_numpy(zero_copy_only=False)).take(
                words.indices
            )
        )
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(word_offsets, text_offsets)] // ID_TYPE.itemsize,
        )

    def _recalled(self, words: np.ndarray) -> pa.Array:
        ids = list(map(self._known.get, words))
        cache_misses = [index for index, word_ids in enumerate(ids) if word_ids is None]
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            uncached_words = words[indices].tolist()
            has_capacity = len(self._known) < _MAX_CACHED_WORDS
            for index, word, word_ids in zip(
                indices, uncached_words, self._ids(uncached_words)
            ):
                ids[index] = word_ids
                if has_capacity and len(word) <= _MAX_CACHED_WORD_LENGTH:
                    self._known[word] = word_ids
        return pa.array(ids, pa.large_binary())

    def _ids(self, texts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]
