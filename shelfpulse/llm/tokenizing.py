"""Encode texts as token ids using a pretrained ``tokenizers`` file."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfpulse.llm.arrays import (
    sizes_to_offsets,
    iter_chunk_ranges,
    concat_ranges,
    split_words,
)

# Token ids are cached for up to this many distinct words, at about 40 bytes per word.
REMEMBERED_WORDS = 1 << 21
_BYTES_PER_CALL = 1 << 13

# Normalizers and pre-tokenizers that are safe for word-level encoding: whitespace only separates
# words, and trailing punctuation after a letter is treated as a separate word.
_TRAILING_PUNCTUATION = r"([a-z])([.,;:!?])$"
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORDWISE_PRE_TOKENIZERS = (
    {"type": "Whitespace"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Return a getter for an encoder that is built once per worker process and reused by tasks.

    The tokenizer definition (a few megabytes) is broadcast, so executors do not need the file.
    """
    broadcast = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        return broadcast.value["encoder"]

    return get_encoder


class Encoder:
    """Batch encoder that exactly matches ``Tokenizer.encode(text, add_special_tokens=False)``.

    Most words in a corpus repeat, so if the tokenizer is known to handle words independently, each
    word is encoded once and its token ids are cached. Other tokenizers encode the full texts.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = _is_wordwise_tokenizer(json.loads(definition))
        if self.by_word:
            # Words never contain a newline, so a newline token can delimit each word's ids.
            self.tokenizer.add_special_tokens(["\n"])
            self.words = pa.array([], pa.string())
            self.ids = np.zeros(0, np.uint32)
            self.bounds = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the text offsets."""
        ids, offsets = (
            self._from_words(texts) if self.by_word else self._whole(texts.to_pylist())
        )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encode = self.tokenizer.encode_batch_fast
        encoded = [
            np.array(encode([text], add_special_tokens=False)[0].ids, np.uint32)
            for text in texts
        ]
        return np.concatenate([np.zeros(0, np.uint32), *encoded]), sizes_to_offsets(
            [*map(len, encoded)]
        )

    def _from_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        parts = split_words(
            pc.replace_substring_regex(
                words.vocabulary, _TRAILING_PUNCTUATION, r"\1 \2"
            )
        )
        cache_indices = self._entries(parts.vocabulary.cast(pa.string()))
        ids, offsets = _gather_token_ids(
            self.ids, self.bounds, cache_indices[parts.codes], parts.bounds
        )
        return _gather_token_ids(ids, offsets, words.codes, words.bounds)

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any that are missing."""
        if len(self.words) > REMEMBERED_WORDS:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            self.words = self.words[: REMEMBERED_WORDS // 2]
            self.bounds = self.bounds[: len(self.words) + 1]
            self.ids = self.ids[: self.bounds[-1]]
        word_indices = pc.index_in(self.words, value_set=words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.words) + np.arange(len(new_words))

        word_list = new_words.to_pylist()
        chunks = iter_chunk_ranges(
            pc.binary_length(new_words).to_numpy(), _BYTES_PER_CALL
        )
        ids, _ = self._whole(
            ["\n".join(word_list[start:end]) + "\n" for start, end in chunks]
        )
        delimiter_positions = np.flatnonzero(ids == self.tokenizer.token_to_id("\n"))
        self.words = pa.concat_arrays([self.words, new_words])
        self.bounds = np.concatenate(
            [
                self.bounds,
                len(self.ids)
                + delimiter_positions
                - np.arange(len(delimiter_positions)),
            ]
        )
        self.ids = np.concatenate([self.ids, np.delete(ids, delimiter_positions)])
        return cache_indices


def _gather_token_ids(
    ids: np.ndarray, offsets: np.ndarray, indices: np.ndarray, group_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of the entries at ``indices`` and the offsets per group."""
    starts = offsets[indices]
    sizes = offsets[indices + 1] - starts
    return ids[concat_ranges(starts, sizes)], sizes_to_offsets(sizes)[group_offsets]


def _is_wordwise_tokenizer(definition: dict) -> bool:
    normalizer = definition["normalizer"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    normalizers = normalizer.get("normalizers", [normalizer]) if normalizer else []
    return (
        all(step in _WORDWISE_NORMALIZERS for step in normalizers)
        and pre_tokenizer.get("pretokenizers", [pre_tokenizer])[0]
        in _WORDWISE_PRE_TOKENIZERS
        and not any(
            re.search(r"[\s.,;:!?]", token["content"])
            for token in definition["added_tokens"]
        )
        and not definition["model"].get("dropout")
    )
