"""Encode batches of texts with a ``tokenizers`` vocabulary, tokenizing each distinct word only once.

A *safe boundary* is a position where the tokenizer is guaranteed to reset, so the two sides can be
encoded independently. For the supported pre-tokenizers, this holds wherever a space or line feed follows
a non-whitespace character, and wherever a period or comma follows a letter from a to z. Any other
tokenizer receives whole texts, which is slower but equally exact.
"""

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from outlay.files import read_text
from outlay.llm.arrays import (
    build_list_array,
    build_string_array,
    flatten_strings,
    flatten_lists,
    segment_sums,
)
from outlay.llm.workers import balanced_spans

CACHE_BYTES = 48 * 2**20
_ENCODE_CALL_BYTES = 2**12
_TOKEN_IDS_TYPE = pa.list_(pa.int32())

# Non-ASCII Unicode whitespace characters.
_MULTIBYTE_SPACES = "\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(
    map(chr, range(0x2000, 0x200B))
)
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(space.encode()[-2:]) for space in _MULTIBYTE_SPACES
]

# Tokenizer steps that never depend on context across a safe boundary.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
_BYTE_MAPPING = {"type": "ByteLevel", "add_prefix_space": False}


def _get_stage_steps(stage: dict | None, key: str) -> list[dict]:
    return stage.get(key, [stage]) if stage else []


def _has_safe_boundaries(config: dict) -> bool:
    splitter, *remaining_steps = _get_stage_steps(
        config["pre_tokenizer"], "pretokenizers"
    ) or [{}]
    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in _get_stage_steps(config["normalizer"], "normalizers")
        )
        and any(supported.items() <= splitter.items() for supported in _WORD_SPLITTERS)
        and all(_BYTE_MAPPING.items() <= step.items() for step in remaining_steps)
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(r"[\s.,]", token["content"])
            for token in config["added_tokens"]
        )
    )


class Encoder:
    """A tokenizer wrapper that caches token ids per text piece, without special tokens, truncation or padding.

    When the cache exceeds ``remembered_bytes``, the least frequently used half (by batch count) is evicted.
    """

    def __init__(self, tokenizer_json: str, remembered_bytes: int = CACHE_BYTES):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cuts_safely = _has_safe_boundaries(json.loads(tokenizer_json))
        added_tokens = self.tokenizer.get_added_tokens_decoder()
        self._separator = min(added_tokens, default=None) if self.cuts_safely else None
        self._remembered_bytes = remembered_bytes
        self._pieces = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)
        self._uses = np.empty(0, np.int32)

    def boundaries(self, content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the sorted byte offsets of all safe boundaries, including the start and end of each text."""
        is_boundary = np.zeros(len(content) + 1, bool)
        if self.cuts_safely:
            before, after = content[:-1], content[1:]
            is_boundary[1:-1] = ((after == ord(" ")) | (after == ord("\n"))) & (
                before > ord(" ")
            )
            is_boundary[1:-1] |= ((after == ord(".")) | (after == ord(","))) & (
                before - ord("a") < 26
            )
            after_multibyte = np.flatnonzero(is_boundary[1:] & (content >= 0x80)) + 1
            suffixes = (
                content[after_multibyte - 2].astype(np.uint16) << 8
                | content[after_multibyte - 1]
            )
            is_boundary[
                after_multibyte[np.isin(suffixes, _MULTIBYTE_SPACE_SUFFIXES)]
            ] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def count(self, texts: pa.StringArray) -> np.ndarray:
        """Count the tokens in each text without building the id arrays."""
        cache_indices, offsets = self._look_up(texts)
        return segment_sums(
            np.diff(self._ids.offsets.to_numpy())[cache_indices], offsets
        )

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each text."""
        cache_indices, offsets = self._look_up(texts)
        ids, piece_offsets = flatten_lists(self._ids.take(cache_indices))
        return build_list_array(ids, piece_offsets[offsets])

    def _look_up(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each piece's cache index and each text's offset into the pieces, encoding any cache misses."""
        self._make_room()
        content, offsets = flatten_strings(texts)
        boundaries = self.boundaries(content, offsets)
        pieces = build_string_array(content, boundaries).dictionary_encode()
        dictionary_indices = (
            pc.index_in(self._pieces, value_set=pieces.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(dictionary_indices >= 0)
        self._uses[hits] += 1
        cache_indices = np.full(len(pieces.dictionary), -1, np.int32)
        cache_indices[dictionary_indices[hits]] = hits
        if len(misses := np.flatnonzero(cache_indices < 0)):
            cache_indices[misses] = len(self._pieces) + np.arange(len(misses))
            self._learn(pieces.dictionary.take(misses))
        return cache_indices[pieces.indices.to_numpy()], np.searchsorted(
            boundaries, offsets
        )

    def _learn(self, pieces: pa.StringArray) -> None:
        spans = balanced_spans(pc.binary_length(pieces).to_numpy(), _ENCODE_CALL_BYTES)
        texts = pieces.to_numpy(zero_copy_only=False).tolist()
        self._ids = pa.concat_arrays(
            [
                self._ids,
                *(self._call_library(texts[start:stop]) for start, stop in spans),
            ]
        )
        self._pieces = pa.concat_arrays([self._pieces, pieces])
        self._uses = np.concatenate([self._uses, np.ones(len(pieces), np.int32)])

    def _call_library(self, pieces: list[str]) -> pa.ListArray:
        if self._separator is not None:
            # Segments between added tokens are encoded independently, and one call is far cheaper than many.
            joined = self.tokenizer.id_to_token(self._separator).join(pieces)
            ids = np.array(
                self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[
                    0
                ].ids,
                np.int32,
            )
            separator_positions = np.flatnonzero(ids == self._separator)
            if len(separator_positions) == len(pieces) - 1:
                end_offsets = np.append(separator_positions, len(ids)) - np.arange(
                    len(pieces)
                )
                return build_list_array(
                    ids[ids != self._separator], np.append(0, end_offsets)
                )
        encodings = self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)

    def _make_room(self) -> None:
        while (
            len(self._pieces)
            and self._pieces.nbytes + self._ids.nbytes > self._remembered_bytes
        ):
            retained = np.argsort(-self._uses, kind="stable")[: len(self._uses) // 2]
            self._pieces, self._ids, self._uses = (
                self._pieces.take(retained),
                self._ids.take(retained),
                self._uses[retained] // 2,
            )


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer's JSON file (a few megabytes) so that executors don't need access to the path."""
    return spark.sparkContext.broadcast(read_text(spark, path))


@lru_cache(maxsize=2)
def get_encoder(tokenizer_json: str, remembered_bytes: int = CACHE_BYTES) -> Encoder:
    """Return this worker's cached encoder. It is single-threaded, since Spark runs one worker per core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    # Arrow's default allocator would retain the memory of old cache arrays as the cache grows.
    pa.set_memory_pool(pa.system_memory_pool())
    return Encoder(tokenizer_json, remembered_bytes)
