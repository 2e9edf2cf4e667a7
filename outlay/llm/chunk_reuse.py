"""Byte-level BPE encoding and decoding, with passages shared across documents encoded only once.

Content-defined chunking with a rolling hash splits a shared passage into the same chunks regardless of
its position. Spark counts chunks across the corpus and encodes the shared ones once. Each document's
encoding is then assembled by concatenating its chunks' tokens. A chunk boundary may split a token, so
the text around each boundary is re-encoded in an expanding window until the tokens stop changing.
"""

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col, desc
from tokenizers import decoders, pre_tokenizers
from xxhash import xxh3_64_intdigest

from outlay.llm.arrays import (
    segment_counts,
    build_list_array,
    build_string_array,
    flatten_strings,
    flatten_lists,
    lengths_to_offsets,
    expand_ranges,
)
from outlay.llm.encoding import Encoder, get_encoder, broadcast_tokenizer
from outlay.llm.workers import balanced_spans, map_partitions, map_texts, rebatch_texts

CHUNK_BYTES = 512
SHARED_TEXT_BYTES = 2**23
# Chunk assembly uses about 20 bytes of memory per input byte, and each boundary repair searches the whole cache.
_BATCH_BYTES = 2**20
_CACHE_BYTES = 12 * 2**20
_HASH_WINDOW = 16
_MIN_SHARED_BYTES = 64
_BYTE_HASHES = np.array(
    [xxh3_64_intdigest(bytes([byte])) & 0xFFFF for byte in range(256)], np.uint16
)
_NO_TOKEN = -1


def find_chunk_boundaries(
    data: np.ndarray, offsets: np.ndarray, chunk_bytes: int
) -> np.ndarray:
    """Return the sorted byte offsets of chunk boundaries, on average ``chunk_bytes`` apart.

    A chunk ends at the end of its document, or at a character boundary where the gear hash of the
    last 16 bytes is below a threshold.
    """
    rolling_hashes, width = _BYTE_HASHES.take(data), 1
    while width < _HASH_WINDOW:
        rolling_hashes[width:] += rolling_hashes[:-width] << width
        width *= 2
    boundaries = np.flatnonzero(rolling_hashes[:-1] < max(2**16 // chunk_bytes, 1)) + 1
    boundaries = boundaries[data[boundaries] & 0xC0 != 0x80]
    # A hash window must not span documents, and a short repeating pattern must not be split at every repetition.
    positions_in_doc = (
        boundaries - offsets[np.searchsorted(offsets, boundaries, "right") - 1]
    )
    boundaries = boundaries[positions_in_doc >= _HASH_WINDOW]
    return np.union1d(
        boundaries[np.diff(boundaries, prepend=0) >= _HASH_WINDOW], offsets
    )


def _byte_alphabet() -> dict[int, int]:
    """Map byte-level vocabulary code points to bytes. Non-printable bytes use code points starting at 256."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    extra_code_points = count(256)
    return {
        byte if byte in printable else next(extra_code_points): byte
        for byte in range(256)
    }


class ChunkCodec:
    """Chunk-based encoder and decoder for tokenizers whose tokens map losslessly to the input bytes."""

    def __init__(self, encoder: Encoder):
        tokenizer = encoder.tokenizer
        if not (
            encoder.cuts_safely
            and tokenizer.normalizer is None
            and isinstance(tokenizer.pre_tokenizer, pre_tokenizers.ByteLevel)
            and isinstance(tokenizer.decoder, decoders.ByteLevel)
        ):
            raise ValueError(
                "chunks can be reused only with a byte-level tokenizer that does not alter the text"
            )
        alphabet = _byte_alphabet()
        added_tokens = tokenizer.get_added_tokens_decoder()
        token_bytes = {
            token_id: (
                token.encode()
                if token_id in added_tokens
                else token.translate(alphabet).encode("latin-1")
            )
            for token, token_id in tokenizer.get_vocab().items()
        }
        # The last entry is an empty sentinel for out-of-vocabulary IDs.
        self._spellings = pa.array(
            [token_bytes.get(token_id, b"") for token_id in range(max(token_bytes) + 2)]
        )
        self._sizes = pc.binary_length(self._spellings).to_numpy()
        self._encoder = encoder

    def encode(
        self, texts: pa.StringArray, shared_chunks: dict[str, bytes], chunk_bytes: int
    ) -> pa.ListArray:
        """Encode each text to token IDs. ``shared_chunks`` maps pre-encoded chunks to their packed 32-bit IDs."""
        data, offsets = flatten_strings(texts)
        boundaries = find_chunk_boundaries(data, offsets, chunk_bytes)
        ids_by_offset = self._laid_out(
            self._stitched(build_string_array(data, boundaries), shared_chunks)
        )
        self._repair(
            ids_by_offset, data, offsets, joins=np.setdiff1d(boundaries, offsets)
        )
        is_token_start = ids_by_offset != _NO_TOKEN
        return build_list_array(
            ids_by_offset[is_token_start],
            lengths_to_offsets(segment_counts(is_token_start, offsets)),
        )

    def decode(self, id_lists: pa.ListArray) -> pa.StringArray:
        """Decode each list of token IDs to text. Unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD."""
        ids, offsets = flatten_lists(id_lists)
        clamped_ids = np.minimum(ids.view(np.uint32), len(self._sizes) - 1)
        data, token_offsets = flatten_strings(self._spellings.take(clamped_ids))
        byte_strings = build_string_array(data, token_offsets[offsets], pa.binary())
        return pa.array(
            [text.decode(errors="replace") for text in byte_strings.to_pylist()],
            pa.string(),
        )

    def _stitched(
        self, chunks: pa.StringArray, shared_chunks: dict[str, bytes]
    ) -> np.ndarray:
        texts = chunks.to_pylist()
        missing = [text for text in dict.fromkeys(texts) if text not in shared_chunks]
        local_chunks = dict(
            zip(
                missing,
                _pack_token_ids(
                    self._encoder.encode(pa.array(missing, pa.string()))
                ).to_pylist(),
            )
        )
        return np.frombuffer(
            b"".join(
                [
                    local_chunks[text] if text in local_chunks else shared_chunks[text]
                    for text in texts
                ]
            ),
            np.int32,
        )

    def _laid_out(self, ids: np.ndarray) -> np.ndarray:
        """Return the ID of the token starting at each byte offset, or ``_NO_TOKEN`` where none starts."""
        starts = lengths_to_offsets(self._sizes.take(ids))
        ids_by_offset = np.full(starts[-1], _NO_TOKEN, np.int32)
        ids_by_offset[starts[:-1]] = ids
        return ids_by_offset

    def _repair(
        self,
        ids_by_offset: np.ndarray,
        data: np.ndarray,
        offsets: np.ndarray,
        joins: np.ndarray,
    ) -> None:
        """Re-encode a window around each chunk boundary in ``joins``, updating ``ids_by_offset`` in place.

        Windows start and end at safe boundaries, so the converged result matches encoding the full text.
        """
        safe_boundaries = self._encoder.boundaries(data, offsets)
        radius = 1
        while len(joins):
            doc_idx = np.searchsorted(offsets, joins) - 1
            boundary_idx = np.searchsorted(safe_boundaries, joins)
            starts = np.maximum(
                safe_boundaries.take(boundary_idx - radius, mode="clip"),
                offsets[doc_idx],
            )
            stops = np.minimum(
                safe_boundaries.take(boundary_idx + radius - 1, mode="clip"),
                offsets[doc_idx + 1],
            )
            # Deduplicate windows, since chunk boundaries inside the same long word share one.
            starts, unique_idx = np.unique(starts << 32 | stops, return_index=True)
            joins = joins[unique_idx]
            starts = starts >> 32
            stops = stops[unique_idx]
            positions, window_offsets = expand_ranges(starts, stops)
            ids, _ = flatten_lists(
                self._encoder.encode(
                    build_string_array(data[positions], window_offsets)
                )
            )
            reencoded = self._laid_out(ids)
            has_changed = (
                segment_counts(reencoded != ids_by_offset[positions], window_offsets)
                > 0
            )
            ids_by_offset[positions] = reencoded
            joins, radius = joins[has_changed], 2 * radius


@lru_cache(maxsize=2)
def _get_codec(tokenizer_json: str) -> ChunkCodec:
    return ChunkCodec(get_encoder(tokenizer_json, _CACHE_BYTES))


def _pack_token_ids(id_lists: pa.ListArray) -> pa.BinaryArray:
    ids, offsets = flatten_lists(id_lists)
    return build_string_array(ids.view(np.uint8), 4 * offsets, pa.binary())


def _iter_shareable_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[tuple[pa.StringArray, np.ndarray]]:
    """Yield the chunks that meet the minimum size for reuse, along with their fingerprints."""
    for batch in rebatch_texts(batches, 2**18):
        data, offsets = flatten_strings(batch["text"])
        boundaries = find_chunk_boundaries(data, offsets, chunk_bytes)
        chunks = build_string_array(data, boundaries).filter(
            np.diff(boundaries) >= min(_MIN_SHARED_BYTES, chunk_bytes)
        )
        digests = map(
            xxh3_64_intdigest, chunks.cast(pa.binary()).to_numpy(zero_copy_only=False)
        )
        yield chunks, np.fromiter(digests, np.uint64).view(np.int64)


def _find_frequent_chunks(
    texts_df: DataFrame, chunk_bytes: int, budget: int
) -> np.ndarray:
    """Return the sorted fingerprints of the most frequent chunks, up to a total of ``budget`` bytes of text."""

    def fingerprint_chunks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunks, digests in _iter_shareable_chunks(batches, chunk_bytes):
            yield pa.record_batch(
                {"fingerprint": digests, "size": pc.binary_length(chunks)}
            )

    top_chunks = (
        map_partitions(texts_df, fingerprint_chunks, "fingerprint long, size int")
        .groupBy("fingerprint", "size")
        .count()
        .filter("count > 1")
        .orderBy(desc("count"), desc("size"), "fingerprint")
        .limit(2 * budget // chunk_bytes)
        .toArrow()
    )
    return np.sort(
        top_chunks["fingerprint"].to_numpy()[
            np.cumsum(top_chunks["size"].to_numpy()) <= budget
        ]
    )


def encode_shared_chunks(
    docs_df: DataFrame, tokenizer_bc: Broadcast, chunk_bytes: int, budget: int
) -> dict[str, bytes]:
    """Map the most frequent chunks, up to ``budget`` bytes of text, to their packed 32-bit token IDs."""
    texts_df = docs_df.select("text")
    frequent_digests = _find_frequent_chunks(texts_df, chunk_bytes, budget)
    if not len(frequent_digests):
        return {}

    def filter_frequent_chunks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunks, digests in _iter_shareable_chunks(batches, chunk_bytes):
            is_frequent = (
                frequent_digests.take(
                    np.searchsorted(frequent_digests, digests), mode="clip"
                )
                == digests
            )
            yield pa.record_batch({"text": chunks.filter(is_frequent)})

    def encode(chunks: pa.StringArray) -> dict[str, pa.Array]:
        return {
            "chunk": chunks,
            "ids": _pack_token_ids(
                get_encoder(tokenizer_bc.value, _CACHE_BYTES).encode(chunks)
            ),
        }

    chunks_df = map_partitions(
        texts_df, filter_frequent_chunks, "text string"
    ).distinct()
    return {
        chunk: bytes(ids)
        for chunk, ids in map_texts(
            chunks_df, encode, "chunk string, ids binary"
        ).collect()
    }


def encode_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    with_decoded: bool = False,
    chunk_bytes: int = CHUNK_BYTES,
    shared_text_bytes: int = SHARED_TEXT_BYTES,
) -> DataFrame:
    """Return one (``doc_id``, ``token_ids``) row per input row, identical to tokenizing the full text directly.

    ``with_decoded`` adds a ``decoded`` column with the round-tripped text. The most frequent chunks, up to
    ``shared_text_bytes``, are broadcast as a lookup table; other chunks are encoded once per batch, with the
    same result. Documents are never shuffled. Null or empty text produces no tokens, null and duplicate
    ``doc_id`` values are preserved, other columns are ignored, and empty input produces empty output.
    """
    spark = docs_df.sparkSession
    tokenizer_bc = broadcast_tokenizer(spark, tokenizer_path)
    shared_chunks_bc = spark.sparkContext.broadcast(
        encode_shared_chunks(docs_df, tokenizer_bc, chunk_bytes, shared_text_bytes)
    )

    def encode(texts: pa.StringArray) -> dict[str, pa.Array]:
        codec = _get_codec(tokenizer_bc.value)
        ids = codec.encode(texts, shared_chunks_bc.value, chunk_bytes)
        return (
            {"token_ids": ids, "decoded": codec.decode(ids)}
            if with_decoded
            else {"token_ids": ids}
        )

    output_schema = "token_ids array<int>" + ", decoded string" * with_decoded
    return map_texts(
        docs_df.select("doc_id", "text"), encode, output_schema, _BATCH_BYTES
    )


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids`` into one (``doc_id``, ``text``) row per input row, keeping special tokens.

    Null and unknown token IDs are skipped, and a null list decodes to an empty string.
    """
    tokenizer_bc = broadcast_tokenizer(encoded_df.sparkSession, tokenizer_path)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _get_codec(tokenizer_bc.value)
        for batch in batches:
            for start, stop in balanced_spans(
                4 * batch["token_ids"].value_lengths().to_numpy(), _BATCH_BYTES
            ):
                sub_batch = batch[start:stop]
                yield pa.record_batch(
                    {
                        "doc_id": sub_batch["doc_id"],
                        "text": codec.decode(sub_batch["token_ids"]),
                    }
                )

    ids = (
        coalesce(array_compact("token_ids"), array())
        .cast("array<int>")
        .alias("token_ids")
    )
    return map_partitions(
        encoded_df.select(col("doc_id").cast("long"), ids),
        decode,
        "doc_id long, text string",
    )
