"""Tokenize batches of texts into flat arrays of words."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from barsieve.llm.arrays import SEED, hash_slices, mix, sizes_to_offsets, run_starts

# Approximate bytes of text a task processes at a time. A single longer text is not split.
CHUNK_BYTES = 6 << 20

# Byte translation tables that map word delimiters to spaces.
PRESERVE_CASE = bytes.maketrans(b"\t\n\v\f\r", b"     ")
LOWER_CASE = PRESERVE_CASE.lower()
LOWER_CASE_WITHOUT_PUNCTUATION = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in LOWER_CASE
)

# Masks that keep the first 0 to 8 bytes of a little-endian value.
_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)

# Below this passage size, calling the hash library costs more than hashing in NumPy.
_SHORT_BYTES = 128

# Number of passages hashed per batch, chosen so their arrays fit in the CPU cache.
_HASH_BATCH_SIZE = 1 << 13


def release_memory() -> None:
    """Return freed memory to the OS, since workers are reused and allocators retain peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks holding roughly ``chunk_bytes`` of ``text`` each."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        chunk_starts = run_starts(sizes_to_offsets(sizes)[:-1] // chunk_bytes)
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, end - start)
    release_memory()


class Words:
    """A tokenized batch of texts, with words indexed across the batch. Null texts have no words.

    ``data`` holds each word followed by one space, word ``i`` starts at ``offsets[i]``, and text
    ``t`` has ``counts[t]`` words starting at word index ``firsts[t]``.
    """

    def __init__(self, texts: pa.Array, translation: bytes = PRESERVE_CASE):
        encoded_texts = [
            text or b"" for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        data = np.frombuffer(
            b" ".join([b"", *encoded_texts, b""]).translate(translation), np.uint8
        )
        is_space = data == ord(" ")
        extra_spaces = np.flatnonzero(is_space[1:] & is_space[:-1])
        data = np.delete(data[1:], extra_spaces)
        self.data = data.tobytes()
        self.offsets = np.concatenate([[0], np.flatnonzero(data == ord(" ")) + 1])
        text_offsets = sizes_to_offsets([len(text) + 1 for text in encoded_texts])
        self.firsts = self.offsets.searchsorted(
            text_offsets - extra_spaces.searchsorted(text_offsets)
        )
        self.counts = np.diff(self.firsts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word, computed in 8-byte blocks for words of up to 32 bytes."""
        starts = self.offsets[:-1]
        lengths = np.diff(self.offsets) - 1
        blocks = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))
        hashes = mix(
            lengths.view(np.uint64), blocks[starts] & _MASKS.take(lengths, mode="clip")
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in (8, 16, 24):
            remaining_bytes = lengths[pending] - offset
            block = blocks[starts[pending] + offset] & _MASKS.take(
                remaining_bytes, mode="clip"
            )
            hashes[pending] = mix(hashes[pending], block)
            pending = pending[remaining_bytes > 8]
        hashes[pending] = self.passage_hashes(pending, pending + 1)
        return hashes

    def dictionary(self) -> tuple[np.ndarray, np.ndarray]:
        """Dictionary-encode the words, returning the distinct hashes and each word's index."""
        encoded = pa.array(self.hashes()).dictionary_encode()
        return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()

    def windows(self, lengths: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start word of each window of ``lengths`` words in a text."""
        window_counts = np.maximum(self.counts - lengths + 1, 0) * (self.counts > 0)
        text_indexes = np.repeat(np.arange(len(window_counts)), window_counts)
        return (
            text_indexes,
            np.arange(len(text_indexes))
            + (self.firsts - sizes_to_offsets(window_counts))[text_indexes],
        )

    def passage(self, start: int, end: int) -> bytes:
        """Return the words in ``[start, end)``, joined by spaces."""
        return self.data[self.offsets[start] : self.offsets[end] - 1]

    def passage_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the XXH64 hash of each ``passage``."""
        data, digest = self.data, xxhash.xxh64_intdigest
        hashes = np.empty(len(starts), np.uint64)
        for offset in range(0, len(starts), _HASH_BATCH_SIZE):
            batch = slice(offset, offset + _HASH_BATCH_SIZE)
            byte_starts = self.offsets[starts[batch]]
            byte_ends = self.offsets[ends[batch]] - 1
            is_short = byte_ends - byte_starts < _SHORT_BYTES
            hashes[batch][is_short] = hash_slices(
                data, byte_starts[is_short], byte_ends[is_short]
            )
            bounds = zip(byte_starts[~is_short].tolist(), byte_ends[~is_short].tolist())
            hashes[batch][~is_short] = [digest(data[a:b], SEED) for a, b in bounds]
        return hashes
