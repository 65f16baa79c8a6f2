"""Byte-level BPE encoding and decoding, using a tree merge to encode long texts.

A long text is repeatedly halved, ignoring word boundaries, until the chunks are small enough. Spark
encodes the chunks in parallel and then merges siblings level by level. Tokens near a chunk boundary
may be incorrect, so a window around it is re-encoded, doubling in size until both ends match the
existing tokens. The result is identical to tokenizing the whole text at once.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barsieve.arguments import require_count
from barsieve.llm.arrays import sizes_to_offsets, run_starts
from barsieve.llm.corpus import text_or_empty
from barsieve.llm.shipping import broadcast_object, use_small_batches
from barsieve.llm.words import release_memory, text_chunks
from barsieve.sources.scratch import written

# Number of tokens that must match at each end of a window. Splitting a text shifts pre-tokenizer
# boundaries by at most a few characters, and within a word, the tokenization is correct if every
# adjacent token pair is correct.
_MATCHING_TOKENS = 8

# Per-task limits: bytes of text to encode at a time, and bytes of words to keep in the token cache.
_CHUNK_BYTES = 2 << 20
_CACHE_BYTES = 4 << 20

# The tokenizer uses a few hundred bytes of memory per input byte, so small inputs are fastest.
_CALL_BYTES = 512

# Bytes that map to themselves in a byte-level vocabulary. The rest map to code points from 256 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Lookup table of the leading UTF-8 bytes of control characters and all whitespace.
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def _get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and the data buffer of an Arrow string array."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class Vocabulary:
    """Maps the token IDs of a byte-level BPE tokenizer to their bytes."""

    def __init__(self, config: dict):
        non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
        byte_map = {256 + index: byte for index, byte in enumerate(non_printable)}
        vocab = config["model"]["vocab"].items()
        tokens = {
            token_id: text.translate(byte_map).encode("latin-1")
            for text, token_id in vocab
        }
        tokens |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        self.tokens = pa.array(
            [tokens.get(n, b"") for n in range(max(tokens) + 1)], pa.binary()
        )
        self.sizes = pc.binary_length(self.tokens).to_numpy()

    def bytes_of(self, ids: np.ndarray) -> bytes:
        valid_ids = ids[(ids >= 0) & (ids < len(self.tokens))]
        return (
            _get_string_buffers(self.tokens.take(valid_ids))[1].tobytes()
            if len(valid_ids)
            else b""
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode token IDs to text. Unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD."""
        return self.bytes_of(ids).decode(errors="replace")

    def starts_a_character(self, token_id: int) -> bool:
        return self.tokens[token_id].as_py()[0] & 0xC0 != 0x80


class Encoder:
    """Per-task tokenizer wrapper with a word-level token cache."""

    def __init__(self, config_json: str, vocabulary: Vocabulary):
        self.tokenizer = Tokenizer.from_str(config_json)
        self.vocabulary = vocabulary
        release_memory()
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        max_added_bytes = max(
            (len(token.content.encode()) for token in added_tokens), default=0
        )
        self.first_reach = 2 * _MATCHING_TOKENS + max_added_bytes
        self._known_words = pa.array([], pa.large_binary())
        self._known_tokens = pa.array([], pa.list_(pa.int32()))

    def encode(self, data: bytes) -> np.ndarray:
        encoding = self.tokenizer.encode(data.decode(), add_special_tokens=False)
        return np.array(encoding.ids, np.int32)

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text, reusing tokens per word as none crosses the space before a word."""
        offsets, data = _get_string_buffers(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_space = data[:-1] == ord(" ")
        is_boundary[:-2][is_space] = ~_MAY_BE_SPACE[data[1:][is_space]]
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = _to_binary_array(data, word_offsets).dictionary_encode()
        tokens = self._tokens_of(words.dictionary).take(words.indices)
        token_offsets = tokens.offsets.take(np.searchsorted(word_offsets, offsets))
        return pa.ListArray.from_arrays(token_offsets, tokens.values)

    def _tokens_of(self, words: pa.Array) -> pa.ListArray:
        # index_in builds its hash table from the second argument, so pass the smaller array there.
        word_indexes = pc.index_in(self._known_words, words).fill_null(-1).to_numpy()
        cache_indexes = np.full(len(words), -1)
        hits = np.flatnonzero(word_indexes >= 0)
        cache_indexes[word_indexes[hits]] = hits
        misses = np.flatnonzero(cache_indexes < 0)
        cache_indexes[misses] = len(self._known_words) + np.arange(len(misses))
        tokens = pa.concat_arrays(
            [self._known_tokens, self._encode_words(words.take(misses))]
        )
        if self._known_words.nbytes < _CACHE_BYTES:
            self._known_words = pa.concat_arrays(
                [self._known_words, words.take(misses)]
            )
            self._known_tokens = tokens
        return tokens.take(cache_indexes)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, batching space-prefixed ones, then split the tokens by word byte length."""
        offsets, data = _get_string_buffers(words)
        starts = offsets[:-1]
        second_bytes = data[np.minimum(starts + 1, offsets[1:] - 1)]
        needs_new_batch = (data[starts] != ord(" ")) | _MAY_BE_SPACE[second_bytes]
        batch_starts = starts[
            run_starts(np.cumsum(needs_new_batch), starts // _CALL_BYTES)
        ]
        parts = [
            self.encode(data[a:b].tobytes())
            for a, b in pairwise([*batch_starts, len(data)])
        ]
        ids = np.concatenate([np.empty(0, np.int32), *parts])
        token_offsets = np.searchsorted(
            sizes_to_offsets(self.vocabulary.sizes[ids]), offsets
        )
        return pa.ListArray.from_arrays(token_offsets.astype(np.int32), ids)

    def concatenate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge the token IDs of two adjacent texts, re-encoding around the boundary."""
        ids = np.concatenate([left, right])
        radius = self.first_reach
        while True:
            start = max(len(left) - radius, 0)
            end = min(len(left) + radius, len(ids))
            while start > 0 and not self.vocabulary.starts_a_character(ids[start]):
                start -= 1
            while end < len(ids) and not self.vocabulary.starts_a_character(ids[end]):
                end += 1
            old_ids = ids[start:end]
            new_ids = self.encode(self.vocabulary.bytes_of(old_ids))
            margin = _MATCHING_TOKENS
            left_matches = start == 0 or np.array_equal(
                new_ids[:margin], old_ids[:margin]
            )
            right_matches = end == len(ids) or np.array_equal(
                new_ids[-margin:], old_ids[-margin:]
            )
            if left_matches and right_matches:
                return np.concatenate([ids[:start], new_ids, ids[end:]])
            radius *= 2


def _require_plain_byte_level(config: dict) -> None:
    """Require a lossless byte-level BPE tokenizer, since windows are re-encoded from tokens."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    modifies_text = config["normalizer"] or pre_tokenizer.get("add_prefix_space")
    has_space_sensitive_tokens = any(
        " " in token["content"]
        or token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        for token in config["added_tokens"]
    )
    is_plain_bpe = model["type"] == "BPE" and not model.get("dropout")
    if (
        not (is_plain_bpe and is_byte_level)
        or modifies_text
        or has_space_sensitive_tokens
    ):
        raise ValueError(
            "expected a byte-level BPE tokenizer that leaves its input unchanged"
        )


class BpeCodec:
    """Encodes and decodes columns using a Hugging Face ``tokenizers`` file.

    The file has a fixed size, so it is read on the driver and broadcast. Special tokens in the
    input text are recognised, but none are added. Truncation and padding are disabled.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        _require_plain_byte_level(config)
        use_small_batches(spark)
        config_json = json.dumps(config | {"truncation": None, "padding": None})
        self._definition = broadcast_object(spark, config_json)
        self._vocabulary = broadcast_object(spark, Vocabulary(config))

    def encode(self, docs: DataFrame, piece_chars: int = 32_768) -> DataFrame:
        """Tokenize the documents, returning ``doc_id`` and ``token_ids`` for every row.

        Only texts longer than ``piece_chars`` are split and shuffled; this setting does not affect
        the tokens. Null and empty texts produce no tokens, and invalid UTF-8 becomes U+FFFD.
        Document IDs may be null or duplicated: each input row produces its own output row. Other
        columns are ignored, and empty input produces an empty result.
        """
        require_count("piece_chars", piece_chars)
        texts = docs.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
        is_long = F.length("text") > piece_chars
        chunks = _split_texts(texts.filter(is_long), piece_chars)
        leaves = written(self._encoded(chunks.groupBy(*chunks.columns).count()))
        max_depth = leaves.agg(F.max("depth")).first()[0] or 0

        nodes = leaves.filter(F.col("depth") == max_depth)
        for depth in reversed(range(max_depth)):
            nodes = self._joined(nodes).unionByName(
                leaves.filter(F.col("depth") == depth)
            )
        doc_ids = F.explode(F.array_repeat("doc_id", F.col("count").cast("int"))).alias(
            "doc_id"
        )
        roots = written(nodes) if max_depth else nodes
        return self._encoded(texts.filter(~is_long)).union(
            roots.select(doc_ids, "token_ids")
        )

    def _encoded(self, df: DataFrame) -> DataFrame:
        """Tokenize the ``text`` column and replace it with ``token_ids``."""
        config_bc = self._definition
        vocab_bc = self._vocabulary

        @F.arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = Encoder(config_bc.value, vocab_bc.value)
            for texts in batches:
                for chunk in text_chunks(
                    [pa.record_batch({"text": texts})], _CHUNK_BYTES
                ):
                    yield encoder.encode_all(chunk["text"])
                    release_memory()
            del encoder
            release_memory()

        return df.withColumn("token_ids", encode("text")).drop("text")

    def _joined(self, nodes: DataFrame) -> DataFrame:
        """Merge each pair of sibling nodes into their parent node."""
        config_bc = self._definition
        vocab_bc = self._vocabulary

        @F.arrow_udf("array<int>")
        def concatenate(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            encoder = Encoder(config_bc.value, vocab_bc.value)
            for left, right in batches:
                merged = map(
                    encoder.concatenate, _iter_id_arrays(left), _iter_id_arrays(right)
                )
                yield pa.array(merged, pa.list_(pa.int32()))

        parent_key = (F.col("depth") - 1).alias("depth"), F.shiftright(
            "place", 1
        ).alias("place")
        sides = [
            F.when(F.col("place") % 2 == side, F.col("token_ids")) for side in (0, 1)
        ]
        child_tokens = (F.first(side, ignorenulls=True) for side in sides)
        siblings = nodes.groupBy("doc_id", "text_hash", "count", *parent_key)
        return siblings.agg(concatenate(*child_tokens).alias("token_ids"))

    def decode(self, token_ids: Column | str) -> Column:
        """Decode each ID array to text, keeping special tokens. Null arrays are treated as empty."""
        vocab_bc = self._vocabulary

        @F.arrow_udf("string")
        def decode(id_lists: pa.Array) -> pa.Array:
            return pa.array(
                map(vocab_bc.value.decode, _iter_id_arrays(id_lists)), pa.string()
            )

        return decode(token_ids)

    def checked(self, encoded: DataFrame, keep_ids: bool = True) -> DataFrame:
        """Decode the output of ``encode`` and compute ``n_tokens`` and two SHA-256 checksums.

        ``ids_sha256`` hashes the IDs as little-endian 32-bit integers, and ``decoded_sha256`` hashes
        the decoded text. A single UDF over the IDs computes all of these, so Spark runs it in the
        same worker as the encoding UDF.
        """
        vocab_bc = self._vocabulary
        schema = "n_tokens long, ids_sha256 string, decoded_sha256 string"

        @F.arrow_udf(f"{schema}, token_ids array<int>" if keep_ids else schema)
        def checksum(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                rows = list(_iter_id_arrays(id_lists))
                columns = {
                    "n_tokens": pa.array(map(len, rows), pa.int64()),
                    "ids_sha256": _sha256(ids.astype("<u4").tobytes() for ids in rows),
                    "decoded_sha256": _sha256(
                        map(str.encode, map(vocab_bc.value.decode, rows))
                    ),
                }
                passthrough_columns = {"token_ids": id_lists} if keep_ids else {}
                yield pa.record_batch(columns | passthrough_columns).to_struct_array()

        return encoded.select("doc_id", checksum("token_ids").alias("all")).select(
            "doc_id", "all.*"
        )


def _iter_id_arrays(id_lists: pa.Array) -> Iterator[np.ndarray]:
    for ids in id_lists:
        yield (
            ids.values.drop_null().to_numpy() if ids.is_valid else np.empty(0, np.int32)
        )


def _split_texts(df: DataFrame, piece_chars: int) -> DataFrame:
    """Split each text into ``2 ** depth`` chunks of near-equal length, indexed by ``place``."""

    @F.arrow_udf("array<string>")
    def split(long_texts: pa.Array) -> pa.Array:
        def chunk_text(text: str) -> list[str]:
            num_chunks = 1 << (max(len(text) - 1, 0) // piece_chars).bit_length()
            offsets = (
                len(text) * index // num_chunks for index in range(num_chunks + 1)
            )
            return [text[start:end] for start, end in pairwise(offsets)]

        return pa.array(
            (chunk_text(text.as_py()) for text in long_texts), pa.list_(pa.string())
        )

    chunked = df.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), split("text").alias("all")
    )
    depth = F.bit_count(F.size("all") - 1).alias("depth")
    with_depth = chunked.select("doc_id", "text_hash", depth, "all")
    # A non-outer explode would make Spark run the UDF a second time to filter out empty arrays.
    return with_depth.select(
        "*", F.posexplode_outer("all").alias("place", "text")
    ).drop("all")


def _sha256(values: Iterable[bytes]) -> pa.Array:
    return pa.array(
        (hashlib.sha256(value).hexdigest() for value in values), pa.string()
    )
