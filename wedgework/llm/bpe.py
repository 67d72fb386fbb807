"""Byte-pair encoding (BPE) with a backtracking encoder and an offset-table decoder.

A token sequence is the byte-pair encoding of its text if and only if every adjacent pair is compatible,
meaning that encoding the pair's text yields the same two tokens. No merges therefore need to be applied.
The encoder takes the longest Aho-Corasick match at the current position, tries shorter tokens until one is
compatible with the previous token, and backtracks if none is. Failed positions are never retried, so the
runtime is linear in the text length (Berglund and van der Merwe 2023, "Formalizing BPE Tokenization").

Encoding and decoding are both projections and require no shuffle.
"""

from __future__ import annotations

import json
import math
import re
from array import array
from collections.abc import Mapping, Sequence
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from wedgework.functions.numeric import as_column
from wedgework.llm.blocks import BoundedCache, block_udf
from wedgework.llm.text import sanitize_utf8
from wedgework.llm.vocabularies import byte_of_letter, spelled_bytes

# Leading whitespace plus the following non-whitespace run. No word spans two such chunks. Python treats the
# four ASCII separators as whitespace, but Unicode and the tokenizers do not.
_CHUNK = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")

# Fast path: most chunks are one Latin-1 word plus punctuation, and the word can be mapped per character.
_PLAIN_CHUNK = re.compile(r"( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")
# A supported tokenizer must produce the same tokens for this text whether encoded in chunks or whole.
_PROBE_TEXT = "It's 2024,  said McÉlan.\n\n  (Really?) Yes! \tx\r\n"

# Code point offset that gives each end-of-word character its own symbol.
_WORD_END = 0x200


class BacktrackingEncoder:
    """Encodes single words that are already mapped to the byte-level alphabet."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        word_suffix: str = "",
    ):
        self._shift = _WORD_END if word_suffix else 0
        alphabet = [chr(code_point) for code_point in byte_of_letter()]
        symbols = {vocabulary[char]: char for char in alphabet}
        symbols |= {
            vocabulary[char + word_suffix]: chr(ord(char) + self._shift)
            for char in alphabet
        }
        self._n_ids = max(vocabulary.values()) + 1
        self._rank = [-1] * self._n_ids
        self._halves: dict[int, tuple[int, int]] = {}
        self._merge_rank: dict[int, int] = {}
        for rank, (first, second) in enumerate(merges):
            left, right, token = (
                vocabulary[first],
                vocabulary[second],
                vocabulary[first + second],
            )
            # A merge is unreachable if an earlier merge always consumes a character of either operand.
            if left in symbols and right in symbols and self._compatible((left, right)):
                symbols[token] = symbols[left] + symbols[right]
                self._rank[token], self._halves[token] = rank, (left, right)
                self._merge_rank[left * self._n_ids + right] = rank

        # The automaton scans words in reverse so that each match is reported at the token's start.
        self._tokens = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, token_text in symbols.items():
            self._tokens.add_word(token_text[::-1], token)
        self._tokens.make_automaton()
        self._length = [len(symbols.get(token, "")) for token in range(self._n_ids)]
        self._shorter = [
            self._longest_proper_prefix(symbols.get(token, ""))
            for token in range(self._n_ids)
        ]
        # Compute and cache pair compatibility lazily, since few of the possible pairs ever occur.
        self._fits = BoundedCache(self._compatible)

    def _longest_proper_prefix(self, token_text: str) -> int | None:
        prefixes = (token_text[last::-1] for last in range(len(token_text) - 2, -1, -1))
        return next(
            (self._tokens.get(prefix) for prefix in prefixes if prefix in self._tokens),
            None,
        )

    def _compatible(self, pair: tuple[int, int]) -> bool:
        """Undo two tokens' merges, latest first, and check that no merge across their boundary has priority."""
        rank = self._rank
        merge_rank = self._merge_rank
        n_ids = self._n_ids
        (left, right), rank_limit = pair, math.inf
        while merge_rank.get(left * n_ids + right, rank_limit) >= rank_limit:
            if rank[left] > rank[right]:
                rank_limit = rank[left]
                left = self._halves[left][1]
            elif rank[right] >= 0:
                # Rank ties go to the leftmost merge, which here is the one across the boundary.
                rank_limit = rank[right] + 1
                right = self._halves[right][0]
            else:
                return True
        return False

    def encode(self, word: str) -> list[int]:
        """Encode a non-empty word, returning the same token ids as applying the merges in order."""
        reversed_word = chr(ord(word[-1]) + self._shift) + word[-2::-1]
        # Positions count down to 0 at the last character. The longest match at each is reported first.
        longest_match = dict(list(self._tokens.iter(reversed_word))[::-1])
        length = self._length
        prefix_token = self._shorter
        compatible = self._fits
        tokens = []
        dead_ends = set()
        position = len(word) - 1
        token = longest_match[position]
        while position >= 0:
            if token is None:
                dead_ends.add(position)
                position += length[tokens[-1]]
                token = prefix_token[tokens.pop()]
            elif position - length[token] in dead_ends or (
                tokens and not compatible[tokens[-1], token]
            ):
                token = prefix_token[token]
            else:
                tokens.append(token)
                position -= length[token]
                token = longest_match.get(position)
        return tokens


class _TextEncoder:
    """Splits text into special tokens and words according to a tokenizer config, and encodes the words."""

    def __init__(self, config: dict):
        model = config["model"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._encoder = BacktrackingEncoder(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        # Normalization forms and character classes differ between Unicode versions, so delegate
        # normalization and pre-tokenization to the tokenizers library, using an empty vocabulary.
        steps = {name: config[name] for name in ("normalizer", "pre_tokenizer")}
        tokenizer = Tokenizer.from_str(
            json.dumps(steps | {"model": {"type": "BPE", "vocab": {}, "merges": []}})
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._special = {
            token["content"]: _pack_token_ids([token["id"]])
            for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._spelling = [
            "".join(self._cut(chr(code_point))) for code_point in range(256)
        ]
        self._chunks = BoundedCache(self._encode_chunk)
        self._words = BoundedCache(self._encode_word, capacity=680_000)
        if self._encode_text(_PROBE_TEXT) != b"".join(
            map(self._encode_word, self._cut(_PROBE_TEXT))
        ):
            raise ValueError(
                "only tokenizers whose words are whole runs of letters are supported"
            )

    def _cut(self, text: str) -> list[str]:
        normalized = (
            self._normalizer.normalize_str(text)
            if self._normalizer is not None
            else text
        )
        return [word for word, _ in self._splitter.pre_tokenize_str(normalized)]

    def _encode_word(self, word: str) -> bytes:
        return _pack_token_ids(self._encoder.encode(word))

    def _encode_chunk(self, chunk: str) -> bytes:
        if match := _PLAIN_CHUNK.fullmatch(chunk):
            return (
                self._words[match[1].translate(self._spelling)] + self._chunks[match[2]]
            )
        return b"".join(map(self._words.__getitem__, self._cut(chunk)))

    def _encode_text(self, text: str) -> bytes:
        return b"".join(
            self._special.get(part)
            or b"".join(map(self._chunks.__getitem__, _CHUNK.findall(part)))
            for part in self._special_pattern.split(text)
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        encoded = [self._encode_text(text) for text in texts.to_pylist()]
        ids = np.frombuffer(b"".join(encoded), np.int32)
        return pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, encoded)]) // ids.itemsize, ids
        )


def _pack_token_ids(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


class _OffsetTable:
    """Stores all tokens in one byte buffer, where token ``i`` spans offset ``i`` to offset ``i + 1``."""

    def __init__(self, config: dict):
        self._to_bytes = config["decoder"] is not None
        token_to_bytes = spelled_bytes if self._to_bytes else str.encode
        tokens = {
            token_id: token_to_bytes(token)
            for token, token_id in config["model"]["vocab"].items()
        }
        tokens |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        # The trailing empty entry is a sentinel for out-of-vocabulary ids.
        entries = [tokens.get(token_id, b"") for token_id in range(max(tokens) + 2)]
        self._lengths = np.array([len(entry) for entry in entries])
        offsets = np.cumsum([0, *self._lengths], dtype=np.int32)
        buffers = [
            None,
            pa.py_buffer(offsets.tobytes()),
            pa.py_buffer(b"".join(entries)),
        ]
        self._entries = pa.Array.from_buffers(pa.binary(), len(entries), buffers)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        unknown_id = len(self._entries) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        ids = np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        is_known = self._lengths[ids] > 0
        end_offsets = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        offsets = np.r_[0, np.cumsum(is_known)][np.r_[0, end_offsets]]
        tokens = pa.ListArray.from_arrays(offsets, self._entries.take(ids[is_known]))
        if not self._to_bytes:
            return pc.binary_join(tokens, b" ").cast(pa.string())
        texts = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


class BpeCodec:
    """Column functions for a byte-level BPE tokenizer in the ``tokenizer.json`` format.

    They give what the ``tokenizers`` library gives without added special tokens, truncation or padding.
    Each value is treated on its own, so they work beside any other columns, on repeated rows and on empty
    tables. Texts and words may have any length.
    """

    def __init__(self, spark: SparkSession, path: str | Path):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_tokenizer_options(config)
        self._encoder = spark.sparkContext.broadcast(_TextEncoder(config))
        self._table = spark.sparkContext.broadcast(_OffsetTable(config))

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids. Null or empty text yields no ids; special tokens map to their own ids."""
        encoder = self._encoder
        return block_udf(lambda texts: encoder.value.encode(texts), "array<int>")(
            sanitize_utf8(text)
        )

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to text, keeping special tokens and skipping null or unknown ids.

        A null array decodes to an empty string, and invalid UTF-8 becomes U+FFFD. If the tokenizer file
        defines no decoder, the raw vocabulary tokens are joined with spaces.
        """
        table = self._table
        decode_udf = block_udf(lambda id_lists: table.value.decode(id_lists), "string")
        return decode_udf(as_column(token_ids).cast("array<long>"))

    def round_trip(self, text: Column | str) -> Column:
        """Apply :meth:`encode` then :meth:`decode` in one pass, returning a ``token_ids, decoded`` struct."""
        encoder, table = self._encoder, self._table

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encoder.value.encode(texts)
            return pa.StructArray.from_arrays(
                [ids, table.value.decode(ids)], ["token_ids", "decoded"]
            )

        return block_udf(encode_and_decode, "token_ids array<int>, decoded string")(
            sanitize_utf8(text)
        )


def _validate_tokenizer_options(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    unsupported += ["add_prefix_space"] * bool(last_step.get("add_prefix_space"))
    for name in (
        "single_word",
        "lstrip",
        "rstrip",
        *["normalized"] * bool(config["normalizer"]),
    ):
        unsupported += [name] * any(token[name] for token in config["added_tokens"])
    decoder = config["decoder"] or last_step
    if (model["type"], last_step.get("type"), decoder.get("type")) != (
        "BPE",
        "ByteLevel",
        "ByteLevel",
    ):
        raise ValueError("only byte-level BPE tokenizers are supported")
    if unsupported:
        raise ValueError(f"unsupported tokenizer options: {', '.join(unsupported)}")
