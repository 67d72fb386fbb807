"""Helpers for locating and reading the vocabulary files of public tokenizers."""

from __future__ import annotations

import json
import os
from functools import cache
from pathlib import Path


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path to ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``.

    Only the driver reads the file; executors receive the data they need through Spark.
    """
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("pass the folder of the tokenizer files, or set TOKENIZER_DIR")
    return Path(directory, filename)


@cache
def byte_of_letter() -> dict[int, int]:
    """Return the mapping from code points to bytes used by byte-level vocabularies.

    Printable non-space bytes map to themselves; the rest use consecutive code points starting at U+0100.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    non_printable = sorted(set(range(256)).difference(printable))
    return {byte: byte for byte in printable} | dict(enumerate(non_printable, 256))


def spelled_bytes(token: str) -> bytes:
    """Decode a token from a byte-level vocabulary to its raw bytes."""
    return token.translate(byte_of_letter()).encode("latin-1")


def read_word_pieces(path: str | Path) -> list[bytes]:
    """Read the subword tokens of a vocabulary, marking word-initial tokens with a leading space.

    The file is either a byte-level ``.json`` tokenizer whose tokens include their leading space, or a
    WordPiece vocabulary with one token per line and a ``##`` prefix on continuation tokens.
    """
    content = Path(path).read_text(encoding="utf-8")
    if Path(path).suffix != ".json":
        lines = [line for line in content.split("\n") if line]
        return [
            (line[2:] if line.startswith("##") else f" {line}").encode()
            for line in lines
        ]
    model = json.loads(content)["model"]
    if model.get("end_of_word_suffix") or model.get("continuing_subword_prefix"):
        raise ValueError(f"{path} does not mark the start of a word by a leading space")
    return [spelled_bytes(token) for token in model["vocab"]]
