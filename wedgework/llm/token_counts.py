"""WordPiece token counting without materializing the tokens.

Greedy WordPiece tokenization repeatedly consumes the longest prefix of a word that is in the vocabulary.
Here the vocabulary is a trie. For when the next byte has no edge, each node stores a failure pop count (the
tokens emitted from the bytes read so far) and a failure link (the node for the remaining suffix). Each word
is therefore counted in one pass without backtracking (Song et al. 2021, "Fast WordPiece Tokenization").

Counting is a projection and requires no shuffle.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable

import regex
from pyspark.sql import Column, DataFrame

from wedgework.llm.blocks import BoundedCache, elementwise_udf
from wedgework.llm.text import sanitize_utf8

# A word is a single punctuation mark or ASCII symbol, or a sequence of other non-whitespace characters.
_WORD = regex.compile(r"[\p{P}$+<=>^`|~]|[^\s\p{P}$+<=>^`|~]+")

_COUNT_COLUMNS = ("n_tokens", "n_words", "n_unknown")
# The three counts are packed into one integer as digits in this base, so they can be summed together.
_BASE = 1 << 32
_ROOT, _STUCK = 0, -1


class WordPieceCounter:
    """The longest-match automaton of a vocabulary, in which a leading space marks the start of a word."""

    def __init__(self, pieces: Iterable[bytes]):
        self._edges: list[dict[int, int]] = [{}]
        terminal_nodes = {self._insert(piece) for piece in pieces if piece}
        self._failure = [_STUCK] * len(self._edges)
        self._popped = [0] * len(self._edges)
        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in self._edges[parent].items():
                link = (
                    (_ROOT, 1)
                    if node in terminal_nodes
                    else self._fail_over(parent, byte)
                )
                self._failure[node], self._popped[node] = link
                queue.append(node)
        self._known = BoundedCache(self._count_chunk)

    def _insert(self, piece: bytes) -> int:
        node = _ROOT
        for byte in piece:
            node = self._edges[node].setdefault(byte, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _fail_over(self, node: int, byte: int) -> tuple[int, int]:
        """Follow failure links until ``byte`` matches. Return the next node and the number of tokens popped."""
        n_popped = 0
        while (fallback := self._failure[node]) != _STUCK:
            n_popped += self._popped[node]
            node = fallback
            if byte in self._edges[node]:
                return self._edges[node][byte], n_popped
        return _STUCK, 0

    def count_word(self, word: bytes) -> int | None:
        """Return the number of tokens in ``word``, or ``None`` if greedy tokenization fails."""
        edges, node, count = self._edges, _ROOT, 0
        for byte in b" " + word:
            if (next_node := edges[node].get(byte)) is None:
                next_node, n_popped = self._fail_over(node, byte)
                if next_node == _STUCK:
                    return None
                count += n_popped
            node = next_node
        while node > _ROOT:
            count += self._popped[node]
            node = self._failure[node]
        return count if node == _ROOT else None

    def _count_chunk(self, chunk: bytes) -> int:
        words = (
            [chunk]
            if chunk.isalnum()
            else [word.encode() for word in _WORD.findall(chunk.decode())]
        )
        token_counts = [self.count_word(word) for word in words]
        n_unknown = token_counts.count(None)
        return (
            sum(filter(None, token_counts))
            + n_unknown
            + _BASE * (len(words) + _BASE * n_unknown)
        )

    def count_text(self, text: bytes) -> tuple[int, int, int]:
        """Count the tokens, words and unknown words in UTF-8 encoded text."""
        packed_counts, n_tokens = divmod(
            sum(map(self._known.__getitem__, text.split())), _BASE
        )
        n_unknown, n_words = divmod(packed_counts, _BASE)
        return n_tokens, n_words, n_unknown


def count_tokens(
    docs: DataFrame, pieces: Iterable[bytes], text: Column | str = "text"
) -> DataFrame:
    """Add ``n_tokens, n_words, n_unknown`` to ``docs``, overwriting any columns with those names.

    Words are split on whitespace, and each punctuation mark is a word. A word that cannot be tokenized into
    ``pieces`` counts as one unknown token, and word length is unlimited. All counts are 0 for null or empty
    text. Rows are processed independently, so duplicates are preserved and empty input returns no rows.
    """
    counter = docs.sparkSession.sparkContext.broadcast(WordPieceCounter(pieces))
    schema = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    counts = elementwise_udf(lambda data: counter.value.count_text(data), schema)(
        sanitize_utf8(text).cast("binary")
    )
    return docs.withColumns({name: counts[name] for name in _COUNT_COLUMNS})
