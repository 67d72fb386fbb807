"""Keyed permutations of a range of integers (Black and Rogaway 2002)."""

from __future__ import annotations

import hashlib
import math

_FEISTEL_ROUNDS = 10


class Permutation:
    """A permutation of ``range(size)`` with no fixed points, determined by a secret key.

    ``inverse=True`` gives the inverse permutation for the same key.
    """

    def __init__(self, key: bytes, inverse: bool = False):
        if not key:
            raise ValueError("the key must not be empty")
        self._key = hashlib.blake2b(key).digest()
        self._step = -1 if inverse else 1

    def __call__(self, value: int, size: int, domain: str) -> int:
        """Permute ``value``, where ``0 <= value < size``. Each ``domain`` and size has its own permutation.

        The Feistel network shuffles the range, and each value maps to its successor in that order. Using
        the network directly would occasionally map a value to itself.
        """
        keyed_hasher = hashlib.blake2b(f"{domain}:{size}".encode(), key=self._key)
        position = _feistel_cycle_walk(value, size, keyed_hasher, forward=True)
        return _feistel_cycle_walk(
            (position + self._step) % size, size, keyed_hasher, forward=False
        )


def _feistel_cycle_walk(
    value: int, size: int, keyed_hasher: hashlib.blake2b, forward: bool
) -> int:
    """Permute over the smallest square domain covering the range, cycle-walking until the value is in range."""
    modulus = math.isqrt(size - 1) + 1

    def round_function(round_idx: int, half: int) -> int:
        hasher = keyed_hasher.copy()
        hasher.update(b":%x:%x" % (round_idx, half))
        return int.from_bytes(hasher.digest(), "big")

    left, right = divmod(value, modulus)
    while True:
        for round_idx in range(_FEISTEL_ROUNDS):
            if forward:
                left, right = right, (left + round_function(round_idx, right)) % modulus
            else:
                left, right = (
                    right - round_function(_FEISTEL_ROUNDS - 1 - round_idx, left)
                ) % modulus, left
        if (value := left * modulus + right) < size:
            return value
