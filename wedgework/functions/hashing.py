"""Repeatable hashes for coloring vertices, bucketing edges and signing items.

Every hash is a function of the row's values and of explicit parameters. Nothing depends on
partitioning or on ``rand()``, so a task that is run again produces the same rows.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    concat_ws,
    conv,
    lit,
    md5,
    pmod,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, AtomicType, DataType, StructType, VariantType

DEFAULT_PRIME = 8191
DEFAULT_SEED = 42

# The greatest modulus for which a * (x mod prime) + b always fits in 64 bits.
MAX_PRIME = 2**31 - 1


@dataclass(frozen=True)
class HashPair:
    """The parameters of the affine hash ``(a * x + b) mod prime``."""

    a: int
    b: int
    prime: int = DEFAULT_PRIME

    def __post_init__(self) -> None:
        if not 2 <= self.prime <= MAX_PRIME:
            raise ValueError(
                f"prime must be between 2 and {MAX_PRIME}, got {self.prime}"
            )
        object.__setattr__(self, "a", self.a % self.prime)
        object.__setattr__(self, "b", self.b % self.prime)

    def of(self, x: Column | str) -> Column:
        """The hash of ``x``, from 0 to ``prime - 1``."""
        return affine_hash(x, self.a, self.b, self.prime)


# The (a, b) parameters of the first five repetitions or sketch rows when no seed is given.
DEFAULT_HASH_PAIRS = ((3456, 789), (1237, 4021), (7001, 55), (2718, 2818), (5923, 6007))


def hash_pairs(
    count: int, seed: int | None = None, prime: int = DEFAULT_PRIME
) -> tuple[HashPair, ...]:
    """``count`` hash functions drawn from ``seed``; without one, the standard pairs come first.

    A longer list starts with the shorter one, so adding repetitions keeps the earlier runs.
    """
    drawn = list(DEFAULT_HASH_PAIRS[:count]) if seed is None else []
    generator = random.Random(DEFAULT_SEED if seed is None else seed)
    while len(drawn) < count:
        drawn.append((generator.randrange(1, prime), generator.randrange(prime)))
    return tuple(HashPair(a, b, prime) for a, b in drawn)


def affine_hash(
    x: Column | str, a: Column | int, b: Column | int, prime: Column | int
) -> Column:
    """``(a * x + b) mod prime``, exact for any 64-bit ``x`` because ``x`` is reduced first."""
    return (pmod(x, lit(prime)).cast("long") * a + b) % prime


def edge_hash(u: Column | str, v: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """The first 32 bits of the MD5 of ``seed:u:v``, which any other system can reproduce."""
    digest = md5(concat_ws(":", lit(str(seed)), u, v))
    return conv(substring(digest, 1, 8), 16, 10).cast("long")


def md5_sign(item: Column | str, salt: str) -> Column:
    """+1 if the hex MD5 of ``salt:item`` starts with 0 to 7, else -1."""
    return when(md5(concat_ws(":", lit(salt), item)) < "8", 1).otherwise(-1)


def mixed_hash(salt: str | int, *columns: Column | str) -> Column:
    """A fast 64-bit hash that shows no pattern on consecutive or evenly spaced ids."""
    return xxhash64(lit(str(salt)), *columns)


def mixed_sign(item: Column | str, salt: str) -> Column:
    """+1 or -1 by :func:`mixed_hash`."""
    return when(mixed_hash(f"sign:{salt}", item) < 0, -1).otherwise(1)


def row_hash(rows: DataFrame, arrays: bool = False) -> Column:
    """A hash of each row's plain values, also those inside structs, and with ``arrays`` of their arrays."""

    def plain(value: Column, kind: DataType) -> Iterator[Column]:
        if (
            arrays
            and isinstance(kind, ArrayType)
            and not isinstance(kind.elementType, StructType)
        ):
            kind = kind.elementType
        if isinstance(kind, StructType):
            for field in kind:
                yield from plain(value[field.name], field.dataType)
        elif isinstance(kind, AtomicType) and not isinstance(kind, VariantType):
            yield value

    return mixed_hash("row", *plain(struct(*rows.columns), rows.schema))
