"""Repeatable hashing: the same inputs and seed give the same values on every run and engine."""

from __future__ import annotations

import random

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mersenne prime 2^31 - 1: modulus of the universal hash family (a*x + b) mod p.
MERSENNE_31 = 2147483647


def integer_key(col: Column) -> Column:
    """An integer id reduced modulo 2^31 - 1: distinct ids below the modulus stay distinct."""
    return F.pmod(col.cast("bigint"), F.lit(MERSENNE_31))


def hash_family(num_perm: int, seed: int) -> list[tuple[int, int]]:
    """``num_perm`` (a, b) pairs with 1 <= a < p and 0 <= b < p, drawn from ``seed``."""
    rng = random.Random(seed)
    return [(rng.randrange(1, MERSENNE_31), rng.randrange(0, MERSENNE_31)) for _ in range(num_perm)]


def universal_hash(x: Column, a: int, b: int) -> Column:
    """(a * x + b) mod (2^31 - 1) for 0 <= x < 2^31 - 1; the product stays below 2^62."""
    return F.pmod(F.lit(a) * x + F.lit(b), F.lit(MERSENNE_31))


def unit_interval(col: Column, seed: int) -> Column:
    """A repeatable value in [0, 1): the first 13 hex digits (52 bits) of md5 of
    ``'<value>:<seed>'``, scaled down."""
    digest = F.md5(F.concat(col.cast("string"), F.lit(f":{seed}")))
    return F.conv(F.substring(digest, 1, 13), 16, 10).cast("bigint").cast("double") / float(1 << 52)
