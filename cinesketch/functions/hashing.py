"""Seeded linear hash families for MinHash.

A family is a list of (a_i, b_i) pairs and a modulus p; h_i(x) = ((x mod p) * a_i + b_i) mod p.
Coefficients are derived from SHA-256 of the text "<seed>:a:<i>" and "<seed>:b:<i>", so any
engine can recompute them. Reducing x modulo p first keeps every product inside 64 bits for
p < 2**31.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Modulus of the default family: the Mersenne prime 2**31 - 1.
MERSENNE_31 = 2147483647
DEFAULT_SEED = 42
DEFAULT_NUM_HASHES = 50


def seeded_draw(seed: int, name: str, i: int) -> int:
    """First 8 bytes, unsigned big-endian, of SHA-256 of the ASCII text 'seed:name:i'."""
    digest = hashlib.sha256(f"{seed}:{name}:{i}".encode("ascii")).digest()
    return int.from_bytes(digest[:8], "big")


def is_prime(n: int) -> bool:
    if n < 2:
        return False
    if n % 2 == 0:
        return n == 2
    f = 3
    while f * f <= n:
        if n % f == 0:
            return False
        f += 2
    return True


def next_prime(m: int) -> int:
    """Smallest prime strictly greater than m."""
    n = m + 1
    while not is_prime(n):
        n += 1
    return n


@dataclass(frozen=True)
class HashFamily:
    """Coefficients and modulus of one linear hash family."""

    a: tuple[int, ...]
    b: tuple[int, ...]
    p: int

    @property
    def size(self) -> int:
        return len(self.a)

    def hash_column(self, x: Column, i: int) -> Column:
        """h_i(x) as a long column; exact because (x mod p) * a + b < 2**63 for p < 2**31."""
        return F.pmod(F.pmod(x, F.lit(self.p)) * F.lit(self.a[i]) + F.lit(self.b[i]), F.lit(self.p))

    def hash_python(self, x: int, i: int) -> int:
        return ((x % self.p) * self.a[i] + self.b[i]) % self.p


def mersenne_family(num_hashes: int = DEFAULT_NUM_HASHES, seed: int = DEFAULT_SEED) -> HashFamily:
    """Family over p = 2**31 - 1 with a in 1..p-1 and b in 0..p-1."""
    p = MERSENNE_31
    a = tuple(1 + seeded_draw(seed, "a", i) % (p - 1) for i in range(num_hashes))
    b = tuple(seeded_draw(seed, "b", i) % p for i in range(num_hashes))
    return HashFamily(a, b, p)


def indexed_family(m: int, num_hashes: int = 100, seed: int = DEFAULT_SEED) -> HashFamily:
    """Family over dense indices 0..m-1: p the first prime above m, a in 1..m-1, b in 0..m-1."""
    if m < 2:
        raise ValueError("an indexed hash family needs at least two items")
    p = next_prime(m)
    a = tuple(1 + seeded_draw(seed, "a", i) % (m - 1) for i in range(num_hashes))
    b = tuple(seeded_draw(seed, "b", i) % m for i in range(num_hashes))
    return HashFamily(a, b, p)


# Modulus of the small family over raw ids, and of the wide one whose coefficients reach 2**32 - 1.
SMALL_PRIME = 100003
BILLION_PRIME = 1000000007


def small_prime_family(num_hashes: int = DEFAULT_NUM_HASHES, seed: int = DEFAULT_SEED) -> HashFamily:
    """Family over p = 100003, a in 1..p-1, b in 0..p-1; ids above p collide modulo p."""
    p = SMALL_PRIME
    a = tuple(1 + seeded_draw(seed, "a", i) % (p - 1) for i in range(num_hashes))
    b = tuple(seeded_draw(seed, "b", i) % p for i in range(num_hashes))
    return HashFamily(a, b, p)


def wide_coefficient_family(num_hashes: int = DEFAULT_NUM_HASHES, seed: int = DEFAULT_SEED) -> HashFamily:
    """Family over p = 10**9 + 7 with a and b in 1..2**32 - 1 (products stay below 2**62)."""
    p = BILLION_PRIME
    top = 2**32 - 1
    a = tuple(1 + seeded_draw(seed, "a", i) % top for i in range(num_hashes))
    b = tuple(1 + seeded_draw(seed, "b", i) % top for i in range(num_hashes))
    return HashFamily(a, b, p)
