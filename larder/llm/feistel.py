"""Keyed permutations over integer domains of arbitrary size.

A Feistel network permutes the smallest square that covers the domain, cycle-walking until the
result is in range (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from hashlib import blake2b
from math import isqrt, prod

ROUNDS = 10


@dataclass(frozen=True)
class FeistelCipher:
    """A cipher with one permutation per domain size and tweak. Set ``inverse`` to decrypt."""

    key: bytes = field(repr=False)
    inverse: bool = False

    def __post_init__(self) -> None:
        if not 16 <= len(self.key) <= blake2b.MAX_KEY_SIZE:
            raise ValueError("A key must have 16 to 64 bytes")

    def permute(self, value: int, domain_size: int, tweak: str) -> int:
        """Apply the permutation to an integer in ``[0, domain_size)``."""
        modulus = isqrt(domain_size - 1) + 1

        def round_function(round_index: int, half: int) -> int:
            message = f"{round_index}:{half}:{domain_size}:{tweak}".encode()
            return int.from_bytes(blake2b(message, key=self.key).digest())

        left, right = divmod(value, modulus)
        while True:
            for round_index in range(ROUNDS):
                if self.inverse:
                    left, right = (
                        right - round_function(ROUNDS - 1 - round_index, left)
                    ) % modulus, left
                else:
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
            if left * modulus + right < domain_size:
                return left * modulus + right

    def permute_fields(
        self, values: Sequence, domains: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute a record as one mixed-radix integer, keeping each value in its own domain."""
        encoded = 0
        for value, domain in zip(values, domains):
            encoded = encoded * len(domain) + domain.index(value)
        encoded = self.permute(encoded, prod(map(len, domains)), tweak)
        permuted = []
        for domain in reversed(domains):
            encoded, index = divmod(encoded, len(domain))
            permuted.append(domain[index])
        return permuted[::-1]
