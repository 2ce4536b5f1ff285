"""Keyed permutations over arbitrary integer ranges (Black and Rogaway, 2002)."""

from __future__ import annotations

import hmac
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

ROUNDS = 10
MIN_KEY_BYTES = 16


@dataclass(frozen=True)
class KeyedPermutation:
    """Shifts values by ``steps`` positions in a key-dependent ordering of their domain.

    A Feistel network maps each value to its position in that ordering. Returning the value at the
    next position, rather than the position itself, avoids fixed points even in small domains.
    Negating ``steps`` gives the inverse permutation.
    """

    key: bytes = field(repr=False)
    steps: int = 1

    def __post_init__(self) -> None:
        if len(self.key) < MIN_KEY_BYTES:
            raise ValueError(f"a key has at least {MIN_KEY_BYTES} bytes")

    def number(self, value: int, size: int, tweak: str) -> int:
        """Permute an integer in ``[0, size)``. Each ``tweak`` selects a separate ordering."""
        position = self._walk(value, size, tweak, forwards=True)
        return self._walk((position + self.steps) % size, size, tweak, forwards=False)

    def choices(
        self, components: Sequence, domains: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute ``components``, one from each domain, as a single mixed-radix integer."""
        value = 0
        for component, domain in zip(components, domains):
            value = value * len(domain) + domain.index(component)
        value = self.number(value, math.prod(map(len, domains)), tweak)
        permuted = []
        for domain in reversed(domains):
            value, index = divmod(value, len(domain))
            permuted.append(domain[index])
        return permuted[::-1]

    def _walk(self, value: int, size: int, tweak: str, forwards: bool) -> int:
        """Cycle-walk the smallest enclosing square domain until the value is below ``size``."""
        modulus = math.isqrt(size - 1) + 1

        def round_function(round_index: int, half: int) -> int:
            message = f"{size} {round_index} {half} {tweak}".encode()
            return int.from_bytes(hmac.digest(self.key, message, "sha512"), "big")

        while True:
            left, right = divmod(value, modulus)
            if forwards:
                for round_index in range(ROUNDS):
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
            else:
                for round_index in reversed(range(ROUNDS)):
                    left, right = (
                        right - round_function(round_index, left)
                    ) % modulus, left
            value = left * modulus + right
            if value < size:
                return value
