"""Keyed, format-preserving permutations over any finite domain."""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import blake2b
from math import isqrt, prod

_ROUNDS = 10


class KeyedShift:
    """Shifts a value by ``step`` positions in a secret cyclic ordering of its domain.

    A Feistel network defines the ordering. Unlike the network alone, a step of 1 has no fixed
    points. A step of -1 inverts it.
    """

    def __init__(self, key: bytes, step: int) -> None:
        self._key = blake2b(key).digest()
        self._step = step

    def number(self, value: int, size: int, tweak: str) -> int:
        """Pseudonymize an integer in ``[0, size)``. Each ``tweak`` selects its own ordering."""
        position = self._permute(value, size, tweak, forward=True)
        return self._permute((position + self._step) % size, size, tweak, forward=False)

    def choices[Item](
        self, items: Sequence[Item], alphabets: Sequence[Sequence[Item]], tweak: str
    ) -> list[Item]:
        """Pseudonymize a sequence in which each item is drawn from its corresponding alphabet."""
        value = 0
        for item, alphabet in zip(items, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(item)
        value = self.number(value, prod(map(len, alphabets)), tweak)
        decoded = []
        for alphabet in reversed(alphabets):
            value, index = divmod(value, len(alphabet))
            decoded.append(alphabet[index])
        return decoded[::-1]

    def _permute(self, value: int, size: int, tweak: str, forward: bool) -> int:
        """Run the network on the smallest square domain >= ``size``, cycle-walking into range."""
        modulus = isqrt(size - 1) + 1
        keyed_hasher = blake2b(f"{tweak}/{size}/".encode(), key=self._key)

        def round_function(round_index: int, half: int) -> int:
            hasher = keyed_hasher.copy()
            hasher.update(b"%d/%d" % (round_index, half))
            return int.from_bytes(hasher.digest())

        while True:
            left, right = divmod(value, modulus)
            for round_index in range(_ROUNDS):
                if forward:
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
                else:
                    left, right = (
                        right - round_function(_ROUNDS - 1 - round_index, left)
                    ) % modulus, left
            if (value := left * modulus + right) < size:
                return value
