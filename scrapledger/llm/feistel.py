"""Keyed Feistel permutations over arbitrary integer ranges and strings of any length."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterable, Sequence

import numpy as np

_ROUNDS = 10


class FeistelPermutation:
    """Feistel network over ``[0, size)``, using the smallest modulus whose square covers the range.

    Out-of-range results are re-encrypted until they fall in range, a technique known as cycle
    walking (Black and Rogaway, 2002). Each ``domain`` name gives an independent permutation.
    """

    def __init__(self, key: bytes, domain: str, size: int):
        self.size = size
        self._modulus = math.isqrt(size - 1) + 1
        self._width = self._modulus.bit_length() // 8 + 1
        self._keyed = _keyed_hash(key, f"{domain}:{size:x}:".encode())

    def encrypt(self, value: int) -> int:
        """Apply the permutation to ``value``."""
        while True:
            left, right = divmod(value, self._modulus)
            for round_idx in range(_ROUNDS):
                left, right = (
                    right,
                    (left + self._mix(round_idx, right)) % self._modulus,
                )
            if (value := left * self._modulus + right) < self.size:
                return value

    def decrypt(self, value: int) -> int:
        """Apply the inverse permutation to ``value``."""
        while True:
            left, right = divmod(value, self._modulus)
            for round_idx in reversed(range(_ROUNDS)):
                left, right = (right - self._mix(round_idx, left)) % self._modulus, left
            if (value := left * self._modulus + right) < self.size:
                return value

    def neighbour(self, value: int, step: int, is_valid: Callable[[int], bool]) -> int:
        """Return the next (``step`` 1) or previous (``step`` -1) valid value in ciphertext order.

        ``value`` must be valid. Unlike plain encryption, this never maps a value to itself unless
        it is the only valid one.
        """
        ciphertext = self.encrypt(value)
        while True:
            ciphertext = (ciphertext + step) % self.size
            if is_valid(value := self.decrypt(ciphertext)):
                return value

    def _mix(self, round_idx: int, half: int) -> int:
        hasher = self._keyed.copy()
        hasher.update(bytes([round_idx]) + half.to_bytes(self._width))
        return int.from_bytes(hasher.digest(self._width + 8))


class StringPermutation:
    """Feistel network over mixed-radix digit strings, with each radix below 256.

    The two halves are the even and odd positions. Every output digit depends on every input digit,
    and runtime is linear in the number of digits.
    """

    def __init__(self, key: bytes, domain: str, radices: Sequence[int]):
        self._radices = np.array(radices)
        self._keyed = _keyed_hash(
            key, f"{domain}:{len(radices)}:".encode() + bytes(radices)
        )

    def neighbour(self, digits: Sequence[int], step: int) -> list[int]:
        """Return the next (``step`` 1) or previous (``step`` -1) string in ciphertext order."""
        ciphertext = self._run(np.array(digits), range(_ROUNDS), 1)
        carry = step
        for i, radix in enumerate(self._radices):
            carry, ciphertext[i] = divmod(ciphertext[i] + carry, radix)
            if not carry:
                break
        return self._run(ciphertext, reversed(range(_ROUNDS)), -1).tolist()

    def _run(self, digits: np.ndarray, rounds: Iterable[int], sign: int) -> np.ndarray:
        for round_idx in rounds:
            half = slice(round_idx % 2, None, 2)
            hasher = self._keyed.copy()
            hasher.update(
                bytes([round_idx])
                + digits[1 - round_idx % 2 :: 2].astype(np.uint8).tobytes()
            )
            shifts = np.frombuffer(hasher.digest(4 * len(digits[half])), "<u4").astype(
                np.int64
            )
            digits[half] = (digits[half] + sign * shifts) % self._radices[half]
        return digits


def _keyed_hash(key: bytes, purpose: bytes):
    return hashlib.shake_256(hashlib.sha256(key).digest() + purpose)
