"""A keyed permutation of an integer range of any size, built on a Feistel network (Black and Rogaway 2002)."""

import hashlib
import math

ROUNDS = 10


class FeistelPermutation:
    """A pseudorandom permutation of ``range(size)``. A different ``key`` or ``tweak`` gives an independent one."""

    def __init__(self, key: bytes, tweak: str, size: int) -> None:
        self._size = size
        self._side = math.isqrt(size - 1) + 1
        self._seed = hashlib.sha3_256(
            hashlib.sha3_256(key).digest() + f"{size:x}:{tweak}".encode()
        ).digest()

    def encrypt(self, value: int) -> int:
        """Return the permuted position of ``value``.

        The network's domain size is a perfect square, so out-of-range results are encrypted again (cycle walking).
        """
        while True:
            left, right = divmod(value, self._side)
            for round_index in range(ROUNDS):
                left, right = (
                    right,
                    (left + self._scramble(round_index, right)) % self._side,
                )
            if (value := left * self._side + right) < self._size:
                return value

    def decrypt(self, value: int) -> int:
        """Invert ``encrypt``."""
        while True:
            left, right = divmod(value, self._side)
            for round_index in reversed(range(ROUNDS)):
                left, right = (
                    right - self._scramble(round_index, left)
                ) % self._side, left
            if (value := left * self._side + right) < self._size:
                return value

    def shift(self, value: int, offset: int) -> int:
        """Return the value ``offset`` positions later in the permuted order.

        Unlike ``encrypt``, a shift by one has no fixed points.
        """
        return self.decrypt((self.encrypt(value) + offset) % self._size)

    def _scramble(self, round_index: int, half: int) -> int:
        hasher = hashlib.shake_256(self._seed + f"{round_index}:{half:x}".encode())
        return int.from_bytes(hasher.digest(self._side.bit_length() // 8 + 16))
