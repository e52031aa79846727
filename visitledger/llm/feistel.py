"""Keyed, format-preserving permutations of integer ranges and strings.

The construction is a Feistel network with cycle walking: Black and Rogaway, "Ciphers with Arbitrary Finite
Domains" (2002).
"""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Sequence
from math import isqrt, prod

_ROUNDS = 12


class Feistel:
    """A family of keyed permutations, one per tweak and domain size. Set ``inverse`` to invert them."""

    def __init__(self, key: bytes, inverse: bool = False):
        self._key = key
        self._inverse = inverse

    def number(self, value: int, domain_size: int, tweak: str) -> int:
        """Permute an integer within ``range(domain_size)``."""
        modulus = isqrt(domain_size - 1) + 1
        num_bytes = modulus.bit_length() // 8 + 9
        subkey = hmac.digest(self._key, f"{tweak}/{domain_size:x}".encode(), "sha256")

        def round_function(round_index: int, half: int) -> int:
            seed = subkey + bytes([round_index]) + half.to_bytes(num_bytes, "big")
            return int.from_bytes(hashlib.shake_256(seed).digest(num_bytes), "big")

        while True:
            left, right = divmod(value, modulus)
            for round_index in range(_ROUNDS):
                if self._inverse:
                    left, right = (
                        right - round_function(_ROUNDS - 1 - round_index, left)
                    ) % modulus, left
                else:
                    left, right = (
                        right,
                        (left + round_function(round_index, right)) % modulus,
                    )
            value = left * modulus + right
            if value < domain_size:
                return value

    def choices(
        self, values: Sequence, domains: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute several values as one mixed-radix number, so that each stays in its own domain."""
        packed = 0
        for value, domain in zip(values, domains, strict=True):
            packed = packed * len(domain) + domain.index(value)
        packed = self.number(packed, prod(map(len, domains)), tweak)
        permuted = []
        for domain in reversed(domains):
            packed, index = divmod(packed, len(domain))
            permuted.append(domain[index])
        return permuted[::-1]

    def characters(self, text: str, alphabets: Sequence[str], tweak: str) -> str:
        """Permute characters within their lowercase ``alphabets``, preserving case. Other characters are unchanged."""
        char_to_alphabet = {
            character: alphabet
            for alphabet in alphabets
            for character in alphabet + alphabet.upper()
        }
        permutable = [
            character.lower() for character in text if character in char_to_alphabet
        ]
        permuted = iter(
            self.choices(
                permutable,
                [char_to_alphabet[character] for character in permutable],
                tweak,
            )
        )

        def substitute(character: str) -> str:
            if character not in char_to_alphabet:
                return character
            return next(permuted).upper() if character.isupper() else next(permuted)

        return "".join(map(substitute, text))
