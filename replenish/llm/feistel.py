"""Keyed permutations of values within their own format."""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Sequence
from math import prod


def permute(digits: Sequence[int], radices: Sequence[int], key: bytes, rounds: int = 8) -> list[int]:
    """Maps mixed-radix digits one to one onto digits of the same radices.

    An alternating Feistel network: each round adds a keyed function of one half
    to the other half, modulo its size.
    """
    cut = max(1, len(digits) // 2)
    sizes = [prod(radices[:cut]), prod(radices[cut:])]
    halves = [0, 0]
    for k, (digit, radix) in enumerate(zip(digits, radices)):
        halves[k >= cut] = halves[k >= cut] * radix + digit
    form = repr(tuple(radices)).encode()
    for k in range(rounds):
        side = k % 2
        message = b"%d|%d|%s" % (k, halves[1 - side], form)
        halves[side] = (halves[side] + int.from_bytes(hmac.digest(key, message, hashlib.sha256), "big")) % sizes[side]
    out = []
    for half, part in ((halves[1], radices[cut:]), (halves[0], radices[:cut])):
        for radix in reversed(part):
            half, digit = divmod(half, radix)
            out.append(digit)
    return out[::-1]


def permute_below(value: int, size: int, key: bytes) -> int:
    """Maps a number below `size` one to one onto the numbers below `size`, by walking the cycle of a larger range."""
    side = int(size**0.5) + 1
    while True:
        high, low = permute(divmod(value, side), (side, side), key)
        value = high * side + low
        if value < size:
            return value
