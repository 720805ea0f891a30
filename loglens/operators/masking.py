"""Client addresses masked so that a log can be passed on."""

from __future__ import annotations

from hashlib import blake2b, sha512

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def masked_address(ip: Column, key: bytes) -> Column:
    """``ip`` with its last group of digits replaced by three letters; null stays null.

    Behind the same first groups, the letters are a secret permutation of the possible last
    groups (keyed rounds over their number in base 26), so different addresses stay
    different and equal ones equal, whatever else the log holds. ``key`` travels inside
    the function, not in the query plan, which ends up in logs.
    """
    secret = sha512(key).digest()

    def letters(front: str, last: str) -> str:
        # "7", "07" and "007" are different texts: all numbers of one digit come first, then those of two and three.
        number = int(last) + (0, 10, 110)[len(last) - 1]
        high, low = divmod(number, 676)
        for turn in range(6):
            low = (low + draw(front, 2 * turn, high)) % 676
            high = (high + draw(front, 2 * turn + 1, low)) % 26
        return "".join(chr(97 + k) for k in (high, low // 26, low % 26))

    def draw(front: str, turn: int, other: int) -> int:
        return int.from_bytes(blake2b(f"{front} {turn} {other}".encode(), key=secret, digest_size=8).digest(), "big")

    @F.arrow_udf("string")
    def mask(addresses: pa.Array) -> pa.Array:
        different = addresses.dictionary_encode()
        parts = [a.rsplit(".", 1) for a in different.dictionary.to_pylist()]
        return pa.array([f"{front}.{letters(front, last)}" for front, last in parts], pa.string()).take(different.indices)

    return mask(ip)
