"""Numbers for words and for runs of words, computed for a whole text at a time.

A running sum of ``number[symbol] * BASE ** position`` gives the hash of any stretch as a
difference of two sums, brought back to position zero.  Bytes make up words in this way, and
words make up runs.  All arithmetic is modulo 2**64.
"""

from __future__ import annotations

import hashlib
from functools import cache

#: Odd, so that its powers can be undone.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)
#: Bytes of a text hashed at once; longer texts are cut at white space.
BLOCK_BYTES = 1 << 20
SPACES = b" \t\n\x0b\x0c\r"


def split_words(text: str | None) -> list[bytes]:
    """The text's words between ASCII white space, as UTF-8; none for null."""
    return (text or "").encode("utf-8").split()


def mixed(hashes):
    """Spread every input bit over the whole number."""
    import numpy as np

    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return hashes ^ (hashes >> np.uint64(32))


@cache
def _tables():
    """The number of each byte value, and whether it is white space."""
    import numpy as np

    numbers = [int.from_bytes(hashlib.md5(bytes([b])).digest()[:8], "little") for b in range(256)]
    return np.array(numbers, np.uint64), np.array([b in SPACES for b in range(256)])


@cache
def _power_table(base: int, size: int):
    import numpy as np

    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, base, np.uint64)]))


def _powers(base: int, count: int):
    """``base ** 0`` to ``base ** (count - 1)``, from a table kept by the worker."""
    size = BLOCK_BYTES if count <= BLOCK_BYTES else 1 << (count - 1).bit_length()
    return _power_table(base, size)[:count]


def _stretches(numbers, starts, ends):
    """The hash of each stretch ``[start, end)`` of a sequence of numbers."""
    import numpy as np

    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(numbers * _powers(BASE, len(numbers)))])
    return mixed((sums[ends] - sums[starts]) * _powers(INVERSE, len(numbers) + 1)[starts])


def word_hashes(text: str | None, lower: bool = False):
    """A 64-bit hash of each word between ASCII white space; ``lower`` turns A-Z into lower case."""
    import numpy as np

    data = (text or "").encode("utf-8")
    data = data.lower() if lower else data
    numbers, is_space = _tables()
    found, at = [np.empty(0, np.uint64)], 0
    while at < len(data):
        end = at + BLOCK_BYTES
        while end < len(data) and data[end] not in SPACES:
            end += 1
        block = np.frombuffer(data[at:end], np.uint8)
        edges = np.flatnonzero(np.diff(np.concatenate([[True], is_space[block], [True]])))
        if len(edges):
            found.append(_stretches(numbers[block], edges[::2], edges[1::2]))
        at = end
    return np.concatenate(found)


def run_hashes(hashes, length: int):
    """A hash of each run of ``length`` consecutive words, given the words' hashes."""
    import numpy as np

    starts = np.arange(max(0, len(hashes) - length + 1))
    return _stretches(hashes, starts, starts + length)


def sliding_minimum(values, width: int):
    """The smallest of each ``width`` consecutive values, by doubling."""
    import numpy as np

    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values
