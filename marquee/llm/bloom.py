"""Bloom filters of bounded size that every task gets, for keys that are 64-bit hashes.

A false hit only lets a row through that a later exact step drops.  Past the largest size
such hits grow in number, never the memory.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame

from marquee.llm.word_hashes import mixed

#: Filter bits per key, and the largest filter (64 MB).
BITS_PER_KEY, MAX_BITS = 16, 1 << 29
BLOCK_BITS = 1 << 20


def _bits(keys, total_bits: int):
    """The two bits of each key."""
    import numpy as np

    mask = np.uint64(total_bits - 1)
    return mixed(keys) & mask, mixed(keys ^ np.uint64(0x5BD1E995)) & mask


def build(keys: DataFrame) -> bytes:
    """The filter of the one long column of ``keys``, a written table."""
    column = keys.columns[0]
    bits = BLOCK_BITS
    while bits < min(MAX_BITS, BITS_PER_KEY * keys.count()):
        bits *= 2

    def set_bits(batches: Iterator) -> Iterator:
        import numpy as np
        import pandas as pd

        flags: dict[int, np.ndarray] = {}
        for batch in batches:
            found = np.concatenate(_bits(batch[column].to_numpy(np.int64).view(np.uint64), bits))
            blocks = (found // np.uint64(BLOCK_BITS)).astype(np.int64)
            for block in np.unique(blocks).tolist():
                flags.setdefault(block, np.zeros(BLOCK_BITS, bool))[(found[blocks == block] % np.uint64(BLOCK_BITS)).astype(np.int64)] = True
        for block, block_flags in flags.items():
            yield pd.DataFrame({"block": [block], "bits": [np.packbits(block_flags).tobytes()]})

    merged = bytearray(bits // 8)
    size = BLOCK_BITS // 8
    # A few tasks build the filter, so that only a few copies of each block arrive.
    for row in keys.coalesce(4).mapInPandas(set_bits, "block long, bits binary").toLocalIterator():
        at = row.block * size
        both = int.from_bytes(merged[at : at + size], "little") | int.from_bytes(row.bits, "little")
        merged[at : at + size] = both.to_bytes(size, "little")
    return bytes(merged)


def may_hold(bloom: bytes, keys):
    """Whether each key may be in the filter; false only for keys that are not."""
    import numpy as np

    flags = np.frombuffer(bloom, np.uint8)
    is_set = lambda bit: (flags[bit >> np.uint64(3)] >> (np.uint64(7) - (bit & np.uint64(7))).astype(np.uint8)) & np.uint8(1)
    one, two = _bits(keys, 8 * len(bloom))
    return (is_set(one) & is_set(two)).astype(bool)
