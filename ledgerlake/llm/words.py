"""Words of many texts at once, as 64-bit hashes.

A word is a run of digits, Latin letters and any characters beyond ASCII;
A-Z count as a-z.  Working on the UTF-8 bytes of a whole batch keeps the cost
at a few nanoseconds a byte and creates no string per word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ledgerlake.llm.arrow import utf8_bytes

_ODD = np.uint64(0x9E3779B97F4A7C15)
_IS_WORD = np.zeros(256, bool)
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    _IS_WORD[_first : _last + 1] = True
_BYTE_VALUE = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64)
_BYTE_VALUE[0x41:0x5B] = _BYTE_VALUE[0x61:0x7B]
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


class Words(NamedTuple):
    """hashes, start and end (bytes in the batch) of every word; ``first[i]``
    is the number of the i-th text's first word, with one more at the end."""

    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that all bits depend on all others."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return values ^ (values >> np.uint64(33))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < size:
        steps = np.full(size, _ODD)
        steps[0] = 1
        _powers = np.cumprod(steps, dtype=np.uint64)
        steps[1:] = np.uint64(pow(int(_ODD), -1, 2**64))
        _inverses = np.cumprod(steps, dtype=np.uint64)
    return _powers, _inverses


def words_of(column: pa.Array, in_word: np.ndarray = _IS_WORD) -> Words:
    """The words of each text in ``column``; a null text has none.  ``in_word``
    tells for each of the 256 byte values whether words hold it."""
    data, offsets = utf8_bytes(column)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = in_word[data]
    new_text = np.zeros(len(data) + 1, bool)
    new_text[offsets] = True
    start = np.flatnonzero(inside[1:-1] & (~inside[:-2] | new_text[:-1]))
    end = np.flatnonzero(inside[1:-1] & (~inside[2:] | new_text[1:])) + 1
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * powers[: len(data)], out=sums[1:])
    hashes = mix((sums[end] - sums[start]) * inverses[start])
    return Words(hashes, start, end, np.searchsorted(start, offsets))
