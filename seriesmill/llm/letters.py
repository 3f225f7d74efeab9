"""Texts as arrays of letters, for operators that slide windows over words."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLANK = 32


#: Every code point: itself if it is a letter, else a blank.
LETTER_OR_BLANK = np.fromiter((c if chr(c).isalpha() else BLANK for c in range(sys.maxunicode + 1)), np.uint32)


def letter_codes(text: str | None) -> np.ndarray:
    """The lower-case letters of a text as code points, with one blank around and between words."""
    codes = LETTER_OR_BLANK[np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le"), np.uint32)]
    blank = codes == BLANK
    repeated = blank[1:] & blank[:-1]
    return codes[np.append(True, ~repeated)]


def window_keys(codes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit key for each window of ``width`` letters."""
    n = max(0, len(codes) - width + 1)
    key = np.zeros(n, np.uint64)
    for i in range(width):
        key = (key ^ codes[i : n + i]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(29)
    return key
