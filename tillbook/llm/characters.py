"""Utilities for processing text as arrays of Unicode code points."""

import sys
from collections.abc import Callable

import numpy as np


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<i4")


def from_code_points(points: np.ndarray) -> str:
    return points.astype("<i4", copy=False).tobytes().decode("utf-32-le")


class CharacterLookupTable:
    """Memoized lookup that applies a per-character function to code point arrays. Results must be non-negative."""

    def __init__(self, function: Callable[[str], int]):
        self._function = function
        self._known = np.full(sys.maxunicode + 1, -1, "<i4")

    def __call__(self, points: np.ndarray) -> np.ndarray:
        values = self._known[points]
        if values.min(initial=0) >= 0:
            return values
        for point in np.unique(points[values < 0]).tolist():
            self._known[point] = self._function(chr(point))
        return self._known[points]
