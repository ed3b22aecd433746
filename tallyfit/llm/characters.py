"""Classify the characters of UTF-8 text without decoding it into Python strings."""

import sys
from collections.abc import Callable

import numpy as np

_UNKNOWN = 255


class CharacterClasses:
    """A lazily populated lookup table from code point to a small integer class id."""

    def __init__(self, classify: Callable[[str], int]):
        self._classify = classify
        self._by_byte = bytes(
            classify(chr(code_point)) for code_point in range(128)
        ) + bytes(128)
        self._by_point = np.full(sys.maxunicode + 1, _UNKNOWN, np.uint8)

    def of_bytes(self, content: np.ndarray) -> np.ndarray:
        """Return the class of the character each byte belongs to. Requires valid UTF-8."""
        classes = np.frombuffer(bytearray(content).translate(self._by_byte), np.uint8)
        non_ascii = np.flatnonzero(content >= 0x80)
        code_points = np.frombuffer(
            content[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        for code_point in np.unique(
            code_points[self._by_point[code_points] == _UNKNOWN]
        ):
            self._by_point[code_point] = self._classify(chr(code_point))
        byte_lengths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
        classes[non_ascii] = np.repeat(self._by_point[code_points], byte_lengths)
        return classes


def is_continuation_byte(content: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 continuation bytes."""
    return content & 0xC0 == 0x80
