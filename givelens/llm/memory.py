"""A bounded memory of function results, for work that meets the same words again and again."""

from __future__ import annotations

from collections.abc import Callable

#: Most results that are remembered, and the longest text for which one is.
MEMORY_ENTRIES = 500_000
LONGEST_REMEMBERED = 100


class Remembered(dict):
    """Results of a function by text, forgotten when there are too many; those of very long texts aren't kept."""

    def __init__(self, function: Callable):
        self.function = function

    def __missing__(self, text):
        value = self.function(text)
        if len(text) <= LONGEST_REMEMBERED:
            if len(self) >= MEMORY_ENTRIES:
                self.clear()
            self[text] = value
        return value
