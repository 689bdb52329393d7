"""A bounded memory of answers that are asked for again and again."""

from __future__ import annotations


class Recent(dict):
    """Calls ``answer`` for a missing key and remembers at most ``limit`` answers.

    When half of them are new, the older half is forgotten, but for what was asked for since.
    """

    def __init__(self, limit: int):
        super().__init__()
        self.half, self.older = max(1, limit // 2), {}

    def answer(self, key):
        raise NotImplementedError

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.answer(key)
        if len(self) >= self.half:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value
