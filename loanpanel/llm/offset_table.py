"""Many short byte strings in one array, joined without a Python object for each."""

from __future__ import annotations

import numpy as np


class OffsetTable:
    """Byte strings one after another, found by number."""

    def __init__(self, strings: dict[int, bytes]):
        self.size = np.zeros(max(strings, default=-1) + 1, np.int64)
        self.size[list(strings)] = [len(x) for x in strings.values()]
        self.start = np.r_[0, np.cumsum(self.size)[:-1]]
        self.data = np.frombuffer(b"".join(strings[i] for i in sorted(strings)), np.uint8)

    def joined(self, numbers: np.ndarray) -> bytes:
        """The strings of all `numbers`, in order."""
        size = self.size[numbers]
        end = np.cumsum(size)
        at = np.arange(end[-1] if len(end) else 0) + np.repeat(self.start[numbers] - end + size, size)
        return self.data[at].tobytes()
