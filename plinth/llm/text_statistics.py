"""Counts that describe a text's shape, for rules and quality models.

Words are runs of characters other than the six ASCII white-space characters.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from itertools import count

import numpy as np

#: The counts of :func:`text_counts`, in order.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_distinct", "n_upper", "n_lower", "n_digits", "n_marks", "n_pipes")
#: The model inputs of :func:`shape_features`, in order.
FEATURES = ("log_words", "word_length", "symbols_per_word", "dup_lines_per_word", "repeat_share",
            "distinct_share", "upper_share", "digit_share", "marks_per_word", "pipes_per_word")
SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\x0b\x0c\r"


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """How many words lie in a window of ``width`` words that the text holds twice or more."""
    n = len(words) - width + 1
    if n < 2:
        return 0
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    codes = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    keys = codes[:n]
    for i in range(1, width):
        if int(keys.max()) >= 2**62 // len(numbers):
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * len(numbers) + codes[i:i + n]
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    if not same.any():
        return 0
    again = np.zeros(n, bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    covered = np.zeros(len(words), bool)
    for i in range(width):
        covered[i:i + n] |= again
    return int(covered.sum())


def text_counts(texts: Iterable[str | None]) -> np.ndarray:
    """One row of :data:`COUNTS` for each text; a null text counts as empty."""
    rows = []
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        words = data.split()
        lines = [x for x in data.split(b"\n") if x and not x.isspace()]
        seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
        rows.append((
            len(words),
            len(data) - seen[128:192].sum() - sum(seen[c] for c in _SPACES),
            sum(seen[c] for c in SYMBOLS),
            len(lines) - len(set(lines)),
            repeated_words(words),
            len(set(words)),
            seen[65:91].sum(),
            seen[97:123].sum(),
            seen[48:58].sum(),
            seen[33] + seen[63],
            seen[124],
        ))
    return np.array(rows, np.int64).reshape(-1, len(COUNTS))


def shape_features(counts: np.ndarray) -> np.ndarray:
    """Length-free model inputs made from rows of :func:`text_counts`."""
    c = dict(zip(COUNTS, counts.astype(np.float64).T))
    words = np.maximum(c["n_words"], 1)
    return np.column_stack([
        np.log1p(c["n_words"]),
        c["word_chars"] / words,
        c["n_symbols"] / words,
        c["n_dup_lines"] / words,
        c["n_repeat_words"] / words,
        c["n_distinct"] / words,
        c["n_upper"] / np.maximum(c["n_upper"] + c["n_lower"], 1),
        c["n_digits"] / np.maximum(c["word_chars"], 1),
        c["n_marks"] / words,
        c["n_pipes"] / words,
    ])
