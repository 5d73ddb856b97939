"""Terms of many texts at once, on the bytes of an Arrow column.

A term is a maximal run of ASCII letters, digits and characters beyond ASCII;
the latter are bytes of 128 and more in UTF-8.
"""

from __future__ import annotations

import numpy as np

TERM = np.zeros(256, bool)
TERM[48:58] = TERM[65:91] = TERM[97:123] = TERM[128:] = True


def term_spans(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all terms, and for each text the index of its first term (one more at the end).

    `at` holds where each text begins in `data`, and where the last one ends.
    """
    inside = np.concatenate(([False], TERM[data], [False]))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    # Texts lie side by side, so a run can go on from one text into the next; it is cut there.
    borders = at[1:-1]
    owner = np.searchsorted(starts, borders, "left") - 1
    cuts = np.unique(borders[(owner >= 0) & (ends[owner] > borders)]) if len(starts) else borders[:0]
    starts, ends = np.sort(np.concatenate((starts, cuts))), np.sort(np.concatenate((ends, cuts)))
    return starts, ends, np.searchsorted(starts, at)
