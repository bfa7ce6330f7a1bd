"""Align two tokenizations of a batch of texts with a vectorized two-pointer merge."""

import numpy as np

from tickloom.llm.ragged import row_offsets, concat_ranges

# Longer texts are split into segments and merged in parallel, to avoid many iterations over a nearly empty vector.
STRETCH_TOKENS = 256
A_ENDS, B_ENDS = 1, 2
CUT = A_ENDS | B_ENDS


def merge_in_lockstep(
    a_ends: np.ndarray, b_ends: np.ndarray, a_sizes: np.ndarray
) -> np.ndarray:
    """Return the links between overlapping tokens in text order, each as a bitmask of which tokens end there.

    The texts are concatenated, with ``a_sizes`` A tokens each, and the ends are ascending byte offsets. The first link
    joins the first tokens of A and B. After each link, a pointer advances if its token has ended; a ``CUT`` means both
    have. Each iteration emits one link per active segment and drops the finished segments.
    """
    n_segments = -(-a_sizes // STRETCH_TOKENS)
    a = np.repeat(
        row_offsets(a_sizes)[:-1], n_segments
    ) + STRETCH_TOKENS * concat_ranges(0, n_segments)
    b = b_ends.searchsorted(np.where(a > 0, a_ends[a - 1], 0), "right")
    stop = np.append(a[1:], len(a_ends))
    # The pointer sum increases with every link, so using it as the output index orders the links without a sort.
    links = np.zeros(len(a_ends) + len(b_ends), np.uint8)
    while len(a):
        end_diff = a_ends.take(a) - b_ends.take(b)
        a_ended = (end_diff <= 0).view(np.uint8)
        b_ended = (end_diff >= 0).view(np.uint8)
        links[a + b] = A_ENDS * a_ended | B_ENDS * b_ended
        a += a_ended
        b += b_ended
        if not (active := a < stop).all():
            a, b, stop = a[active], b[active], stop[active]
    return links[links > 0]
