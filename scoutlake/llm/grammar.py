"""A run-length grammar of a sequence, made by recompression, that answers how far two places agree.

Each level rewrites the one below it. Block compression turns a run of one symbol into a
single symbol; pair compression splits the symbols into left and right ones, by their hash,
and joins every left symbol with a right one that follows it. Both look only at neighbouring
symbols, so equal parts of the sequence are rewritten alike, up to one symbol at each edge.
Two places are compared by going up while their symbols agree, then down to the first word
that differs: a few steps on each of O(log n) levels, for many pairs of places at once.
"""

from __future__ import annotations

import numpy as np

from scoutlake.llm.textarrays import mix

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class Grammar:
    """The levels of a sequence of 64-bit symbols.

    ``fixed`` marks separators, which are never joined with others. Each must occur once; the first
    and the last symbol are separators, so that no two places agree beyond one.
    """

    def __init__(self, symbols: np.ndarray, fixed: np.ndarray):
        #: For each level: its symbols, the level above's place of each, and where each of those begins.
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, bool]] = []
        parts, level = int(fixed.sum()), 0
        while len(symbols) >= 2 * parts:
            for pairs in (False, True):
                level += 1
                if pairs:
                    left = (mix(symbols + np.uint64(level)) & np.uint64(1)).astype(bool)
                    joined = left[:-1] & ~left[1:] & ~fixed[:-1] & ~fixed[1:]
                else:
                    joined = symbols[1:] == symbols[:-1]
                head = np.concatenate(([True], ~joined))
                begin = np.flatnonzero(head).astype(np.int32)
                self.levels.append((symbols, np.cumsum(head, dtype=np.int32) - 1, np.append(begin, np.int32(len(symbols))), pairs))
                sizes = np.diff(self.levels[-1][2])
                made = sizes > 1
                above = symbols[begin]
                if pairs:
                    above[made] = mix(above[made] * _A + symbols[begin[made] + 1])
                else:
                    above[made] = mix(above[made] * _B + sizes[made].astype(np.uint64))
                symbols, fixed = above, fixed[begin]
        self.top = symbols

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of different places, how many symbols agree from there on."""
        a, b = a.astype(np.int32), b.astype(np.int32)
        start, height = a.copy(), np.full(len(a), len(self.levels))
        active = np.arange(len(a))
        for h, (symbols, above, begin, pairs) in enumerate(self.levels):
            x, y = a[active], b[active]
            same = symbols[x] == symbols[y]
            inside = same & ((begin[above[x]] != x) | (begin[above[y]] != y))
            step, together = _agreeing(x, y, above[x], above[y], begin, pairs)
            x, y = np.where(inside, x + step, x), np.where(inside, y + step, y)
            up = same & (~inside | together)  # both are where a symbol above begins
            a[active], b[active] = np.where(up, above[x], x), np.where(up, above[y], y)
            height[active[~up]] = h
            active = active[up]
            if not len(active):
                break
        whole = active[self.top[a[active]] == self.top[b[active]]]
        a[whole] += 1
        b[whole] += 1
        for h in range(int(height.max(initial=0)) - 1, -1, -1):
            symbols, _, begin, pairs = self.levels[h]
            at = np.flatnonzero(height > h)
            x, y = begin[a[at]], begin[b[at]]
            step = np.where(symbols[x] == symbols[y], _agreeing(x, y, a[at], b[at], begin, pairs)[0], 0)
            a[at], b[at] = x + step, y + step
        return a - start


def _agreeing(x, y, above_x, above_y, begin, pairs):
    """How far two places with the same symbol agree inside the symbols above, and whether both of these then end."""
    if pairs:
        return np.ones(len(x), np.int32), np.ones(len(x), bool)
    left, right = begin[above_x + 1] - x, begin[above_y + 1] - y
    return np.minimum(left, right), left == right
