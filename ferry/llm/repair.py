"""Re-Pair grammar compression of token ids.

The most frequent pairs of neighbouring symbols are replaced by new symbols, again and again;
each new symbol is a rule that names its pair.  Rules and the lengths they
expand to are kept with the symbols, so any run of symbols can be decoded by itself.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# A pair needs this many occurrences to become a rule, and a round must save this share of the symbols.
LEAST_COUNT = 12
LEAST_SAVING = 0.02
BINS = 20


@dataclass
class Grammar:
    """``rules[i]`` is the pair that symbol ``first + i`` stands for, ``lengths[i]`` how many ids it expands to."""

    first: int
    rules: np.ndarray
    lengths: np.ndarray

    def sizes(self, symbols: np.ndarray) -> np.ndarray:
        """How many ids each symbol stands for."""
        rule, size = symbols >= self.first, np.ones(len(symbols), np.int64)
        size[rule] = self.lengths[symbols[rule].astype(np.int64) - self.first]
        return size

    def expansions(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rules one after another, and where each rule starts."""
        known: list[bytes] = []
        ids, first = self.rules.astype("<u4"), self.first
        texts = ids.tobytes()
        for i, (a, b) in enumerate(ids.tolist()):
            left = known[a - first] if a >= first else texts[8 * i:8 * i + 4]
            known.append(left + (known[b - first] if b >= first else texts[8 * i + 4:8 * i + 8]))
        return np.frombuffer(b"".join(known), "<u4"), np.cumsum(self.lengths) - self.lengths


def spot(codes: np.ndarray) -> np.ndarray:
    """A place from 0 to 2^BINS for each pair."""
    mixed = codes if codes.dtype == np.uint32 else (codes ^ codes >> np.uint64(29)).astype(np.uint32)
    mixed = (mixed ^ mixed >> np.uint32(15)) * np.uint32(0x9E3779B1)
    return mixed >> np.uint32(32 - BINS)


def compress(ids: np.ndarray, first: int, barrier: int) -> tuple[np.ndarray, Grammar]:
    """Symbols that stand for ``ids``, and their grammar.

    New symbols count up from ``first``.  No rule holds the id ``barrier``, so nothing is merged across it.
    Symbols stay within 16 bits if the ids do.
    """
    symbols, narrow = ids.astype(np.uint32), first < 1 << 16
    limit, code, half = (1 << 16, np.uint32, 16) if narrow else (1 << 31, np.uint64, 32)
    rules, lengths, after = [], [], first
    while len(symbols) > 1 and after < limit:
        codes = symbols[:-1].astype(code) << code(half) | symbols[1:]
        ordered = np.sort(codes)
        starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
        counts = np.diff(starts, append=len(ordered))
        often = np.flatnonzero(counts >= LEAST_COUNT)
        pairs, counts = ordered[starts[often]], counts[often]
        left, right = pairs >> code(half), pairs & code((1 << half) - 1)
        chosen = np.flatnonzero((left != barrier) & (right != barrier))
        chosen = chosen[np.argsort(-counts[chosen], kind="stable")][:max(1, (limit - after) // 3)]
        # Each pair gets a place in a table; of pairs that share one, the most frequent stays and the others wait for the next round.
        spots = spot(pairs[chosen])
        chosen = chosen[np.sort(np.unique(spots, return_index=True)[1])]
        if not len(chosen):
            break
        table = np.zeros(1 << BINS, np.uint16 if narrow else np.uint32)
        table[spot(pairs[chosen])] = np.arange(len(chosen))
        which = table[spot(codes)]
        at = np.flatnonzero(pairs[chosen][which] == codes)
        new = (after + which[at].astype(np.int64)).astype(np.uint32)
        # Of pairs that overlap, every other one of a run is replaced.
        starts = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        step = np.arange(len(at)) - np.repeat(starts, np.diff(starts, append=len(at)))
        at, new = at[step % 2 == 0], new[step % 2 == 0]
        size = np.concatenate((np.ones(first, np.int64), *lengths)) if lengths else None
        pair = np.stack((left[chosen], right[chosen]), 1).astype(np.int64)
        rules.append(pair)
        lengths.append(size[pair].sum(axis=1) if size is not None else np.full(len(pair), 2))
        after += len(chosen)
        shorter = symbols.copy()
        shorter[at] = new
        symbols = np.delete(shorter, at + 1)
        if len(at) < LEAST_SAVING * len(shorter):
            break
    if not rules:
        return symbols, Grammar(first, np.zeros((0, 2), np.int64), np.zeros(0, np.int64))
    return symbols, Grammar(first, np.concatenate(rules), np.concatenate(lengths))


def expand(symbols: np.ndarray, grammar: Grammar, flat: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """The ids that ``symbols``, whole or a part, stand for."""
    pool, starts = flat or grammar.expansions()
    rule = symbols >= grammar.first
    which = symbols[rule].astype(np.int64) - grammar.first
    size = grammar.sizes(symbols)
    ids = np.repeat(symbols.astype("<u4"), size)
    inside, within = np.repeat(rule, size), grammar.lengths[which]
    begin = np.cumsum(within) - within
    ids[inside] = pool[np.repeat(starts[which] - begin, within) + np.arange(within.sum())]
    return ids
