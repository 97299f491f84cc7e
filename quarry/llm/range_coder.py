"""Adaptive context-mixing range coder for blocks of token ids.

Three models predict the next id: order 2 and order 1 each name the id that
last followed the previous two ids or the previous id, and order 0 spreads its
share over all ids by how often they occurred. Their shares are mixed by how
sure the first two are and how often such guesses were right in this block, and
the mixed distribution drives an arithmetic coder.

A block is coded on its own: the models start empty. Its ids are laid out in
rows of equal length that are coded side by side, one column of ids at a time.
Each row has its own coder, while all rows share and teach the same models, so
a column costs a fixed number of array operations however many rows there are.
Whatever picks places in an array is kept as 64-bit numbers, which numpy takes
without converting them first.
"""

from __future__ import annotations

import numpy as np

MAX_ROWS = 16384
IDS_PER_ROW = 256
PAIR_SLOTS = 1 << 19
PAIR_STEP = 40_503  # spreads pairs of ids over the slots
SURE = 8  # levels of confidence in a guess
MIX_BITS, COUNT_BITS = 11, 20
TOTAL_BITS = np.uint64(MIX_BITS + COUNT_BITS)
MAX_IDS = 1 << (COUNT_BITS - 1)  # every id needs a share of the order-0 counts
ID_MASK = (1 << COUNT_BITS) - 1
# A guess and its confidence share one number. Per confidence, a wrong guess is kept but trusted less, or (0) replaced;
# a right one is trusted more.
WRONG = np.array([0, 0, 0] + [-2] * (SURE - 3), np.int32) << COUNT_BITS
RIGHT = np.array([1] * (SURE - 1) + [0], np.int32) << COUNT_BITS
TRUST = np.concatenate([WRONG, RIGHT])
NEW_GUESS = np.int32(1 << COUNT_BITS)
WORD = np.uint64(32)
WORD_MASK = np.uint64((1 << 32) - 1)
ONE = np.uint64(1)


class Mixer:
    """The three models of one block and the weights that mix them."""

    def __init__(self, vocabulary: int, rows: int):
        if not 0 < vocabulary <= MAX_IDS:
            raise ValueError(f"the vocabulary must have 1 to {MAX_IDS} ids")
        self.after_one = np.zeros(vocabulary, np.int32)
        self.after_two = np.zeros(PAIR_SLOTS, np.int32)
        self.counts = np.zeros(vocabulary, np.int64)
        # Per pair of confidences: how often neither guess, that of order 2, or only that of order 1 was right.
        self.outcomes = np.tile(np.array([2.0, 1.0, 1.0]), (2 * SURE * SURE, 1))
        self.last = np.zeros(rows, np.int64)
        self.before = np.zeros(rows, np.int64)
        self.news: list[tuple[np.ndarray, np.ndarray]] = []
        self.columns = 0
        self._refresh()

    def _refresh(self) -> None:
        """Bring the order-0 shares and the weights up to what was learnt so far."""
        if self.news:
            ids, outcomes = map(np.concatenate, zip(*self.news))
            self.counts += np.bincount(ids, minlength=len(self.counts))
            self.outcomes += np.bincount(outcomes, minlength=self.outcomes.size).reshape(self.outcomes.shape)
        self.news = []
        spare = (1 << COUNT_BITS) - len(self.counts)
        seen = max(1, self.counts.sum())
        self.starts = np.append(0, np.cumsum(1 + self.counts * spare // seen))
        mix = self.outcomes / self.outcomes.sum(axis=1, keepdims=True) * ((1 << MIX_BITS) - 1)
        two, one = mix[:, 1].astype(np.int64), mix[:, 2].astype(np.int64)
        # A guess gets its whole weight, while the rest is dealt out by the order-0 shares.
        self.two_weight, self.one_weight = two << COUNT_BITS, one << COUNT_BITS
        self.rest_weight = (1 << MIX_BITS) - two - one
        self.owners = None

    def predict(self) -> None:
        """Guesses and weights for the next id of every row."""
        self.slot = (self.before * PAIR_STEP + self.last) & (PAIR_SLOTS - 1)
        self.guesses = self.after_two[self.slot], self.after_one[self.last]
        two, one = (g.astype(np.int64) for g in self.guesses)
        self.two, self.one = two & ID_MASK, one & ID_MASK
        self.sure = two >> COUNT_BITS, one >> COUNT_BITS
        self.state = (self.two == self.one) * (SURE * SURE) + self.sure[0] * SURE + self.sure[1]
        self.a, self.b, self.c = self.two_weight[self.state], self.one_weight[self.state], self.rest_weight[self.state]

    def interval(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and width of each row's id in the mixed distribution."""
        start = self.starts[ids]
        low = self.c * start + self.a * (ids > self.two) + self.b * (ids > self.one)
        width = self.c * (self.starts[ids + 1] - start) + self.a * (ids == self.two) + self.b * (ids == self.one)
        return low, width

    def find(self, at: np.ndarray) -> np.ndarray:
        """The id whose interval holds ``at``, per row."""
        begin = self.c * self.starts[self.two] + self.b * (self.two > self.one)
        end = self.c * self.starts[self.two + 1] + self.b * (self.two >= self.one) + self.a
        at = np.where(at >= end, at - self.a, np.minimum(at, begin))
        begin, end = self.c * self.starts[self.one], self.c * self.starts[self.one + 1] + self.b
        at = np.where(at >= end, at - self.b, np.minimum(at, begin))
        if self.owners is None:
            self.owners = np.repeat(np.arange(len(self.counts)), np.diff(self.starts))
        # Both numbers are so small that the quotient of floats, cut off, is exact; whole numbers divide much slower.
        return self.owners[np.minimum((at / self.c).astype(np.int64), len(self.owners) - 1)]

    def learn(self, ids: np.ndarray) -> None:
        """Teach the models the ids that followed."""
        two_right, one_right = self.two == ids, self.one == ids
        new = ids.astype(np.int32) + NEW_GUESS
        for table, place, guess, sure, right in (
            (self.after_two, self.slot, self.guesses[0], self.sure[0], two_right),
            (self.after_one, self.last, self.guesses[1], self.sure[1], one_right),
        ):
            trust = TRUST[right * SURE + sure]
            table[place] = np.where(right | (trust < 0), guess + trust, new)
        self.news.append((ids, self.state * 3 + np.where(two_right, 1, one_right * 2)))
        self.before, self.last = self.last, ids
        self.columns += 1
        if self.columns & (self.columns - 1) == 0 or self.columns % 16 == 0:
            self._refresh()


def _layout(n: int) -> tuple[int, int]:
    rows = max(1, min(MAX_ROWS, n // IDS_PER_ROW))
    return rows, -(-n // rows)


def compress(ids: np.ndarray, vocabulary: int) -> bytes:
    """The coded bytes of ``ids``, whole numbers from 0 up to below ``vocabulary``; none for no ids."""
    n = len(ids)
    if not n:
        return b""
    rows, length = _layout(n)
    padded = np.zeros(rows * length, np.int64)
    padded[:n] = ids
    mixer = Mixer(vocabulary, rows)
    low, width = np.zeros(rows, np.uint64), np.full(rows, ~np.uint64(0))
    words, owners = [], []
    for column in np.ascontiguousarray(padded.reshape(rows, length).T):
        mixer.predict()
        start, share = mixer.interval(column)
        mixer.learn(column)
        unit = width >> TOTAL_BITS
        low += unit * start.view(np.uint64)
        width = unit * share.view(np.uint64)
        full = np.flatnonzero(width <= WORD_MASK)
        if len(full):
            edge, left = low[full], width[full]
            # A short interval across a word's edge is cut there, so that its first word is settled.
            across = (edge ^ (edge + left - ONE)) > WORD_MASK
            left = np.where(across, (~edge + ONE) & WORD_MASK, left)
            words.append((edge >> WORD).astype(np.uint32))
            owners.append(full)
            low[full], width[full] = edge << WORD, left << WORD
    words.append((low + WORD_MASK >> WORD).astype(np.uint32))
    owners.append(np.arange(rows))
    owner = np.concatenate(owners)
    by_row = np.argsort(owner, kind="stable")
    sizes = np.bincount(owner, minlength=rows).astype("<u4")
    return sizes.tobytes() + np.concatenate(words)[by_row].astype("<u4").tobytes()


def expand(coded: bytes, n: int, vocabulary: int) -> np.ndarray:
    """The ``n`` ids that :func:`compress` coded with the same ``vocabulary``."""
    if not n:
        return np.zeros(0, np.int32)
    rows, length = _layout(n)
    sizes = np.frombuffer(coded, "<u4", rows).astype(np.int64)
    words = np.append(np.frombuffer(coded, "<u4", offset=4 * rows), 0).astype(np.uint64)
    ends = np.cumsum(sizes)
    at = ends - sizes

    def take(which: np.ndarray) -> np.ndarray:
        place = at[which]
        at[which] += 1
        return words[np.where(place < ends[which], place, len(words) - 1)]

    everyone = np.arange(rows)
    code = take(everyone) << WORD | take(everyone)
    mixer = Mixer(vocabulary, rows)
    low, width = np.zeros(rows, np.uint64), np.full(rows, ~np.uint64(0))
    out = np.empty((length, rows), np.int32)
    for column in out:
        mixer.predict()
        unit = width >> TOTAL_BITS
        ids = mixer.find(((code - low) // unit).view(np.int64))
        column[:] = ids
        start, share = mixer.interval(ids)
        mixer.learn(ids)
        low += unit * start.view(np.uint64)
        width = unit * share.view(np.uint64)
        full = np.flatnonzero(width <= WORD_MASK)
        if len(full):
            edge, left = low[full], width[full]
            across = (edge ^ (edge + left - ONE)) > WORD_MASK
            left = np.where(across, (~edge + ONE) & WORD_MASK, left)
            code[full] = code[full] << WORD | take(full)
            low[full], width[full] = edge << WORD, left << WORD
    return out.T.reshape(-1)[:n]
