"""Fast exact passes of the online perceptron over examples that are visited many times.

Weights that start at zero stay within rounding errors of whole multiples ("steps") of the learning rate.  So a margin of
one step or more decides its prediction, whatever the rounding, and whole numbers are enough to find the mistakes.  Only a
margin of zero steps depends on how the doubles were rounded.  A stretch of examples is therefore visited twice: first in
whole numbers, with a guess for such ties, then its few updates are added up in doubles, in their order, which settles the
ties.  After a wrong guess the stretch is taken up again at that example.  The results are the bits of the plain rule.

The whole numbers of a block of examples are 16-bit lanes of one Python integer: the margins, first example on top, then
the weights.  One addition applies an update to all of them, and the highest set sign bit is the next mistake.
"""

from __future__ import annotations

import numpy as np

BLOCK = 128
# Examples after which the doubles are brought up to date; fewer after a wrong guess.
STRETCH = 8192
# A lane holds this much more than its number, so that it is never negative.
ZERO = 1 << 15
# Numbers stay below this. An unknown label is always a mistake, so its margin lane holds twice this much more.
LIMIT = 1 << 13


class Block:
    """Up to ``BLOCK`` examples: what turns weights into lanes, and by lane what a mistake adds to the lanes below it."""

    __slots__ = ("to_lanes", "effects")

    def __init__(self, to_lanes: np.ndarray, effects: list[int]):
        self.to_lanes, self.effects = to_lanes, effects


def lanes_of(value: int, n: int) -> int:
    """``n`` lanes that all hold ``value``."""
    return int.from_bytes(value.to_bytes(2, "little") * n, "little")


def make_blocks(codes: np.ndarray, y: np.ndarray) -> list[Block]:
    """Blocks of examples with codes 1, 0 and -1 and label codes 1, 0 and -1 (unknown)."""
    f, pad = codes.shape[1] + 1, -len(y) % BLOCK
    x = np.ones((len(y) + pad, f), np.float32)  # the threshold is the weight of a last code, 1, with its sign turned
    x[: len(y), :-1], x[len(y):] = codes, 0
    label = np.concatenate([y, np.zeros(pad, y.dtype)])
    x, label = x.reshape(-1, BLOCK, f), label.reshape(-1, BLOCK, 1)
    # A margin lane is at least ZERO where the prediction is wrong or a tie.
    lanes = np.zeros((len(x), BLOCK + f, f + 1), np.float32)
    lanes[:, :f, :f] = np.eye(f)
    lanes[:, f:, :f] = (np.where(label == 1, np.float32(-1), np.float32(1)) * x)[:, ::-1]
    lanes[:, :, f] = ZERO
    lanes[:, f:, f] += np.where(label == -1, 2 * LIMIT, 0)[:, ::-1, 0]
    change = np.where(label == 1, np.float32(1), np.float32(-1)) * x @ lanes[:, :, :f].transpose(0, 2, 1)
    change = (change + ZERO).astype("<u2")
    zeros = [lanes_of(ZERO, n) for n in range(BLOCK + f)]
    blocks = []
    for to_lanes, rows in zip(lanes, change):
        raw, size = rows.tobytes(), 2 * (BLOCK + f)
        effects = [0] * f + [int.from_bytes(raw[at * size: at * size + 2 * n], "little") - zeros[n]
                             for at, n in zip(range(BLOCK - 1, -1, -1), range(f, f + BLOCK))]
        blocks.append(Block(to_lanes, effects))
    return blocks


class OnlinePasses:
    """Examples that a perceptron visits many times; :meth:`visit` learns from a range of them in order."""

    def __init__(self, codes: np.ndarray, y: np.ndarray, alpha: float):
        self.codes, self.y, self.alpha = codes, y, alpha
        self.f = codes.shape[1] + 1
        self.blocks = [block for at in range(0, len(y), 64 * BLOCK) for block in make_blocks(codes[at: at + 64 * BLOCK], y[at: at + 64 * BLOCK])]
        self.below = [(1 << 16 * n) - 1 for n in range(BLOCK + self.f + 1)]
        self.signs = [lanes_of(ZERO, n) for n in range(BLOCK + self.f + 1)]
        self.stretch = BLOCK

    def visit(self, weights: np.ndarray, start: int, stop: int) -> tuple[np.ndarray, int, int]:
        """Learn from examples ``start`` to ``stop``; returns the weights, where it came to, and the mistakes.

        The last weight is the threshold with its sign turned.  It ends before ``stop`` only where weights are too far
        from whole steps or too large for a lane.
        """
        mistakes, known = 0, None
        while start < stop:
            steps = np.rint(weights / self.alpha)
            rest = weights - steps * self.alpha
            if not np.abs(rest).sum() < self.alpha / 4:
                break
            end, wrong, ties = self._find_mistakes(steps, rest, start, min(stop, start + self.stretch), known)
            if end == start:
                break
            after = self._updates(weights, wrong)
            known = None
            self.stretch = min(2 * self.stretch, STRETCH)
            if ties:
                at, seen, guess = np.array(ties).T
                terms = np.zeros((len(at), self.f + 1))
                terms[:, 1:-1] = self.codes[at] * after[seen, :-1]
                terms[:, -1] = after[seen, -1]
                truth = np.add.accumulate(terms, axis=1)[:, -1] >= 0
                missed = np.flatnonzero(truth != guess)
                if len(missed):
                    first = missed[0]
                    end, wrong, known = int(at[first]), wrong[: seen[first]], bool(truth[first])
                    self.stretch = max(self.stretch // 4, BLOCK)
            weights, start = after[len(wrong)], end
            mistakes += len(wrong)
        return weights, start, mistakes

    def _updates(self, weights: np.ndarray, wrong: list[int]) -> np.ndarray:
        """The weights before the first and after each of the updates, added in order."""
        at = np.array(wrong, dtype=np.int64)
        twice = at < 0
        at = np.where(twice, ~at, at)
        by = self.alpha * (np.where(self.y[at] == 1, 1, -1) - twice)
        after = np.empty((len(at) + 1, self.f))
        after[0] = weights
        np.multiply(self.codes[at], by[:, None], out=after[1:, :-1])
        after[1:, -1] = by
        return np.add.accumulate(after, axis=0, out=after)

    def _find_mistakes(self, steps: np.ndarray, rest: np.ndarray, start: int, stop: int,
                       known: bool | None) -> tuple[int, list[int], list[tuple[int, int, bool]]]:
        """Where it came to, the mistakes (``~i`` if a prediction of 1 met an unknown label), and the ties.

        A tie is its example, the number of mistakes before it, and the prediction: ``known`` for example ``start``, if
        given, and for others a guess by the ``rest`` that the weights have besides whole steps.
        """
        f, below, signs, y = self.f, self.below, self.signs, self.y
        wrong, ties, at, room = [], [], start, 0
        weights, rests = np.ones(f + 1, np.float32), np.zeros(f + 1, np.float32)
        weights[:f], rests[:f] = steps, rest / self.alpha
        far = ZERO + LIMIT
        while at < stop:
            if len(wrong) >= room:  # no number grows by more than 2 * f with a mistake
                room = len(wrong) + (LIMIT - float(np.abs(weights[:f]).sum())) / (2 * f) - BLOCK
                if len(wrong) >= room:
                    break
            number = at // BLOCK
            block, last = self.blocks[number], number * BLOCK + BLOCK + f - 1
            end = min(stop, last + 1 - f)
            effects, leaning = block.effects, None
            lanes = int.from_bytes((block.to_lanes @ weights).astype("<u2").tobytes(), "little") & below[last + 1 - at]
            todo = signs[f + BLOCK] ^ signs[last + 1 - end]
            while found := lanes & todo:
                top = found.bit_length()
                lane = (top >> 4) - 1
                margin = lanes >> top - 16 & 0xFFFF
                if ZERO < margin < far:
                    wrong.append(last - lane)
                    lanes = (lanes & below[lane]) + effects[lane]
                    continue
                i = last - lane
                label = int(y[i])
                lanes &= below[lane]
                positive = margin > far + LIMIT
                if margin == ZERO or margin == far + LIMIT:
                    if leaning is None:
                        leaning = block.to_lanes @ rests
                    positive = known if i == start and known is not None else bool((-leaning[lane] if label == 1 else leaning[lane]) >= 0)
                    ties.append((i, len(wrong), positive))
                if positive != label:
                    twice = positive and label == -1
                    wrong.append(~i if twice else i)
                    lanes += effects[lane] * (1 + twice)
            weights[:f] = np.frombuffer((lanes & below[f]).to_bytes(2 * f, "little"), "<u2")
            weights[:f] -= ZERO
            at = end
        return at, wrong, ties
