"""Distributed training of L2-regularized linear models over sparse rows.

The training rows are packed once into blocks of bounded size, kept in executor
memory (spilling to disk). Each pass over them broadcasts the points to look at,
computes losses and gradients per block with NumPy and sums them, so only
model-sized vectors reach the driver. Several problems can be solved over the
same blocks: a pass then serves all of them. This path exists because MLlib has
no squared-hinge loss and fits one model at a time.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Generator, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from textlab.session import ship_by_value, small_batches

# Nonzeros in a block, 12 bytes each: few enough for a processor's cache.
BLOCK_NONZEROS = 250_000
# What the steps remembered by all searches of one fit may take on the driver, and the most steps of a search.
HISTORY_BYTES = 300_000_000
MOST_STEPS = 100
# Partial sums of one pass that go straight to the driver; larger ones are first added up by the executors.
DIRECT_BYTES = 2_000_000
SLICES = 4
# Bent rows get a data set of their own when they hold at most this share of all nonzeros, and few tasks when they are few.
BENT_SHARE = 0.3
NONZEROS_PER_TASK = 1_000_000
# Up to so many nonzeros of bent rows, 60 MB, one task finds a whole Newton step; more are spread over the cores.
NONZEROS_PER_STEP = 5_000_000


@dataclass
class Block:
    """Some training rows: labels in {-1, +1}, their numbers of nonzeros, and the nonzeros row by row.

    ``factors``, if present, holds for each row and problem what the row's values are
    multiplied by in that problem; NaN leaves the row out of it. ``held`` is the rows'
    state in a search that keeps some. Data sets hold the fields of blocks as plain tuples.
    """

    y: np.ndarray
    lengths: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    factors: np.ndarray | None = None
    held: np.ndarray | None = None

    @property
    def fields(self) -> tuple:
        return self.y, self.lengths, self.feature, self.value, self.factors, self.held

    def row_sums(self, values: np.ndarray) -> np.ndarray:
        """Sums of one value per nonzero over each row; 0 for a row without any."""
        sums, filled = np.zeros(len(self.y)), self.lengths > 0
        if filled.any():
            sums[filled] = np.add.reduceat(values, (np.cumsum(self.lengths) - self.lengths)[filled])
        return sums

    def per_nonzero(self, by_row: np.ndarray) -> np.ndarray:
        """Each row's value, repeated for its nonzeros."""
        return np.repeat(by_row, self.lengths)


def cut_blocks(batch: pa.RecordBatch, label_col: str, most: int, members_col: str | None = None) -> Iterator[Block]:
    """Blocks of at most ``most`` nonzeros, or of one row that has more."""
    indices, values = batch["indices"], batch["values"]
    ends = np.concatenate([[0], np.cumsum(indices.value_lengths().to_numpy(zero_copy_only=False))])
    feature, value = indices.flatten().to_numpy(), values.flatten().to_numpy()
    y = np.where(batch[label_col].to_numpy(zero_copy_only=False) == 1, 1.0, -1.0)
    factors = None
    if members_col:
        members = batch[members_col].flatten().to_numpy(zero_copy_only=False).reshape(len(y), -1)
        factors = np.where(members, 1.0, np.nan)
    first = 0
    while first < len(y):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + most, "right")) - 1)
        part = slice(ends[first], ends[last])
        lengths = np.diff(ends[first : last + 1])
        yield Block(y[first:last], lengths, feature[part], value[part], None if factors is None else factors[first:last].copy())
        first = last


def pack_rows(
    vectors: DataFrame,
    label_col: str = "label",
    most: int = BLOCK_NONZEROS,
    members_col: str | None = None,
    finish: Callable[[Block], None] | None = None,
) -> RDD:
    """Cache ``label, indices, values`` rows as blocks; a partition gives as many as its rows need.

    ``members_col`` names an array with one boolean per problem that tells whether the row
    takes part, and ``finish`` may then set the factors of the rows that do.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in cut_blocks(batch, label_col, most, members_col):
                if finish:
                    finish(block)
                yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(block.fields)], pa.binary())], ["block"])

    small_batches(vectors.sparkSession)
    packed = vectors.select(label_col, "indices", "values", *([members_col] if members_col else [])).mapInArrow(pack, "block binary")
    return packed.rdd.map(lambda r: pickle.loads(r.block)).persist(StorageLevel.MEMORY_AND_DISK)


def logistic_loss(z: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """ln(1 + exp(-z)) and its first two derivatives."""
    down = np.exp(-np.logaddexp(0.0, z))
    return np.logaddexp(0.0, -z), -down, down * (1.0 - down)


def squared_hinge_loss(z: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """max(0, 1 - z)^2 and its first two derivatives."""
    r = np.maximum(0.0, 1.0 - z)
    return r * r, -2.0 * r, np.where(r > 0, 2.0, 0.0)


LOSSES: dict[str, Callable] = {"logistic": logistic_loss, "squared_hinge": squared_hinge_loss}
# Losses that are straight, or flat, for most rows once a model is good.
BENT_FOR_FEW = {"squared_hinge"}


@dataclass
class Problem:
    """Minimize 0.5*|w|^2 (+ 0.5*b^2) + C * sum(loss); ``scale`` multiplies each feature, ``column`` picks the factors."""

    loss: str = "logistic"
    C: float = 1.0
    penalize_intercept: bool = False
    scale: np.ndarray | None = None
    column: int | None = None


@dataclass
class FitResult:
    weights: np.ndarray
    intercept: float
    objective: float
    gradient_norm: float
    iterations: int


def block_margins(block: Block, theta: np.ndarray, problem: Problem) -> np.ndarray:
    """w·x + b of each row; NaN for rows that the problem leaves out."""
    w = theta[:-1] if problem.scale is None else theta[:-1] * problem.scale
    m = block.row_sums(block.value * w[block.feature])
    return (m if problem.column is None else m * block.factors[:, problem.column]) + theta[-1]


def block_sum(block: Block, slope: np.ndarray, problem: Problem, features: int) -> np.ndarray:
    """The rows' vectors (with a 1 for the intercept), each times its ``slope``, summed."""
    by_row = slope if problem.column is None else slope * np.nan_to_num(block.factors[:, problem.column])
    total = np.zeros(features + 1)
    total[:-1] = np.bincount(block.feature, block.value * block.per_nonzero(by_row), features)
    if problem.scale is not None:
        total[:-1] *= problem.scale
    total[-1] = slope.sum()
    return total


def row_losses(block: Block, theta: np.ndarray, problem: Problem) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row's loss and its first two derivatives by y·m; 0 for rows that the problem leaves out."""
    z = block.y * block_margins(block, theta, problem)
    found = LOSSES[problem.loss](z)
    return found if problem.column is None else tuple(np.where(np.isnan(z), 0.0, x) for x in found)


def bent_rows(part: Iterator[tuple], bends: Callable[[Block], np.ndarray]) -> Iterator[tuple]:
    """The rows for which ``bends`` gives a second derivative above 0; ``held`` then has its columns, one per problem."""
    some: list[Block] = []

    def joined() -> tuple:
        columns = zip(*(b.fields for b in some))
        return tuple(None if c[0] is None else np.concatenate(c) for c in columns)

    for fields in part:
        b = Block(*fields)
        bend = bends(b)
        kept = bend.any(axis=1)
        nonzeros = b.per_nonzero(kept)
        some.append(Block(b.y[kept], b.lengths[kept], b.feature[nonzeros], b.value[nonzeros],
                          None if b.factors is None else b.factors[kept], bend[kept]))
        if sum(len(x.feature) for x in some) >= BLOCK_NONZEROS:
            yield joined()
            some.clear()
    if some:
        yield joined()


def bent_data(blocks: RDD, bends: Callable[[Block], np.ndarray], bent_nonzeros: int, nonzeros: int) -> RDD:
    """``bent_rows`` of all blocks as a data set: kept, and in few tasks, when they hold a small part of the nonzeros."""
    bent = blocks.mapPartitions(lambda part: bent_rows(part, bends))
    if bent_nonzeros <= BENT_SHARE * nonzeros:
        tasks = 1 + int(bent_nonzeros) // NONZEROS_PER_TASK
        bent = bent.repartition(tasks) if tasks < blocks.context.defaultParallelism else bent
        bent.persist(StorageLevel.MEMORY_AND_DISK)
    return bent


def block_bend(block: Block, bend: np.ndarray, direction: np.ndarray, problem: Problem) -> np.ndarray:
    """How the gradient of the loss over a block changes along ``direction``, given each row's second derivative."""
    along = np.where(bend > 0, bend * block_margins(block, direction, problem), 0.0)
    return block_sum(block, along, problem, len(direction) - 1)


def sum_blocks(blocks: RDD, compute: Callable[[Block], dict], size: int) -> dict:
    """Add up the tuples that ``compute`` gives per key for each block, about ``size`` numbers in all.

    Each core adds up its own blocks. Large sums are then cut into slices that executors add up,
    so the driver receives one total, however many tasks there are.
    """
    cores = blocks.context.defaultParallelism
    few = blocks.coalesce(cores) if blocks.getNumPartitions() > cores else blocks

    def partial(part: Iterator[tuple]) -> Iterator[tuple[np.ndarray, list]]:
        total, layout = None, []
        for fields in part:
            sums = compute(Block(*fields))
            layout = [(k, [np.shape(x) for x in values]) for k, values in sums.items()]
            flat = np.concatenate([np.ravel(x) for values in sums.values() for x in values])
            total = flat if total is None else np.add(total, flat, out=total)
        if total is not None:
            yield total, layout

    def sliced(found: tuple[np.ndarray, list]) -> Iterator[tuple[int, tuple[np.ndarray, list]]]:
        return ((at, (part, found[1])) for at, part in enumerate(np.array_split(found[0], SLICES)))

    def added(a: tuple[np.ndarray, list], b: tuple[np.ndarray, list]) -> tuple[np.ndarray, list]:
        return a[0] + b[0], a[1]

    sums = few.mapPartitions(partial)
    if 8 * size * few.getNumPartitions() <= DIRECT_BYTES:
        total, layout = sums.reduce(added)
    else:
        slices = sorted(sums.flatMap(sliced).reduceByKey(added, SLICES).collect(), key=lambda kv: kv[0])
        total, layout = np.concatenate([part for _, (part, _) in slices]), slices[0][1][1]
    result, at = {}, 0
    for k, shapes in layout:
        values = []
        for shape in shapes:
            end = at + int(np.prod(shape))
            values.append(total[at:end].reshape(shape)[()])
            at = end
        result[k] = tuple(values)
    return result


@dataclass
class Direction:
    """What a search yields to learn how the gradient changes along a vector from the point it asked for last."""

    vector: np.ndarray


@dataclass
class Line:
    """What a search yields to learn how steep the function is at ``start`` plus each of ``LENGTHS`` times ``step``."""

    start: np.ndarray
    step: np.ndarray


@dataclass
class Step:
    """What a search yields to get the step that ``conjugate`` finds from these; ``None`` leaves the work to the search."""

    gradient: np.ndarray
    enough: float
    most_turns: int


# From 0 to 2; one pass over the rows tells the slopes at all of them.
LENGTHS = np.append(0.0, 2.0 ** np.arange(-12.0, 1.5, 0.5))

Search = Generator[np.ndarray | Direction | Line | Step, tuple[float, np.ndarray] | np.ndarray, tuple[np.ndarray, float, np.ndarray, int]]


def dot(a: np.ndarray, b: np.ndarray) -> float:
    """Inner product on one thread: a search needs hundreds between two passes, and BLAS threads wait for busy cores."""
    return float(np.einsum("i,i->", a, b))


def steps_kept(features: int, searches: int = 1) -> int:
    """How many steps each of some searches may remember; long memories save many passes over the rows."""
    return int(np.clip(HISTORY_BYTES // (16 * (features + 1) * searches), 10, MOST_STEPS))


def lbfgs(x0: np.ndarray, max_iter: int = 1000, gtol: float = 1e-9, memory: int = MOST_STEPS) -> Search:
    """L-BFGS with a backtracking Armijo line search.

    A generator: it yields a point and is sent the value and gradient there, so
    that one pass over the data can serve several searches. It remembers the ``memory`` last
    steps; they only shape the next step, not where the search ends. Returns the point
    found, its value, its gradient and the iterations.
    """
    x = x0.copy()
    fx, g = yield x
    s_hist: list[np.ndarray] = []
    y_hist: list[np.ndarray] = []
    it = 0
    stalled = 0
    for it in range(1, max_iter + 1):
        if np.max(np.abs(g)) <= gtol:
            break
        q = g.copy()
        alphas = []
        for s, yv in zip(reversed(s_hist), reversed(y_hist)):
            rho = 1.0 / dot(yv, s)
            a = rho * dot(s, q)
            alphas.append((rho, a))
            q -= a * yv
        if s_hist:
            q *= dot(s_hist[-1], y_hist[-1]) / dot(y_hist[-1], y_hist[-1])
        else:
            q /= max(1.0, np.linalg.norm(g))
        for (s, yv), (rho, a) in zip(zip(s_hist, y_hist), reversed(alphas)):
            bcoef = rho * dot(yv, q)
            q += s * (a - bcoef)
        d = -q
        slope = dot(g, d)
        if slope >= 0:
            s_hist.clear()
            y_hist.clear()
            d = -g
            slope = -dot(g, g)
        step = 1.0
        while True:
            xn = x + step * d
            fn, gn = yield xn
            if fn <= fx + 1e-4 * step * slope or step < 1e-20:
                break
            # Near the optimum the objective stops resolving differences; a step
            # that keeps the value and shrinks the gradient still makes progress.
            if fn - fx <= 1e-12 * max(1.0, abs(fx)) and np.max(np.abs(gn)) < np.max(np.abs(g)):
                break
            step *= 0.5
        s, yv = xn - x, gn - g
        if dot(yv, s) > 1e-16 * max(1.0, dot(s, s)):
            s_hist.append(s)
            y_hist.append(yv)
            if len(s_hist) > memory:
                s_hist.pop(0)
                y_hist.pop(0)
        no_gain = fx - fn <= 1e-14 * max(1.0, abs(fx)) and np.max(np.abs(gn)) >= np.max(np.abs(g))
        stalled = stalled + 1 if no_gain else 0
        x, fx, g = xn, fn, gn
        if stalled >= 5:
            break
    return x, fx, g, it


def lowest_length(slopes: np.ndarray) -> float:
    """Where a convex function is lowest along a line, given its slopes at ``LENGTHS``; they are taken as straight in between."""
    up = np.flatnonzero(slopes >= 0)
    if not len(up) or up[0] == 0:
        return 1.0
    at = up[0]
    return float(LENGTHS[at - 1] - slopes[at - 1] * (LENGTHS[at] - LENGTHS[at - 1]) / (slopes[at] - slopes[at - 1]))


def conjugate(gradient: np.ndarray, enough: float, most_turns: int) -> Generator[Direction, np.ndarray, np.ndarray]:
    """The step that takes ``gradient`` to 0, by conjugate gradients, until the square of what is left is ``enough``."""
    step, left = np.zeros_like(gradient), -gradient
    toward, size = left, dot(left, left)
    for _ in range(most_turns):
        change = yield Direction(toward)
        length = size / dot(toward, change)
        step = step + length * toward
        left = left - length * change
        before, size = size, dot(left, left)
        if size <= enough:
            break
        toward = left + size / before * toward
    return step


def newton(x0: np.ndarray, max_iter: int = 1000, gtol: float = 1e-9, most_turns: int = 250, lines: bool = False) -> Search:
    """Newton's method for a convex function; conjugate gradients find each step, the more exactly the nearer the end.

    A generator like ``lbfgs`` that also yields a ``Direction`` and is sent the change of the gradient
    along it. It needs few points, however many rows the function sums over, and most directions
    are asked for when few rows have a bent loss. With ``lines`` it also yields a ``Step`` before it looks
    for one itself, and then a ``Line``, which pays when full steps are often too long.
    """
    x = x0.copy()
    fx, g = yield x
    first, it, stalled = np.sqrt(dot(g, g)), 0, 0
    for it in range(1, max_iter + 1):
        if np.max(np.abs(g)) <= gtol:
            break
        size = dot(g, g)
        enough = size * min(0.01, np.sqrt(size) / first)
        step = (yield Step(g, enough, most_turns)) if lines else None
        if step is None:
            step = yield from conjugate(g, enough, most_turns)
        slope, length = dot(g, step), 1.0
        if lines:
            length = lowest_length((yield Line(x, step)))
        while True:
            xn = x + length * step
            fn, gn = yield xn
            smaller = np.max(np.abs(gn)) < np.max(np.abs(g))
            # Near the optimum the objective stops resolving differences; the gradient still does.
            if fn <= fx + 1e-4 * length * slope or (smaller and fn - fx <= 1e-12 * max(1.0, abs(fx))) or length < 1e-20:
                break
            length *= 0.5
        stalled = 0 if smaller or fx - fn > 1e-14 * max(1.0, abs(fx)) else stalled + 1
        x, fx, g = xn, fn, gn
        if stalled >= 5:
            break
    return x, fx, g, it


def _penalty(problem: Problem, theta: np.ndarray) -> np.ndarray:
    return theta if problem.penalize_intercept else np.append(theta[:-1], 0.0)


def fit_problems(
    blocks: RDD, n_features: int, problems: Sequence[Problem], max_iter: int = 1000, gtol: float = 1e-6, start: np.ndarray | None = None
) -> list[FitResult]:
    """Solve several problems over the same blocks; each pass answers every open search that waits for it.

    Searches for losses that are bent for few rows use second derivatives. Those passes read only the
    bent rows, which are kept as a data set of their own once they are few.
    """
    sc = blocks.context
    shared = sc.broadcast(list(problems))
    start = np.zeros(n_features + 1) if start is None else start
    bent_for_few = {i for i, p in enumerate(problems) if p.loss in BENT_FOR_FEW}
    memory = steps_kept(n_features, max(1, len(problems) - len(bent_for_few)))
    searches = [newton(start, max_iter, gtol) if i in bent_for_few else lbfgs(start, max_iter, gtol, memory) for i in range(len(problems))]
    asked = {i: next(search) for i, search in enumerate(searches)}
    results: dict[int, FitResult] = {}
    empty = blocks.isEmpty()
    points, bent, at, bent_nonzeros, nonzeros = {}, None, None, 0, 0

    def losses(b: Block, points: dict[int, np.ndarray]) -> dict:
        sums, bends = {}, np.zeros(len(b.y), bool)
        for i, x in points.items():
            loss, slope, bend = row_losses(b, x, shared.value[i])
            sums[i] = loss.sum(), block_sum(b, slope * b.y, shared.value[i], n_features)
            if i in bent_for_few:
                bends |= bend > 0
        return {**sums, "nonzeros": (b.lengths[bends].sum(), len(b.value))}

    while asked:
        directions = {i: a.vector for i, a in asked.items() if isinstance(a, Direction)}
        if not directions:
            points = dict(asked)
            if bent:
                bent.unpersist()
                at.unpersist()
                bent = None
        elif not bent and not empty:
            columns = {i: column for column, i in enumerate(directions)}
            at = sc.broadcast({i: points[i] for i in directions})
            bent = bent_data(blocks, lambda b, at=at: np.stack([row_losses(b, x, shared.value[i])[2] for i, x in at.value.items()], axis=1),
                             bent_nonzeros, nonzeros)
        sent = sc.broadcast(directions or points)
        if empty:
            sums = {i: np.zeros(n_features + 1) if directions else (0.0, np.zeros(n_features + 1)) for i in sent.value}
        elif directions:
            sums = sum_blocks(bent, lambda b: {i: (block_bend(b, b.held[:, columns[i]], v, shared.value[i]),) for i, v in sent.value.items()},
                              len(directions) * (n_features + 1))
            sums = {i: found for i, (found,) in sums.items()}
        else:
            sums = sum_blocks(blocks, lambda b: losses(b, sent.value), len(points) * (n_features + 2) + 2)
            bent_nonzeros, nonzeros = sums.pop("nonzeros")
        sent.unpersist()
        for i, found in sums.items():
            p = problems[i]
            if directions:
                answer = _penalty(p, directions[i]) + p.C * found
            else:
                reg = _penalty(p, points[i])
                answer = 0.5 * reg.dot(reg) + p.C * found[0], reg + p.C * found[1]
            try:
                asked[i] = searches[i].send(answer)
            except StopIteration as end:
                x, fx, g, it = end.value
                results[i] = FitResult(x[:-1], float(x[-1]), float(fx), float(np.max(np.abs(g))), it)
                del asked[i]
    shared.unpersist()
    return [results[i] for i in range(len(problems))]


def fit_hinge(
    blocks: RDD, n_features: int, C: float = 1.0, margin_error: float = 0.01, width: float = 1.0, max_rounds: int = 100
) -> FitResult:
    """Minimize 0.5*(|w|^2 + b^2) + C * sum(max(0, 1 - y m)), a loss with a corner.

    The method of multipliers: every row has a multiplier, and its loss is
    replaced by a smooth one that touches the hinge where the multiplier says.
    Each round minimizes the smooth sum, then corrects the multipliers and narrows
    the smooth part from ``width`` on. Only rows near the corner have a bent loss, so most
    passes of Newton's method read few rows. The multipliers give
    a lower bound on the optimum, and the search ends when the gap to it proves
    that the margin of any row of length 1 is within ``margin_error`` of the optimum's.
    """
    sc = blocks.context
    plain = Problem(penalize_intercept=True)
    theta, it, accuracy = np.zeros(n_features + 1), 0, 0.5
    if blocks.isEmpty():
        return FitResult(theta[:-1], 0.0, 0.0, 0.0, 0)

    def raised(b: Block, short: np.ndarray, width: float) -> np.ndarray:
        return (0.0 if b.held is None else b.held) + short / width

    def corrected(b: Block, at: np.ndarray, width: float) -> tuple:
        b.held = np.clip(raised(b, 1.0 - b.y * block_margins(b, at, plain), width), 0.0, C)
        return b.fields

    def smooth(b: Block, at: np.ndarray, width: float) -> dict:
        short = 1.0 - b.y * block_margins(b, at, plain)
        up = raised(b, short, width)
        now = np.clip(up, 0.0, C)
        value, bent = now * width * (up - 0.5 * now), (up > 0) & (up < C)
        return {0: (value.sum(), C * np.maximum(short, 0.0).sum(), now.sum(), b.lengths[bent].sum(), len(b.value),
                    block_sum(b, -now * b.y, plain, n_features))}

    def bends(b: Block, at: np.ndarray, width: float) -> np.ndarray:
        up = raised(b, 1.0 - b.y * block_margins(b, at, plain), width)
        return np.where((up > 0) & (up < C), 1.0 / width, 0.0)[:, None]

    def slopes(b: Block, start: np.ndarray, step: np.ndarray, width: float) -> dict:
        up = raised(b, 1.0 - b.y * block_margins(b, start, plain), width)
        along = b.y * block_margins(b, step, plain)
        return {0: (np.array([-np.clip(up - x * along / width, 0.0, C).dot(along) for x in LENGTHS]),)}

    def whole_step(part: Iterator[tuple], gradient: np.ndarray, enough: float, most_turns: int) -> Iterator[np.ndarray]:
        rows, turns = [Block(*fields) for fields in part], conjugate(gradient, enough, most_turns)
        asked = next(turns)
        while True:
            try:
                asked = turns.send(asked.vector + sum(block_bend(b, b.held[:, 0], asked.vector, plain) for b in rows))
            except StopIteration as end:
                yield end.value
                return

    state = blocks
    for rounds in range(1, max_rounds + 1):
        search, bent = newton(theta, 1000, accuracy, lines=True), None
        asked = next(search)
        while True:
            sent = sc.broadcast((asked,) if isinstance(asked, np.ndarray) else tuple(vars(asked).values()))
            if isinstance(asked, Step):
                at = sc.broadcast(theta)
                bent = bent_data(state, lambda b, at=at, width=width: bends(b, at.value, width), bent_nonzeros, nonzeros)
                answer = None
                if bent_nonzeros <= NONZEROS_PER_STEP:
                    answer = bent.coalesce(1).mapPartitions(lambda part: whole_step(part, *sent.value)).first()
            elif isinstance(asked, Line):
                found, = sum_blocks(state, lambda b: slopes(b, *sent.value, width), len(LENGTHS))[0]
                answer = dot(asked.start, asked.step) + LENGTHS * dot(asked.step, asked.step) + found
            elif isinstance(asked, Direction):
                found, = sum_blocks(bent, lambda b: {0: (block_bend(b, b.held[:, 0], *sent.value, plain),)}, n_features + 1)[0]
                answer = asked.vector + found
            else:
                if bent is not None:
                    bent.unpersist()
                    bent = None
                theta = asked
                value, hinge, total, bent_nonzeros, nonzeros, grad = sum_blocks(state, lambda b: smooth(b, *sent.value, width), n_features + 6)[0]
                answer = 0.5 * dot(theta, theta) + value, theta + grad
            sent.unpersist()
            it += 1
            try:
                asked = search.send(answer)
            except StopIteration:
                break
        # The last sums belong to the last point asked for, which is the one found.
        objective, gap = 0.5 * dot(theta, theta) + hinge, 0.5 * dot(theta, theta) + hinge - total + 0.5 * dot(grad, grad)
        if 2.0 * np.sqrt(max(gap, 0.0)) <= margin_error or rounds == max_rounds:
            break
        before, state = state, state.map(lambda fields, at=theta, width=width: corrected(Block(*fields), at, width))
        state.persist(StorageLevel.MEMORY_AND_DISK).count()
        if before is not blocks:
            before.unpersist()
        width, accuracy = max(0.2 * width, min(width, 0.01)), float(np.clip(3e-3 * np.sqrt(max(gap, 0.0)), 1e-7, accuracy))
    if state is not blocks:
        state.unpersist()
    return FitResult(theta[:-1], float(theta[-1]), float(objective), float(gap), it)


def fit_linear(
    vectors: DataFrame,
    n_features: int,
    loss: str = "logistic",
    C: float = 1.0,
    penalize_intercept: bool = False,
    label_col: str = "label",
    max_iter: int = 1000,
    gtol: float = 1e-6,
) -> FitResult:
    """Fit one model over ``vectors``; the loss is ``logistic``, ``squared_hinge`` or ``hinge``."""
    blocks = pack_rows(vectors, label_col)
    try:
        if loss == "hinge":
            return fit_hinge(blocks, n_features, C)
        return fit_problems(blocks, n_features, [Problem(loss, C, penalize_intercept)], max_iter, gtol)[0]
    finally:
        blocks.unpersist()


ship_by_value(__name__)
