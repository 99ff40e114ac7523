"""A gated recurrent network over symbols, with a class-factored softmax. It runs inside tasks.

A symbol's probability is that of its class times its own within the class. Symbols are numbered
from the commonest down, and class c starts at symbol c ** 2, so common symbols lie in small
classes. A class's probability is factored in the same way, over groups of classes. A prediction
thus costs well under the root of the number of symbols. The last symbol is its own class and group.

Documents lie end to end in one stream, each closed by ``END``, which also resets the state. The
stream is cut into lanes that advance side by side, one window at a time. The state is carried from
window to window; gradients stop at a window's start.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil, isqrt, log
from typing import NamedTuple

import numpy as np

END_SYMBOL = 0

Weights = dict[str, np.ndarray]
# Takes the name of some weights and their gradient.
GradientCallback = Callable[[str, np.ndarray], None]

_SCORING_LANES, _SCORING_TOKENS = 512, 16384
# Output weights and biases stay within these sums, so exponentials fit single precision unshifted.
_LOGIT_RANGE, _BIAS_RANGE = 55.0, 25.0

# The output weights: of symbols within their class, classes within their group, and groups.
_FACTORS = ("members", "classes", "groups")
_SHARED_WEIGHTS = ("input", "recurrent", "classes", "groups")
# How far one occurrence of a rare symbol moves its own weights, per unit of gradient.
_EMBEDDING_STEP, _MEMBER_STEP = 1.0, 0.1


class _Activations(NamedTuple):
    """A window's activations by step, unit and lane, as the backward pass needs them."""

    embedded: np.ndarray
    carried: np.ndarray
    before: np.ndarray
    recurrent: np.ndarray
    gates: np.ndarray
    after: np.ndarray


def pad_vocab_size(symbols: int) -> int:
    """The number of symbols, rounded up to fill an even number of classes."""
    return (2 * ceil(symbols**0.5 / 2)) ** 2


def initialize_weights(
    counts: np.ndarray, embedding: int, hidden: int, seed: int
) -> Weights:
    """Weights that predict symbols by their ``counts``: those of whole classes, and one more.

    The last row of ``input``, ``groups``, ``classes`` and ``members`` is a bias.
    """
    random = np.random.default_rng(seed)
    weights = {
        "embedding": random.normal(0, 0.3, (counts.size, embedding)),
        "input": random.normal(0, embedding**-0.5, (embedding + 1, 3 * hidden)),
        "recurrent": random.normal(0, 0.5 * hidden**-0.5, (hidden, 3 * hidden)),
    }
    # Units start with memories from one symbol to some tens of them.
    weights["input"][-1] = np.pad(np.linspace(-2, 3, hidden), (0, 2 * hidden))
    shares = np.maximum(counts / counts.sum(), np.exp(-_BIAS_RANGE))
    chances = {}
    for name in _FACTORS[:-1]:
        starts = _compute_class_offsets(len(shares) - 1)
        pooled = np.add.reduceat(shares, starts)
        chances[name], shares = (
            shares[:-1] / np.repeat(pooled[:-1], np.diff(starts)),
            pooled,
        )
    for name, chance in (chances | {"groups": shares}).items():
        weights[name] = np.vstack([np.zeros((hidden, len(chance))), np.log(chance)])
    return {name: values.astype(np.float32) for name, values in weights.items()}


def log_probabilities(weights: Weights, stream: np.ndarray) -> np.ndarray:
    """The natural log probability of each symbol, given all earlier ones of its document."""
    starts = np.concatenate([[0], np.flatnonzero(stream == END_SYMBOL) + 1])
    even = np.linspace(0, len(stream), _SCORING_LANES + 1)
    cuts = np.unique(starts[np.searchsorted(starts, even)])
    scores = np.empty(len(stream), np.float32)
    state = np.zeros((len(weights["recurrent"]), len(cuts) - 1), np.float32)
    for places, valid in _iter_windows(cuts, _SCORING_TOKENS):
        trace = _forward(weights, stream[places - 1], state[:, : places.shape[1]])
        scores[places[valid]] = _predict(weights, trace.after, stream[places])[0][valid]
        state = trace.after[-1]
    return scores


def compute_window_gradients(
    weights: Weights,
    inputs: np.ndarray,
    targets: np.ndarray,
    shares: np.ndarray,
    state: np.ndarray,
    report: GradientCallback,
) -> tuple[float, np.ndarray]:
    """A window's loss, in which each place has its share, and the state at its end.

    The loss's gradient is reported for all weights, each once.
    """
    trace = _forward(weights, inputs, state)
    scores, errors = _predict(weights, trace.after, targets, shares, report)
    for name, gradient in _backpropagate(weights, inputs, trace, errors).items():
        report(name, gradient)
    return -float((scores * shares).sum()), trace.after[-1]


class Trainer:
    """Truncated backpropagation through time, on a copy of the given weights.

    Weights that all symbols share are updated by Adam. A symbol's own weights take plain steps,
    which are the smaller the larger its share of the corpus is. That needs no further state, and
    leaves a rare symbol alone where Adam would magnify its noise.
    """

    def __init__(
        self, weights: Weights, shares: np.ndarray, lanes: int, window: int, rate: float
    ) -> None:
        self.weights = {name: values.copy() for name, values in weights.items()}
        self.tokens = 0
        self._lanes = lanes
        self._window = window
        self._rate = rate
        self._steps = 0
        self._moments = {
            name: np.zeros((2, *weights[name].shape), "f4") for name in _SHARED_WEIGHTS
        }
        own = (1 / (1 / (lanes * window) + shares)).astype(np.float32)
        self._input_steps = _EMBEDDING_STEP * own[:, None]
        self._output_steps = _MEMBER_STEP * own[:-1]

    def learn(self, stream: np.ndarray) -> None:
        """Make one pass over every symbol of the stream."""
        cuts = np.unique(np.linspace(0, len(stream), self._lanes + 1).astype(np.int64))
        state = np.zeros((len(self.weights["recurrent"]), len(cuts) - 1), np.float32)
        for places, valid in _iter_windows(cuts, self._lanes * self._window):
            # Only the embeddings in use are handed on, renumbered so that the end is still first.
            used, inputs = np.unique(
                np.append(stream[places - 1], END_SYMBOL), return_inverse=True
            )
            weights = self.weights | {"embedding": self.weights["embedding"][used]}
            inputs = inputs[:-1].reshape(places.shape)
            state = state[:, : places.shape[1]]
            shares = valid / np.float32(self._lanes * self._window)
            window = (inputs, stream[places], shares, state)
            gradients = {}
            _, state = compute_window_gradients(weights, *window, gradients.__setitem__)
            self._update(gradients, used)
        self.tokens += len(stream)

    def _update(self, gradients: Weights, used: np.ndarray) -> None:
        self._steps += 1
        rate = self._rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, moments in self._moments.items():
            (mean, square), gradient = moments, gradients[name]
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient * gradient - square)
            self.weights[name] -= rate * mean / (np.sqrt(square) + 1e-4)
            # A class that no longer occurs would leave subnormal moments, which are very slow.
            if self._steps % 100 == 0:
                moments[np.abs(moments) < 1e-20] = 0
        self.weights["embedding"][used] -= (
            gradients["embedding"] * self._input_steps[used]
        )
        gradients["members"] *= self._output_steps
        self.weights["members"] -= gradients["members"]
        for output in map(self.weights.get, _FACTORS):
            slopes = output[:-1]
            biases = output[-1]
            limit = _LOGIT_RANGE / (len(output) - 1)
            slopes.clip(-limit, limit, out=slopes)
            biases.clip(-_BIAS_RANGE, _BIAS_RANGE, out=biases)


def _compute_class_offsets(count: int) -> np.ndarray:
    """Where each class starts among the symbols, or each group among the classes; then the end."""
    return np.append(np.arange(isqrt(count - 1) + 1) ** 2, count)


def _iter_windows(
    cuts: np.ndarray, tokens: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Stream positions by step and lane, and which are real. Finished lanes drop off the end."""
    order = np.argsort(-np.diff(cuts), kind="stable")
    at, ends = cuts[:-1][order], cuts[1:][order]
    while running := int((at < ends).sum()):
        at, ends = at[:running], ends[:running]
        steps = min(max(tokens // running, 1), ends[0] - at[0])
        places = at + np.arange(steps)[:, None]
        yield np.minimum(places, ends - 1), places < ends
        at = at + steps


def _forward(weights: Weights, inputs: np.ndarray, state: np.ndarray) -> _Activations:
    (steps, lanes), hidden = inputs.shape, len(state)
    embedded = np.ones((steps, lanes, len(weights["input"])), state.dtype)
    embedded[..., :-1] = weights["embedding"].take(inputs, axis=0)
    gates = weights["input"].T @ embedded.transpose(0, 2, 1)
    carried = (inputs != END_SYMBOL).astype(state.dtype)
    mixing = weights["recurrent"].T.copy()
    recurrent = np.empty_like(gates)
    before, after = np.empty((2, steps, hidden, lanes), state.dtype)
    for gate, fed_back, carry, old, new in zip(
        gates, recurrent, carried, before, after
    ):
        np.multiply(state, carry, out=old)
        mixing.dot(old, out=fed_back)
        switches = gate[: 2 * hidden]
        proposal = gate[2 * hidden :]
        switches += fed_back[: 2 * hidden]
        _sigmoid(switches)
        proposal += switches[hidden:] * fed_back[2 * hidden :]
        np.tanh(proposal, out=proposal)
        np.subtract(old, proposal, out=new)
        new *= switches[:hidden]
        new += proposal
        state = new
    return _Activations(embedded, carried, before, recurrent, gates, after)


def _sigmoid(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5


def _predict(
    weights: Weights,
    states: np.ndarray,
    targets: np.ndarray,
    shares: np.ndarray | None = None,
    report: GradientCallback | None = None,
) -> tuple[np.ndarray, np.ndarray | None]:
    """The targets' log probabilities and, given their shares in the loss, the states' gradients."""
    order = np.argsort(targets.ravel(), kind="stable")
    back = np.empty_like(order)
    back[order] = np.arange(len(order))
    rows = np.ones((*targets.shape, states.shape[1] + 1), states.dtype)
    rows[..., :-1] = states.transpose(0, 2, 1)
    rows = rows.reshape(targets.size, -1).take(order, axis=0)
    chosen = targets.ravel()[order]
    scores = np.zeros(len(rows), rows.dtype)
    if shares is not None:
        shares = shares.ravel()[order]
        errors = np.zeros_like(rows[:, :-1])
    # Powers of two are much faster to compute than those of e.
    in_bits = rows * (1 / log(2))

    for name in _FACTORS:
        output = weights[name]
        starts = (
            _compute_class_offsets(output.shape[1])
            if name != "groups"
            else np.r_[0, output.shape[1]]
        )
        choice = _Softmax(in_bits, output, starts, chosen)
        scores[: choice.rows] += choice.scores
        if shares is not None:
            of_states, of_output = choice.gradients(rows, shares)
            errors[: choice.rows] += of_states
            report(name, of_output)
        chosen = choice.runs
    scores = scores[back].reshape(targets.shape)
    if shares is None:
        return scores, None
    errors = errors.take(back, axis=0).reshape(*targets.shape, -1)
    return scores, errors.transpose(0, 2, 1).copy()


class _Softmax:
    """One factor: each row's ``chosen`` column, among the run of columns that it lies in.

    Choices ascend. Those past the last column are certain, so only the first ``rows`` have
    ``scores``. The odds of all runs lie in one array, and only products are taken run by run.
    """

    def __init__(
        self,
        in_bits: np.ndarray,
        output: np.ndarray,
        starts: np.ndarray,
        chosen: np.ndarray,
    ) -> None:
        firsts = np.searchsorted(chosen, starts)
        self.rows, self._output = firsts[-1], output
        self.runs = np.repeat(
            np.arange(len(starts)), np.diff(firsts, append=len(chosen))
        )
        own_runs = self.runs[: self.rows]
        begins = np.append(0, np.diff(starts)[own_runs].cumsum())
        self._odds = odds = np.empty(begins[-1], in_bits.dtype)
        self._blocks = [
            (rows, columns, odds[part].reshape(rows.stop - rows.start, -1))
            for rows, columns, part in zip(
                *map(_iter_slices, (firsts, starts, begins[firsts]))
            )
            if rows.start < rows.stop
        ]
        for rows, columns, block in self._blocks:
            np.matmul(in_bits[rows], output[:, columns], out=block)
        np.exp2(odds, out=odds)
        self._picked = begins[:-1] + chosen[: self.rows] - starts[own_runs]
        self._totals = np.add.reduceat(odds, begins[:-1])
        self.scores = np.log(odds[self._picked]) - np.log(self._totals)

    def gradients(
        self, states: np.ndarray, shares: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Those of the first ``rows`` states, and of the output weights. It uses up the odds."""
        self._odds[self._picked] -= self._totals
        scale = (shares[: self.rows] / self._totals)[:, None]
        slopes = self._output[:-1].T
        weighted = (states[: self.rows] * scale).T
        of_states = np.empty((self.rows, slopes.shape[1]), states.dtype)
        of_output = np.zeros_like(self._output)
        for rows, columns, block in self._blocks:
            np.matmul(block, slopes[columns], out=of_states[rows])
            np.matmul(weighted[:, rows], block, out=of_output[:, columns])
        of_states *= scale
        return of_states, of_output


def _iter_slices(bounds: np.ndarray) -> Iterator[slice]:
    return map(slice, bounds[:-1].tolist(), bounds[1:].tolist())


def _backpropagate(
    weights: Weights, inputs: np.ndarray, trace: _Activations, errors: np.ndarray
) -> Weights:
    """The gradients of the recurrent part. Those of the gates overwrite the trace's activations."""
    hidden, later = trace.after.shape[1], 0
    steps = zip(errors, trace.gates, trace.recurrent, trace.before, trace.carried)
    for error, gate, fed_back, old, carry in reversed(list(steps)):
        update, reset, proposal = gate.reshape(3, hidden, -1)
        error += later
        kept = error * update
        error -= kept
        of_proposal = error * (1 - proposal * proposal)
        of_fed_back = of_proposal * reset
        update *= error * (old - proposal)
        reset[:] = of_fed_back * fed_back[2 * hidden :] * (1 - reset)
        proposal[:] = of_proposal
        fed_back[: 2 * hidden], fed_back[2 * hidden :] = gate[: 2 * hidden], of_fed_back
        later = (weights["recurrent"].dot(fed_back) + kept) * carry

    of_embedded = (weights["input"][:-1] @ trace.gates).transpose(1, 0, 2)
    symbols = inputs.ravel().astype(np.intp)
    size = len(weights["embedding"])
    scattered = [np.bincount(symbols, unit.ravel(), size) for unit in of_embedded]
    return {
        "embedding": np.stack(scattered, axis=1, dtype=errors.dtype),
        "input": (trace.gates @ trace.embedded).sum(axis=0).T,
        "recurrent": (trace.before @ trace.recurrent.transpose(0, 2, 1)).sum(axis=0),
    }
