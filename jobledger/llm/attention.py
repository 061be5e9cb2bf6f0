"""A small causal self-attention language model over subword ids, in numpy.

Texts are split into rows of `STRIDE` tokens. A row's attention window is that row and the previous
one, so windows overlap by half: every token is predicted exactly once, from at least `STRIDE`
tokens of context where available. Future tokens and other texts are masked out.

A full-vocabulary softmax would cost a thousand times as much as the rest of the model. Instead, the
network predicts a token's frequency class, and corpus bigram counts give its probability within the
class. The product is a normalized distribution over all ids and the end-of-text (EOS) token. The
same counts provide the class priors, so the network only has to learn what longer context adds.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import accumulate, pairwise
from typing import Self

import numpy as np
from numpy.lib.stride_tricks import as_strided

from jobledger.llm.words import sizes_to_offsets, concat_ranges, segment_sums

STRIDE = 16
WIDTH = 16
HIDDEN = 32
CLASSES = 64
BATCH_ROWS = 192

# Bigrams of the most frequent tokens use a dense lookup table. All other bigrams need a join.
COMMON_TOKENS = 2048

# Bigram counts are smoothed towards the unigram distribution with this total pseudocount.
PRIOR_PAIRS = 10

# Weights shared by all tokens. In the parameter vector, one embedding per symbol follows them.
PARAMETER_SHAPES = {
    "query": (WIDTH, WIDTH),
    "distance": (2 * STRIDE,),
    "from_token": (WIDTH, HIDDEN),
    "from_context": (WIDTH, HIDDEN),
    "output": (HIDDEN, CLASSES),
}
_PARAMETER_OFFSETS = [0, *accumulate(map(math.prod, PARAMETER_SHAPES.values()))]
_PARAMETER_SLICES = {
    name: slice(*span)
    for name, span in zip(PARAMETER_SHAPES, pairwise(_PARAMETER_OFFSETS), strict=True)
}
NUM_SHARED_WEIGHTS = _PARAMETER_OFFSETS[-1]

# Distance from each query back to each key in its window. Negative distances are future tokens.
_DISTANCES = STRIDE + np.arange(STRIDE)[:, None] - np.arange(2 * STRIDE)
_CAUSAL_MASK = _DISTANCES >= 0

# Clipping scores to this limit prevents overflow without subtracting a per-token maximum.
_SCORE_LIMIT = 30

# Scores are computed in base 2, since exp2 costs half as much as exp.
_LOG2_E = math.log2(math.e)

# Matrix products over this many tokens fit in cache, where BLAS multiplies without copying first.
_BLOCK_TOKENS = 256


def unpack_parameters(parameters: np.ndarray) -> dict[str, np.ndarray]:
    """Return named views into a flat vector of parameters or gradients."""
    shared = {
        name: parameters[part].reshape(PARAMETER_SHAPES[name])
        for name, part in _PARAMETER_SLICES.items()
    }
    return shared | {"embedding": parameters[NUM_SHARED_WEIGHTS:].reshape(-1, WIDTH)}


@dataclass(frozen=True)
class TokenBatch:
    """Texts as fixed-width token rows. `inputs` has an extra leading row; padding has target -1."""

    inputs: np.ndarray
    targets: np.ndarray
    opens_text: np.ndarray

    def batches(self) -> Iterator[Self]:
        """Yield consecutive mini-batches, each with the preceding row as context."""
        for start in range(0, len(self.targets), BATCH_ROWS):
            span = slice(start, start + BATCH_ROWS)
            yield TokenBatch(
                self.inputs[start : span.stop + 1],
                self.targets[span],
                self.opens_text[span],
            )


@dataclass(frozen=True)
class Vocabulary:
    """The symbol, frequency class and unigram probability of each id. The last id is EOS.

    A symbol is an id's frequency rank and has its own embedding. Ids absent from the corpus cannot
    be trained, so they share the last symbol. The first `common` symbols are the most frequent.
    """

    symbols: np.ndarray
    classes: np.ndarray
    shares: np.ndarray
    size: int
    common: int

    @classmethod
    def from_counts(cls, counts: np.ndarray, common: int = COMMON_TOKENS) -> Self:
        """Bucket ids by frequency into classes of roughly equal mass, with add-0.5 smoothing."""
        order = np.argsort(-counts, kind="stable")
        probs = (counts + 0.5) / (counts + 0.5).sum()
        cdf = np.cumsum(probs[order])
        classes = np.zeros(len(counts), np.int64)
        start = 0
        for class_id in range(1, CLASSES):
            assigned_mass = cdf[start - 1] if start else 0
            even_split = np.searchsorted(
                cdf, assigned_mass + (1 - assigned_mass) / (CLASSES - class_id + 1)
            )
            start = min(max(even_split, start + 1), len(counts) - CLASSES + class_id)
            classes[order[start:]] = class_id
        num_seen = int(np.count_nonzero(counts))
        symbols = np.minimum(np.argsort(order), num_seen)
        return cls(symbols, classes, probs, num_seen + 1, min(num_seen + 1, common))

    @cached_property
    def ids(self) -> np.ndarray:
        """A representative token id for each symbol."""
        ids = np.zeros(self.size, np.int64)
        ids[self.symbols] = np.arange(len(self.symbols))
        return ids

    @cached_property
    def shares_of_class(self) -> np.ndarray:
        """Each id's unigram probability within its class."""
        return self.shares / np.bincount(self.classes, self.shares)[self.classes]

    def pairs(self, ids: np.ndarray, offsets: np.ndarray) -> "Pairs":
        """Build bigrams by pairing each token, including each text's EOS, with the previous token."""
        ids_with_eos = np.insert(
            ids.astype(np.int64), np.append(0, offsets[1:]), len(self.symbols) - 1
        )
        symbols = self.symbols.take(ids_with_eos)
        first, second = symbols[:-1], symbols[1:]
        rare = np.flatnonzero(np.maximum(first, second) >= self.common)
        table_indices = self.common * first + second
        table_indices[rare] = self.common**2
        return Pairs(
            first,
            ids_with_eos[1:],
            table_indices,
            rare,
            self.size * first[rare] + second[rare],
        )

    def lifts(self, bigram_keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return each bigram's lift: the log ratio of its smoothed count to its pseudocount."""
        pseudocounts = (
            PRIOR_PAIRS * self.shares_of_class[self.ids[bigram_keys % self.size]]
        )
        return np.log1p(counts / pseudocounts)

    def choices(
        self, class_counts: np.ndarray, bigram_keys: np.ndarray, counts: np.ndarray
    ) -> "Choices":
        """Build the bigram model from symbol-to-class transition counts and common bigram counts."""
        class_counts = class_counts.reshape(self.size, CLASSES).astype(np.float32)
        priors = class_counts + PRIOR_PAIRS * np.bincount(
            self.classes, self.shares
        ).astype(np.float32)
        lifts = np.zeros(self.common**2 + 1, np.float32)
        first, second = np.divmod(bigram_keys, self.size)
        lifts[self.common * first + second] = self.lifts(bigram_keys, counts)
        discounts = -np.log1p(class_counts.ravel() / PRIOR_PAIRS)
        return Choices(priors / priors.sum(axis=1, keepdims=True), discounts, lifts)

    def rows(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[TokenBatch, np.ndarray]:
        """Return the texts delimited by `offsets` as padded rows, plus each text's row offsets."""
        eos_id = len(self.classes) - 1
        sizes = np.diff(offsets) + 1
        row_offsets = sizes_to_offsets(-(-sizes // STRIDE))
        ids_with_eos = np.insert(ids.astype(np.int64), offsets[1:], eos_id)
        positions = concat_ranges(STRIDE * row_offsets[:-1], sizes)
        targets = np.full(STRIDE * row_offsets[-1], -1)
        inputs = np.full(len(targets) + STRIDE, self.symbols[eos_id])
        targets[positions] = self.classes[ids_with_eos]
        # Shift inputs right by one token, so the first input of each text is EOS.
        inputs[STRIDE + positions[1:]] = self.symbols[ids_with_eos[:-1]]
        is_text_start = np.zeros(row_offsets[-1], bool)
        is_text_start[row_offsets[:-1]] = True
        return (
            TokenBatch(
                inputs.reshape(-1, STRIDE), targets.reshape(-1, STRIDE), is_text_start
            ),
            row_offsets,
        )


@dataclass(frozen=True)
class Pairs:
    """Bigrams: the `first` token's symbol, the `second` token's id, and dense table indices in `cells`.

    Only common bigrams have their own table entry. For the rest, `rare` holds their positions and
    `numbers` their join keys.
    """

    first: np.ndarray
    second: np.ndarray
    cells: np.ndarray
    rare: np.ndarray
    numbers: np.ndarray


@dataclass(frozen=True)
class Choices:
    """A count-based bigram model of the next token.

    `priors` holds each class's probability given the previous symbol. Within a class, an id's log
    probability is the log of its within-class unigram probability, plus the class's discount given
    that symbol, plus the bigram's lift.
    """

    priors: np.ndarray
    discounts: np.ndarray
    lifts: np.ndarray


def initial_parameters(num_symbols: int, seed: int = 0) -> np.ndarray:
    """Return small random weights that attend to recent tokens and barely change the class priors."""
    size = NUM_SHARED_WEIGHTS + num_symbols * WIDTH
    parameters = np.random.default_rng(seed).normal(0, 0.25, size).astype(np.float32)
    weights = unpack_parameters(parameters)
    weights["distance"][:] = -0.75 * np.abs(np.arange(2 * STRIDE) - 1).clip(max=6)
    weights["output"] *= 0.1
    return parameters


class ForwardPass:
    """A forward pass over one batch, with the activations needed for backpropagation."""

    def __init__(
        self, weights: dict[str, np.ndarray], priors: np.ndarray, rows: TokenBatch
    ):
        self._weights, self._rows = weights, rows
        embedded = weights["embedding"].take(rows.inputs, axis=0)
        num_rows = len(rows.targets)
        self._tokens = embedded[1:].reshape(-1, WIDTH)
        self._windows = as_strided(
            embedded, (num_rows, 2 * STRIDE, WIDTH), embedded.strides
        )
        self._queries = _blocked_matmul(
            self._tokens, _LOG2_E * weights["query"]
        ).reshape(num_rows, STRIDE, WIDTH)

        # Batched matmul is much faster on a contiguous transpose than on a transposed view.
        self._keys = np.ascontiguousarray(self._windows.mT)
        attention = _exp2_in_place(self._queries @ self._keys)
        attention *= np.exp(weights["distance"])[_DISTANCES] * _CAUSAL_MASK
        attention[rows.opens_text, :, :STRIDE] = 0
        self._attention = attention
        self._attended = _row_sums(attention)[:, None]
        self._context = (attention @ self._windows).reshape(-1, WIDTH)
        self._context /= self._attended

        self._hidden = _blocked_matmul(self._tokens, weights["from_token"])
        self._hidden += _blocked_matmul(self._context, weights["from_context"])
        self._is_active = self._hidden > 0
        self._hidden *= self._is_active
        # The last hidden unit is constant, so its output weights act as the class biases.
        self._hidden[:, -1] = 1
        self._odds = _exp2_in_place(
            _blocked_matmul(self._hidden, _LOG2_E * weights["output"])
        )
        self._odds *= priors.take(rows.inputs[1:].ravel(), axis=0)
        self._totals = _row_sums(self._odds)
        self._is_real = rows.targets.ravel() >= 0
        self._truth = (
            np.arange(0, self._odds.size, CLASSES)
            + rows.targets.ravel() * self._is_real
        )

    def log_probabilities(self) -> np.ndarray:
        """Return the natural log probability of each target class, or 0 for padding."""
        return np.log(self._odds.ravel()[self._truth] / self._totals) * self._is_real

    def gradient(self) -> np.ndarray:
        """Return the gradient of the summed negative `log_probabilities`. The pass cannot be reused."""
        weights = self._weights
        embedding_size = self._weights["embedding"].size
        flat_grads = np.zeros(NUM_SHARED_WEIGHTS + embedding_size, self._odds.dtype)
        grads = unpack_parameters(flat_grads)
        attention = self._attention
        windows = self._windows

        d_logits = self._odds
        d_logits.ravel()[self._truth] -= self._totals
        d_logits *= (self._is_real / self._totals)[:, None]
        grads["output"][:] = _blocked_transpose_matmul(self._hidden, d_logits)
        d_hidden = _blocked_matmul(d_logits, weights["output"].T)
        d_hidden *= self._is_active
        d_hidden[:, -1] = 0
        grads["from_token"][:] = _blocked_transpose_matmul(self._tokens, d_hidden)
        grads["from_context"][:] = _blocked_transpose_matmul(self._context, d_hidden)

        d_context = _blocked_matmul(d_hidden, weights["from_context"].T)
        d_context /= self._attended
        softmax_correction = _row_sums(d_context * self._context).reshape(-1, STRIDE, 1)
        d_context = d_context.reshape(-1, STRIDE, WIDTH)
        d_scores = d_context @ self._keys
        d_scores -= softmax_correction
        d_scores *= attention
        d_position_bias = d_scores.sum(axis=0)
        grads["distance"][:] = np.bincount(
            _DISTANCES[_CAUSAL_MASK], d_position_bias[_CAUSAL_MASK]
        )
        d_queries = (d_scores @ windows).reshape(-1, WIDTH)
        grads["query"][:] = _blocked_transpose_matmul(self._tokens, d_queries)

        d_windows = attention.mT @ d_context
        d_windows += d_scores.mT @ (self._queries * (1 / _LOG2_E))
        d_tokens = _blocked_matmul(d_hidden, weights["from_token"].T)
        d_tokens += _blocked_matmul(d_queries, weights["query"].T)
        d_embedded = np.zeros((len(windows) + 1, STRIDE, WIDTH), flat_grads.dtype)
        np.add(
            d_tokens.reshape(-1, STRIDE, WIDTH),
            d_windows[:, STRIDE:],
            out=d_embedded[1:],
        )
        d_embedded[:-1] += d_windows[:, :STRIDE]
        # Scatter-add embedding gradients two floats at a time by viewing them as complex numbers.
        complex_dtype = np.result_type(flat_grads, np.complex64)
        indices = (
            np.arange(embedding_size // 2)
            .reshape(-1, WIDTH // 2)
            .take(self._rows.inputs, axis=0)
        )
        totals, updates = (
            values.ravel().view(complex_dtype)
            for values in (grads["embedding"], d_embedded)
        )
        np.add.at(totals, indices.ravel(), updates)
        return flat_grads


class Trainer:
    """RMSProp on a private copy of the parameters. Each step skips embeddings not in its batch."""

    def __init__(
        self, parameters: np.ndarray, priors: np.ndarray, learning_rate: float
    ):
        self.parameters = parameters.copy()
        self._priors = priors
        self._rate = learning_rate
        self._lines = self.parameters.reshape(-1, WIDTH)
        self._square = np.zeros_like(self._lines)
        self._steps = np.zeros(len(self._lines), np.float32)
        self._renumbered = np.zeros(len(priors), np.int64)

    def learn(self, rows: TokenBatch) -> None:
        """Run one optimizer step per mini-batch."""
        shared_indices = np.arange(NUM_SHARED_WEIGHTS // WIDTH)
        for batch in rows.batches():
            symbols = np.flatnonzero(np.bincount(batch.inputs.ravel()))
            self._renumbered[symbols] = np.arange(len(symbols))
            remapped = replace(batch, inputs=self._renumbered.take(batch.inputs))
            indices = np.append(shared_indices, len(shared_indices) + symbols)
            weights = self._lines.take(indices, axis=0)
            grad = ForwardPass(
                unpack_parameters(weights.ravel()),
                self._priors.take(symbols, axis=0),
                remapped,
            ).gradient()
            self._lines[indices] = weights - self._step(
                indices, grad.reshape(-1, WIDTH)
            )

    def _step(self, indices: np.ndarray, grad: np.ndarray) -> np.ndarray:
        self._steps[indices] = steps = self._steps.take(indices) + 1
        mean_square = self._square.take(indices, axis=0)
        mean_square += (np.square(grad) + 1e-2 - mean_square) * np.maximum(
            0.01, 1 / steps
        )[:, None]
        self._square[indices] = mean_square
        return self._rate * grad / np.sqrt(mean_square)


def log_scores(
    parameters: np.ndarray,
    vocabulary: Vocabulary,
    choices: Choices,
    ids: np.ndarray,
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the log probability of each text delimited by `offsets`, excluding rare bigram lifts.

    Also return the join keys of the rare bigrams and each text's offsets into those keys.
    """
    weights, (rows, row_offsets) = unpack_parameters(parameters), vocabulary.rows(
        ids, offsets
    )
    passes = (ForwardPass(weights, choices.priors, batch) for batch in rows.batches())
    log_probs = [forward.log_probabilities() for forward in passes]
    class_scores = segment_sums(np.concatenate(log_probs), STRIDE * row_offsets, float)

    bigrams = vocabulary.pairs(ids, offsets)
    bigram_offsets = offsets + np.arange(len(offsets))
    within_class_scores = (
        np.log(vocabulary.shares_of_class).astype(np.float32).take(bigrams.second)
    )
    within_class_scores += choices.discounts.take(
        CLASSES * bigrams.first + vocabulary.classes.take(bigrams.second)
    )
    within_class_scores += choices.lifts.take(bigrams.cells)
    scores = class_scores + segment_sums(within_class_scores, bigram_offsets, float)
    return scores, bigrams.numbers, np.searchsorted(bigrams.rare, bigram_offsets)


def _exp2_in_place(scores: np.ndarray) -> np.ndarray:
    limit = _LOG2_E * _SCORE_LIMIT
    if scores.max() > limit or scores.min() < -limit:
        np.clip(scores, -limit, limit, out=scores)
    return np.exp2(scores, out=scores)


def _split_into_blocks(activations: np.ndarray) -> np.ndarray:
    return activations.reshape(
        -1, math.gcd(len(activations), _BLOCK_TOKENS), activations.shape[1]
    )


def _blocked_matmul(activations: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute `activations @ matrix` in blocks."""
    return (_split_into_blocks(activations) @ np.ascontiguousarray(matrix)).reshape(
        len(activations), -1
    )


def _blocked_transpose_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute `left.T @ right` in blocks."""
    return (_split_into_blocks(left).mT @ _split_into_blocks(right)).sum(axis=0)


def _row_sums(values: np.ndarray) -> np.ndarray:
    width = values.shape[-1]
    return values.reshape(-1, width) @ np.ones(width, values.dtype)
