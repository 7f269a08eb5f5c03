"""A log-bilinear language model (Mnih and Hinton, 2007), trained and evaluated within one task.

The embeddings of the preceding symbols are mapped linearly to a predicted vector, and each
candidate is scored by the dot product of its embedding with that vector. Symbols are grouped into
classes, so a probability factorises as P(class) * P(symbol | class) and both factors can be
normalised exactly with small matrix products. Each factor is a prior times the exponential of a
dot product. Training uses noise-contrastive estimation (NCE; Mnih and Teh, 2012) with that prior
as the noise distribution. An untrained model equals the prior.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.introspect import opt_func_info
from numpy.lib.stride_tricks import sliding_window_view
from numpy.polynomial import Chebyshev, Polynomial

STRIP_TOKENS = 16
# The most frequent symbols get singleton classes, so half the tokens skip the within-class factor.
_SINGLETON_CLASSES = 32
_PREDICTION_BATCH_SIZE = 1 << 12
_LOGIT_BATCH_SIZE = 1 << 16
# Logits up to this magnitude can be exponentiated in float32 without subtracting the maximum.
_MAX_SAFE_LOGIT = 70
_LOG2_E = np.float32(np.log2(np.e))
# Coefficients, lowest degree first, of a quartic approximating 2**x to within 4e-6 on [-0.5, 0.5].
_EXP2_COEFFICIENTS = np.float32(
    Chebyshev.interpolate(np.exp2, 4, [-0.5, 0.5]).convert(kind=Polynomial).coef
)
# Adding this to a small float32 leaves its nearest integer in the low mantissa bits.
_ROUNDING_CONSTANT = np.float32(1.5 * 2**23)
_HAS_VECTOR_EXP2 = any(
    not loop["current"].startswith("baseline")
    for loop in opt_func_info("^exp2$", "float32").get("exp2", {}).values()
)


class ContrastiveBatch(NamedTuple):
    """NCE ``candidates`` for the batch indices in ``tokens``: the target, then noise samples."""

    tokens: np.ndarray
    candidates: np.ndarray


class LogBilinear:
    """A language model over the symbols ``0 .. len(prior) - 1``, sorted by descending ``prior``.

    All parameters are stored as rows of ``weights``: output embeddings for the symbols and classes,
    input embeddings for the symbols and the ``start`` padding symbol, and a square matrix for each
    context position. The last coordinate of a predicted vector is fixed at 1, so the last
    coordinate of an output embedding acts as its bias.
    """

    def __init__(self, prior: np.ndarray, context: int, dimensions: int, weights=None):
        if dimensions < 2 or dimensions % 2 or context < 1:
            raise ValueError(
                "The model needs some context and an even number of dimensions"
            )
        self.prior = prior
        self.context = context
        self.start = len(prior)
        # Binning by the square root of the frequency puts frequent symbols in small classes.
        cum_mass = np.cumsum(np.sqrt(prior))
        splits = np.searchsorted(
            cum_mass, np.linspace(0, cum_mass[-1], int(len(prior) ** 0.5 / 2) + 2)[:-1]
        )
        self._bounds = np.unique(
            [*range(min(_SINGLETON_CLASSES + 1, len(prior))), *splits, len(prior)]
        )
        self._class_of = np.repeat(
            np.arange(len(self._bounds) - 1), np.diff(self._bounds)
        )
        self._class_prior = np.add.reduceat(prior, self._bounds[:-1])
        self._has_rivals = np.append(np.diff(self._bounds)[self._class_of] > 1, False)
        self._below = np.append(0, np.cumsum(prior[:-1]))
        self._classes = slice(len(prior), len(prior) + len(self._class_prior))
        self._inputs = slice(self._classes.stop, self._classes.stop + len(prior) + 1)
        self._mixing = slice(
            self._inputs.stop, self._inputs.stop + context * dimensions
        )
        if weights is None:
            weights = np.zeros((self._mixing.stop, dimensions))
            rng = np.random.default_rng(0)
            weights[self._inputs] = rng.normal(0, 0.1, (len(prior) + 1, dimensions))
            weights[self._mixing] = np.tile(np.eye(dimensions), (context, 1)) / np.sqrt(
                context
            )
        self.weights = np.array(weights, np.float32, order="C")

    def histories(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each symbol's context, most recent first. Texts start at ``offsets[:-1]``."""
        stream = self._stream(symbols, offsets)
        token_indices = np.flatnonzero(stream != self.start)
        return np.stack(
            [stream[token_indices - lag] for lag in range(1, self.context + 1)], axis=1
        )

    def log_probabilities(
        self, histories: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the natural log of each symbol's normalised probability given its history."""
        class_ids = self._class_of[symbols].astype(np.uint16)
        indices_by_class = np.split(
            np.argsort(class_ids, kind="stable"), np.cumsum(np.bincount(class_ids))
        )
        log_probs = np.log(self.prior)[symbols]
        class_softmax = _Softmax(self.weights[self._classes], self._class_prior)
        for class_id, token_indices in enumerate(indices_by_class[:-1]):
            members = slice(*self._bounds[class_id : class_id + 2])
            member_prior = self.prior[members] / self._class_prior[class_id]
            symbol_softmax = _Softmax(self.weights[members], member_prior)
            for offset in range(0, len(token_indices), _PREDICTION_BATCH_SIZE):
                batch = token_indices[offset : offset + _PREDICTION_BATCH_SIZE]
                inputs = self.weights[self._inputs].take(
                    histories.take(batch, axis=0), axis=0
                )
                predicted = inputs.reshape(len(batch), -1) @ self.weights[self._mixing]
                predicted[:, -1] = 1
                log_ratio = class_softmax.lift(predicted, np.full(len(batch), class_id))
                if len(member_prior) > 1:
                    log_ratio += symbol_softmax.lift(
                        predicted, symbols[batch] - members.start
                    )
                log_probs[batch] += log_ratio
        return log_probs

    def strips(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Split the texts into rows of ``STRIP_TOKENS`` target symbols, prefixed by their context.

        Adjacent tokens share most of their context, so a strip looks up each embedding only once.
        """
        stream = self._stream(symbols, offsets)
        padded = np.append(stream, [self.start] * STRIP_TOKENS)
        return sliding_window_view(padded, self.context + STRIP_TOKENS)[::STRIP_TOKENS]

    def contrasts(
        self, strips: np.ndarray, num_noise: int, rng: np.random.Generator
    ) -> tuple[ContrastiveBatch, ContrastiveBatch]:
        """Sample ``num_noise`` noise classes per token, and symbols in non-singleton classes."""
        symbols = strips.T[self.context :].ravel()
        token_indices = np.flatnonzero(symbols != self.start)
        counts = rng.multinomial(len(token_indices) * num_noise, self._class_prior)
        noise = rng.permutation(np.arange(len(counts)).repeat(counts)).reshape(
            -1, num_noise
        )
        class_batch = ContrastiveBatch(
            token_indices,
            np.column_stack([self._class_of[symbols[token_indices]], noise]),
        )

        non_singleton = np.flatnonzero(self._has_rivals[symbols])
        class_ids = self._class_of[symbols[non_singleton]]
        cdf_offsets = (
            rng.random((num_noise, len(class_ids))) * self._class_prior[class_ids]
        )
        noise = np.searchsorted(
            self._below, self._below[self._bounds[class_ids]] + cdf_offsets, "right"
        )
        return class_batch, ContrastiveBatch(
            non_singleton, np.column_stack([symbols[non_singleton], *(noise - 1)])
        )

    def learn(
        self,
        strips: np.ndarray,
        class_batch: ContrastiveBatch,
        symbol_batch: ContrastiveBatch,
        squared_grad_sums: np.ndarray,
        rate: float,
    ) -> None:
        """Take one AdaGrad ascent step on the NCE log-likelihood.

        ``squared_grad_sums`` accumulates each row's squared gradients. There are few classes, so
        their gradients come from one dense matrix product; symbol rows are updated sparsely.
        """
        dim = self.weights.shape[1]
        class_vectors = self.weights[self._classes]
        context_weights = self.weights[self._mixing]
        inputs = self.weights[self._inputs].take(strips.T.ravel(), axis=0)
        # Inputs are in position-major order, so all those at a given lag form one contiguous slice.
        lag_slices = [
            (slice((self.context - lag) * len(strips), -lag * len(strips)), matrix)
            for lag, matrix in enumerate(context_weights.reshape(-1, dim, dim), start=1)
        ]
        predicted = sum(inputs[span] @ matrix for span, matrix in lag_slices)
        predicted[:, -1] = 1

        class_candidates = class_vectors.take(class_batch.candidates, 0)
        residuals = _nce_residuals(
            np.einsum(
                "tcd,td->tc", class_candidates, predicted.take(class_batch.tokens, 0)
            )
        )
        flat_indices = (
            class_batch.candidates + len(class_vectors) * class_batch.tokens[:, None]
        )
        class_residuals = np.zeros((len(predicted), len(class_vectors)), np.float32)
        np.add.at(class_residuals.ravel(), flat_indices.ravel(), residuals.ravel())
        grad_predicted = np.zeros_like(predicted)
        grad_predicted[class_batch.tokens] = np.einsum(
            "tc,tcd->td", residuals, class_candidates
        )

        symbol_candidates = self.weights.take(symbol_batch.candidates, 0)
        symbol_predicted = predicted.take(symbol_batch.tokens, 0)
        residuals = _nce_residuals(
            np.einsum("tcd,td->tc", symbol_candidates, symbol_predicted)
        )
        grad_predicted[symbol_batch.tokens] += np.einsum(
            "tc,tcd->td", residuals, symbol_candidates
        )
        grad_predicted[:, -1] = 0
        grad_inputs = np.zeros_like(inputs)
        for span, matrix in lag_slices:
            grad_inputs[span] += grad_predicted @ matrix.T

        indexed_grads = (
            (
                symbol_batch.candidates.ravel(),
                np.einsum("tc,td->tcd", residuals, symbol_predicted).reshape(-1, dim),
            ),
            (np.r_[self._classes], class_residuals.T @ predicted),
            (self._inputs.start + strips.T.ravel(), grad_inputs),
            (
                np.r_[self._mixing],
                np.vstack([inputs[span].T @ grad_predicted for span, _ in lag_slices]),
            ),
        )
        rows, grads = map(np.concatenate, zip(*indexed_grads))
        np.add.at(squared_grad_sums, rows, _squared_norms(grads) / dim)
        updates = np.einsum(
            "r,rd->rd", rate / np.sqrt(squared_grad_sums.take(rows)), grads
        )
        # Row indices repeat, so scatter-add. The complex view updates two columns at a time.
        for column, values in zip(
            self.weights.view(np.complex64).T, updates.view(np.complex64).T
        ):
            np.add.at(column, rows, values)

    def uses(self, num_noise: int) -> np.ndarray:
        """Return the expected number of sparse updates to each ``weights`` row per training token."""
        expected = np.zeros(len(self.weights))
        expected[: self.start] = self.prior * (1 + num_noise)
        expected[self._inputs] = np.append(self.prior, self.prior.max())
        return expected

    def _stream(self, symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.insert(symbols, np.repeat(offsets[:-1], self.context), self.start)


def _nce_residuals(products: np.ndarray) -> np.ndarray:
    """Return each candidate's label (1 for the target, 0 for noise) minus its predicted probability.

    The model and the noise distribution share the prior, so the log-odds are the dot product minus
    the log of the number of noise samples.
    """
    residuals = -0.5 - 0.5 * np.tanh(
        (products - np.float32(np.log(products.shape[1] - 1))) / 2
    )
    residuals[:, 0] += 1
    return residuals


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.einsum("rd,rd->r", rows, rows)


class _Softmax:
    """A softmax over ``candidates``, each weighted by its ``prior``."""

    def __init__(self, candidates: np.ndarray, prior: np.ndarray):
        self._scaled = candidates * _LOG2_E
        self._prior = prior.astype(np.float32)
        self._longest = _squared_norms(candidates).max()
        self._step = max(_LOGIT_BATCH_SIZE // len(prior), 128)

    def lift(self, predicted: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return ``log(probability / prior)`` for each candidate index in ``targets``."""
        is_safe = self._longest * _squared_norms(predicted).max() <= _MAX_SAFE_LOGIT**2
        target_logits, normalisers = np.empty((2, len(targets)), np.float32)
        for batch in (
            slice(offset, offset + self._step)
            for offset in range(0, len(targets), self._step)
        ):
            logits = self._scaled @ predicted[batch].T
            if not is_safe:
                logits -= logits.max(axis=0)
            target_logits[batch] = logits[targets[batch], np.arange(logits.shape[1])]
            if not is_safe:
                np.maximum(logits, -_MAX_SAFE_LOGIT * _LOG2_E, out=logits)
            exp_logits = (
                np.exp2(logits, logits) if _HAS_VECTOR_EXP2 else fast_exp2(logits)
            )
            normalisers[batch] = self._prior @ exp_logits
        return target_logits / _LOG2_E - np.log(normalisers)


def fast_exp2(exponents: np.ndarray) -> np.ndarray:
    """Approximate ``2 ** exponents`` for float32 values in [-125, 125], overwriting the input.

    On some CPUs NumPy's ``exp2`` is not vectorised and dominates the cost of scoring. Addition and
    multiplication are vectorised on all of them.
    """
    rounded = exponents + _ROUNDING_CONSTANT
    powers = rounded - _ROUNDING_CONSTANT
    exponents -= powers
    np.multiply(exponents, _EXP2_COEFFICIENTS[-1], out=powers)
    for coefficient in _EXP2_COEFFICIENTS[-2:0:-1]:
        powers += coefficient
        powers *= exponents
    powers += _EXP2_COEFFICIENTS[0]
    # Add the integer part directly to the float's exponent field.
    exponent_bits = rounded.view(np.uint32)
    result_bits = powers.view(np.uint32)
    exponent_bits <<= 23
    result_bits += exponent_bits
    return powers
