"""A GRU language model with a class-factored softmax, trained by truncated backpropagation through time.

A batch consists of parallel token streams. Tokens have shape (step, stream) and hidden states (unit, stream).
A token's probability is P(class) * P(word | class) for word classes, and P(class) for single-token classes.
"""

from itertools import pairwise
from math import prod
from typing import NamedTuple

import numpy as np

from claimsift.llm.kernels.arrays import lengths_to_offsets, concat_ranges

# End-of-text token. As an input, it resets the hidden state for the next text.
END_TOKEN = 0

MAX_BATCH_SIZE = 256
_SCORING_BATCH_SIZE = 16 * MAX_BATCH_SIZE
_MIN_UPDATES = 48
_MAX_GRADIENT_NORM = 1.0
_ADAM_DECAYS = (0.9, 0.99)
_ADAM_EPSILON = 1e-4


class NetworkLayout(NamedTuple):
    """Model dimensions. The first ids form ``word_classes`` classes of ``class_size``; the rest are singletons."""

    word_classes: int
    class_size: int
    single_classes: int
    embedding_size: int
    hidden_size: int


class Parameters:
    """Model weights or gradients as named views of one flat vector. Updates and averaging act on that vector."""

    def __init__(self, layout: NetworkLayout, flat: np.ndarray | None = None):
        word_classes, class_size, single_classes, embedding_size, hidden_size = layout
        shapes = (
            (word_classes * class_size + single_classes, embedding_size),
            (3 * hidden_size, embedding_size),
            (3 * hidden_size, hidden_size),
            (3 * hidden_size, 1),
            (word_classes + single_classes, hidden_size + 1),
            (word_classes, class_size, hidden_size + 1),
        )
        offsets = lengths_to_offsets([prod(shape) for shape in shapes])
        self.layout = layout
        self.flat = (
            np.zeros(offsets[-1], np.float32)
            if flat is None
            else flat.astype(np.float32)
        )
        # Gate rows are ordered reset, update, candidate. The last column of an output matrix is its bias.
        (
            self.embeddings,
            self.from_input,
            self.from_state,
            self.gate_bias,
            self.to_class,
            self.to_word,
        ) = (
            self.flat[start:end].reshape(shape)
            for (start, end), shape in zip(pairwise(offsets), shapes)
        )


def initialize_parameters(
    layout: NetworkLayout, frequencies: np.ndarray, seed: int
) -> Parameters:
    """Initialize a model that predicts the unigram ``frequencies`` regardless of its input."""
    parameters = Parameters(layout)
    rng = np.random.default_rng(seed)
    parameters.embeddings[:] = rng.normal(0, 0.1, parameters.embeddings.shape)
    for matrix in (parameters.from_input, parameters.from_state):
        matrix[:] = rng.normal(0, 0.5 / np.sqrt(matrix.shape[1]), matrix.shape)
    # Spread the update gate biases so that initial memory timescales range from one token to dozens.
    parameters.gate_bias[layout.hidden_size : 2 * layout.hidden_size, 0] = np.linspace(
        -1, 4, layout.hidden_size
    )
    n_words = layout.word_classes * layout.class_size
    word_freqs = np.maximum(frequencies[:n_words], 1e-12).reshape(
        layout.word_classes, -1
    )
    class_freqs = np.concatenate([word_freqs.sum(axis=1), frequencies[n_words:]])
    parameters.to_word[:, :, -1] = np.log(
        word_freqs / word_freqs.sum(axis=1, keepdims=True)
    )
    parameters.to_class[:, -1] = np.log(class_freqs / class_freqs.sum())
    return parameters


class UnrolledWindow:
    """A forward pass over one window of time steps for all streams, from a given hidden state."""

    def __init__(
        self,
        parameters: Parameters,
        inputs: np.ndarray,
        targets: np.ndarray,
        state: np.ndarray,
    ):
        self._parameters = parameters
        self._inputs = inputs
        self.state = state
        self._read()
        self.log_probabilities = self._predict(targets.ravel()).reshape(targets.shape)

    def gradient(self) -> Parameters:
        """Return the gradient of the mean negative log-likelihood, with the initial state fixed. Call only once."""
        gradient = Parameters(self._parameters.layout)
        self._read_backwards(self._predict_backwards(gradient), gradient)
        gradient.flat /= self._inputs.size
        return gradient

    def _read(self) -> None:
        parameters = self._parameters
        size = len(self.state)
        self._embedded = parameters.embeddings.take(self._inputs, axis=0)
        self._continues = (self._inputs != END_TOKEN).astype(np.float32)
        self._gates = parameters.from_input @ self._embedded.transpose(0, 2, 1)
        self._gates += parameters.gate_bias
        self._previous, self._recalled = np.empty(
            (2, len(self._inputs), *self.state.shape), np.float32
        )
        outputs = np.ones((*self._inputs.shape, size + 1), np.float32)
        for step, gates in enumerate(self._gates):
            prev_state = np.multiply(
                self.state, self._continues[step], out=self._previous[step]
            )
            recurrent = parameters.from_state @ prev_state
            sigmoid_gates = gates[: 2 * size]
            candidate = gates[2 * size :]
            sigmoid_gates += recurrent[: 2 * size]
            _sigmoid_in_place(sigmoid_gates)
            candidate += np.multiply(
                sigmoid_gates[:size], recurrent[2 * size :], out=self._recalled[step]
            )
            np.tanh(candidate, out=candidate)
            self.state = candidate + sigmoid_gates[size:] * (prev_state - candidate)
            outputs[step, :, :size] = self.state.T
        self._outputs = outputs.reshape(-1, size + 1)

    def _predict(self, targets: np.ndarray) -> np.ndarray:
        parameters = self._parameters
        word_classes, class_size, *_ = parameters.layout
        n_words = word_classes * class_size
        classes = np.where(
            targets < n_words, targets // class_size, targets - n_words + word_classes
        )
        self._of_class = _Softmax(parameters.to_class @ self._outputs.T, classes)

        # Sort tokens by class so that each class's word logits take a single matrix multiplication.
        offsets = lengths_to_offsets(
            np.bincount(classes, minlength=word_classes)[:word_classes]
        ).tolist()
        self._groups = [
            (class_id, slice(*span))
            for class_id, span in enumerate(pairwise(offsets))
            if span[0] < span[1]
        ]
        self._words = np.argsort(classes.astype(np.uint16), kind="stable")[
            : offsets[-1]
        ]
        self._word_outputs = self._outputs.take(self._words, axis=0)
        logits = np.empty((class_size, len(self._words)), np.float32)
        for class_id, span in self._groups:
            np.matmul(
                parameters.to_word[class_id],
                self._word_outputs[span].T,
                out=logits[:, span],
            )
        self._of_word = _Softmax(logits, targets[self._words] % class_size)

        log_probabilities = self._of_class.log_probabilities
        log_probabilities[self._words] += self._of_word.log_probabilities
        return log_probabilities

    def _predict_backwards(self, gradient: Parameters) -> np.ndarray:
        parameters = self._parameters
        grad_class_logits = self._of_class.errors()
        grad_word_logits = self._of_word.errors()
        gradient.to_class[:] = grad_class_logits @ self._outputs
        grad_output = grad_class_logits.T @ parameters.to_class[:, :-1]
        grad_word_output = np.empty(
            (len(self._words), grad_output.shape[1]), np.float32
        )
        for class_id, span in self._groups:
            np.matmul(
                grad_word_logits[:, span],
                self._word_outputs[span],
                out=gradient.to_word[class_id],
            )
            np.matmul(
                grad_word_logits[:, span].T,
                parameters.to_word[class_id, :, :-1],
                out=grad_word_output[span],
            )
        grad_output[self._words] = (
            grad_output.take(self._words, axis=0) + grad_word_output
        )
        return grad_output.reshape(*self._inputs.shape, -1)

    def _read_backwards(self, grad_output: np.ndarray, gradient: Parameters) -> None:
        parameters = self._parameters
        size = len(self.state)
        grad_gates, grad_recurrent = np.empty((2, *self._gates.shape[1:]), np.float32)
        grad_embedded = np.empty(
            (self._embedded.shape[2], *self._inputs.shape), np.float32
        )
        grad_state = np.zeros_like(self.state)
        grad_bias = np.zeros_like(grad_gates)
        grad_reset, grad_update, grad_candidate = grad_gates.reshape(3, size, -1)
        for step in reversed(range(len(self._inputs))):
            (reset, update, candidate), prev_state = (
                self._gates[step].reshape(3, size, -1),
                self._previous[step],
            )
            grad_state += grad_output[step].T
            grad_carry = grad_state * update
            grad_tanh_output = grad_state - grad_carry
            np.multiply(grad_tanh_output, 1 - candidate * candidate, out=grad_candidate)
            np.multiply(
                grad_tanh_output * update, prev_state - candidate, out=grad_update
            )
            grad_recurrent_candidate = np.multiply(
                grad_candidate, reset, out=grad_recurrent[2 * size :]
            )
            np.multiply(
                grad_candidate - grad_recurrent_candidate,
                self._recalled[step],
                out=grad_reset,
            )
            grad_recurrent[: 2 * size] = grad_gates[: 2 * size]
            gradient.from_state += grad_recurrent @ prev_state.T
            gradient.from_input += grad_gates @ self._embedded[step]
            grad_bias += grad_gates
            np.matmul(parameters.from_input.T, grad_gates, out=grad_embedded[:, step])
            grad_state = (
                grad_carry + parameters.from_state.T @ grad_recurrent
            ) * self._continues[step]
        gradient.gate_bias[:, 0] = grad_bias.sum(axis=1)
        inputs = self._inputs.ravel().astype(np.intp)
        for column, values in enumerate(grad_embedded):
            gradient.embeddings[:, column] = np.bincount(
                inputs, values.ravel(), len(gradient.embeddings)
            )


class Trainer:
    """Updates parameters in place with Adam, one window at a time."""

    def __init__(self, parameters: Parameters, window_size: int, learning_rate: float):
        self.parameters = parameters
        self._window = window_size
        self._learning_rate = learning_rate
        self._mean, self._square = np.zeros((2, len(parameters.flat)), np.float32)
        self._updates = 0

    def learn(self, tokens: np.ndarray) -> None:
        """Train one pass over whole texts, split into equal streams. State carries across windows; gradients don't."""
        batch_size = int(
            np.clip(len(tokens) // (self._window * _MIN_UPDATES), 1, MAX_BATCH_SIZE)
        )
        shape = batch_size, -(-len(tokens) // batch_size)
        inputs, targets = (
            np.resize(sequence, shape).T.copy()
            for sequence in (np.roll(tokens, 1), tokens)
        )
        # Smaller batches give noisier gradients, so scale down the learning rate.
        learning_rate = self._learning_rate * (batch_size / MAX_BATCH_SIZE) ** 0.25
        for _, window in _iter_windows(self.parameters, inputs, targets, self._window):
            self._update(window.gradient().flat, learning_rate)

    def _update(self, gradient: np.ndarray, learning_rate: float) -> None:
        gradient /= max(float(np.linalg.norm(gradient)) / _MAX_GRADIENT_NORM, 1.0)
        self._updates += 1
        mean_weight, square_weight = (
            (1 - decay) / (1 - decay**self._updates) for decay in _ADAM_DECAYS
        )
        # A small offset keeps the moments of unused weights from decaying into subnormal floats, which are slow.
        gradient += 1e-15
        self._mean += mean_weight * (gradient - self._mean)
        self._square += square_weight * (gradient * gradient - self._square)
        self.parameters.flat -= (
            learning_rate * self._mean / (np.sqrt(self._square) + _ADAM_EPSILON)
        )


def log_likelihoods(
    parameters: Parameters, tokens: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each text's natural log-likelihood. A text is packed into one stream and keeps state across windows."""
    lengths = np.diff(offsets)
    stream_lengths = np.zeros(
        int(np.clip(len(tokens) // lengths.max(), 1, MAX_BATCH_SIZE)), np.int64
    )
    stream_ids, start_steps = np.empty((2, len(lengths)), np.int64)
    for text_index in np.argsort(-lengths):
        stream_ids[text_index] = stream_id = stream_lengths.argmin()
        start_steps[text_index] = stream_lengths[stream_id]
        stream_lengths[stream_id] += lengths[text_index]
    packed = np.full(
        (len(stream_lengths), stream_lengths.max() + 1), END_TOKEN, tokens.dtype
    )
    flat_indices = concat_ranges(
        stream_ids * packed.shape[1] + start_steps + 1, lengths
    )
    packed.put(flat_indices, tokens)
    time_major = packed.T.copy()
    log_probabilities = np.zeros(packed.shape, np.float32)
    for steps, window in _iter_windows(
        parameters,
        time_major[:-1],
        time_major[1:],
        _SCORING_BATCH_SIZE // len(stream_lengths),
    ):
        log_probabilities[:, 1:][:, steps] = window.log_probabilities.T
    return np.add.reduceat(
        log_probabilities.take(flat_indices), offsets[:-1], dtype=np.float64
    )


def _iter_windows(
    parameters: Parameters, inputs: np.ndarray, targets: np.ndarray, window_size: int
):
    state = np.zeros((parameters.layout.hidden_size, inputs.shape[1]), np.float32)
    for start in range(0, len(inputs), window_size):
        steps = slice(start, start + window_size)
        window = UnrolledWindow(parameters, inputs[steps], targets[steps], state)
        state = window.state
        yield steps, window


class _Softmax:
    """Column-wise softmax with the log-probability of each column's target row. Overwrites ``logits``."""

    def __init__(self, logits: np.ndarray, targets: np.ndarray):
        self._cells = targets.astype(np.intp) * len(targets) + np.arange(len(targets))
        logits -= logits.max(axis=0)
        target_logits = logits.take(self._cells)
        self._weights = np.exp(logits, out=logits)
        self._totals = self._weights.sum(axis=0)
        self.log_probabilities = target_logits - np.log(self._totals)

    def errors(self) -> np.ndarray:
        """Return the gradient of the negative log-probabilities with respect to the logits."""
        self._weights *= 1 / self._totals
        self._weights.ravel()[self._cells] -= 1
        return self._weights


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
