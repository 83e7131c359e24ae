"""Inference and training for a bidirectional GRU that predicts a label for every byte.

Arrays have shape (time, direction, unit, batch). Each batch element is one window of text, so a
time step is a few matrix operations over thousands of windows in both directions at once. The gates
use hard sigmoid and the candidate uses hard tanh, which are much cheaper than exponentials:

    reset, update = clip(G [state, input, 1], 0, 1)
    candidate = clip(D [state, input, 1] + reset * R [state, input, 1], -1, 1)
    state = update * state + (1 - update) * candidate

D has no state weights and R has no input weights, as in the standard GRU cell (Cho et al., 2014).
"""

import numpy as np

# Padding symbol for positions outside the text, where the hidden state is zeroed.
PADDING = 256

Weights = dict[str, np.ndarray]


def init_weights(n_hidden: int, n_labels: int, rng: np.random.Generator) -> Weights:
    """Initialise random weights. `cell` stacks the G, R and D matrices for each direction."""
    cell = rng.normal(0, 0.5 * n_hidden**-0.5, (2, 4 * n_hidden, 2 * n_hidden + 1))
    cell[:, : 2 * n_hidden] /= 2
    cell[:, :, -1] = np.repeat([0.5, 0.7, 0, 0], n_hidden)
    weights = {
        "embedding": rng.normal(0, 0.2, (PADDING + 1, n_hidden)),
        "cell": cell,
        "output": rng.normal(0, n_hidden**-0.5, (2, n_labels, n_hidden)),
        "output_bias": np.zeros((n_labels, 1)),
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def predict_probabilities(
    weights: Weights, symbols: np.ndarray, tape: list | None = None
) -> np.ndarray:
    """Run the forward pass on (time, batch) symbols and return (time, label, batch) probabilities.

    If given, `tape` records each step's cell input, activations and new state for backpropagation.
    """
    embedding = weights["embedding"]
    output = weights["output"]
    n_hidden, (n_steps, batch_size) = output.shape[2], symbols.shape
    cell = weights["cell"] * _connection_mask(n_hidden)
    cell_input = np.ones((2, 2 * n_hidden + 1, batch_size), cell.dtype)
    activations = np.empty((2, 4 * n_hidden, batch_size), cell.dtype)
    state = cell_input[:, :n_hidden]
    embedded = cell_input[:, n_hidden:-1]
    gates, (reset, update, state_proj, candidate) = activations[
        :, : 2 * n_hidden
    ], np.split(activations, 4, 1)
    logits = (
        np.zeros((n_steps, output.shape[1], batch_size), cell.dtype)
        + weights["output_bias"]
    )
    state[:] = 0
    for t, inputs in enumerate(_stack_bidirectional(symbols)):
        embedded[:] = embedding.take(inputs, axis=0).mT
        saved_input = cell_input.copy() if tape is not None else None
        np.matmul(cell, cell_input, out=activations)
        gates.clip(0, 1, out=gates)
        candidate += reset * state_proj
        candidate.clip(-1, 1, out=candidate)
        state -= candidate
        state *= update
        state += candidate
        state *= (inputs != PADDING)[:, None].astype(cell.dtype)
        forward, backward = output @ state
        logits[t] += forward
        logits[-1 - t] += backward
        if tape is not None:
            tape.append((saved_input, activations.copy(), state.copy()))

    logits -= logits.max(1, keepdims=True)
    np.exp(logits, out=logits)
    logits /= logits.sum(1, keepdims=True)
    return logits


def loss_and_gradients(
    weights: Weights, symbols: np.ndarray, labels: np.ndarray
) -> tuple[float, Weights]:
    """Compute the mean per-byte cross-entropy and its gradients by backpropagation through time."""
    inputs, tape = _stack_bidirectional(symbols), []
    d_logits = predict_probabilities(weights, symbols, tape)
    loss_weights = (symbols != PADDING) / np.count_nonzero(symbols != PADDING)
    batch_idx = np.arange(len(labels))
    loss = -float((np.log(d_logits[:, labels, batch_idx] + 1e-12) * loss_weights).sum())
    d_logits[:, labels, batch_idx] -= 1
    d_logits *= loss_weights[:, None].astype(d_logits.dtype)
    d_outputs = _stack_bidirectional(d_logits)

    # Compute each state's local gradients w.r.t. the pre-activations, then backpropagate in time.
    cell_inputs, activations, states = map(np.stack, zip(*tape))
    n_hidden = states.shape[2]
    cell = weights["cell"] * _connection_mask(n_hidden)
    reset, update, state_proj, candidate = np.split(activations, 4, 2)
    candidate_grad = (1 - update) * (abs(candidate) < 1)
    reset_grad = candidate_grad * state_proj * (abs(reset - 0.5) < 0.5)
    update_grad = (cell_inputs[:, :, :n_hidden] - candidate) * (abs(update - 0.5) < 0.5)
    d_preacts = np.concatenate(
        [reset_grad, update_grad, candidate_grad * reset, candidate_grad], axis=2
    )
    d_states = weights["output"].mT @ d_outputs
    recurrent_weights = cell[:, :, :n_hidden].mT
    d_state_next = 0
    for t in reversed(range(len(symbols))):
        d_state = (d_states[t] + d_state_next) * (inputs[t] != PADDING)[:, None]
        d_preacts[t] *= np.concatenate([d_state] * 4, axis=1)
        d_state_next = d_state * update[t] + recurrent_weights @ d_preacts[t]

    d_embedded = np.moveaxis(cell[:, :, n_hidden:-1].mT @ d_preacts, 2, 0)
    d_embedding = [
        np.bincount(inputs.ravel(), unit.ravel(), PADDING + 1) for unit in d_embedded
    ]
    return loss, {
        "embedding": np.stack(d_embedding, axis=1).astype(states.dtype),
        "cell": (d_preacts @ cell_inputs.mT).sum(0) * _connection_mask(n_hidden),
        "output": (d_outputs @ states.mT).sum(0),
        "output_bias": d_logits.sum((0, 2))[:, None],
    }


class Adam:
    """Adam optimiser with gradients clipped to a global norm of 1."""

    def __init__(self, weights: Weights):
        self.weights = weights
        self.means = {name: np.zeros_like(value) for name, value in weights.items()}
        self.squares = {name: np.zeros_like(value) for name, value in weights.items()}
        self.steps = 0

    def step(self, gradients: Weights, lr: float) -> None:
        """Apply one optimisation step, updating the weights in place."""
        self.steps += 1
        grad_norm = float(
            np.sqrt(sum((gradient**2).sum() for gradient in gradients.values()))
        )
        lr *= (1 - 0.99**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, gradient in gradients.items():
            gradient = gradient / max(grad_norm, 1.0)
            self.means[name] += 0.1 * (gradient - self.means[name])
            self.squares[name] += 0.01 * (gradient**2 - self.squares[name])
            self.weights[name] -= (
                lr * self.means[name] / (np.sqrt(self.squares[name]) + 1e-8)
            )


def _stack_bidirectional(sequence: np.ndarray) -> np.ndarray:
    return np.stack([sequence, sequence[::-1]], axis=1)


def _connection_mask(n_hidden: int) -> np.ndarray:
    """Return a boolean mask of the trainable entries in one direction's `cell` matrix."""
    mask = np.ones((4 * n_hidden, 2 * n_hidden + 1), bool)
    mask[2 * n_hidden : 3 * n_hidden, n_hidden:-1] = mask[3 * n_hidden :, :n_hidden] = (
        False
    )
    return mask
