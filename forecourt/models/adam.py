"""Adam updates (Kingma and Ba, 2015) that each task runs between parameter averaging rounds."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from forecourt.models.network import SLOT_WEIGHTS_KEY, Arrays, Weights

# Each weight array stacked with its first and second moments, plus the step count under STEPS.
State = dict[str, np.ndarray]
STEPS = "steps"
# Key of a buffer that concatenates several weight arrays so they can be updated in one operation.
FUSED = "joined"

# Weight of each batch in the batch normalization running statistics used for inference.
_NORM_UPDATE = 0.1


def initial_state(weights: Weights) -> State:
    """Create an optimizer state for the given weights, with zero moments and step count."""
    stacked = {
        name: np.stack([value, 0 * value, 0 * value]) for name, value in weights.items()
    }
    return stacked | {STEPS: np.zeros(1, np.float32)}


def get_weights(state: State) -> Weights:
    """Return views of the weights in an optimizer state."""
    return {name: stack[0] for name, stack in state.items() if name != STEPS}


def fuse_state(state: State, names: Sequence[str]) -> State:
    """Copy a state, making the named stacks views of a single buffer stored under :data:`FUSED`."""
    stacks = [state[name].reshape(3, -1) for name in names]
    fused = np.concatenate(stacks, axis=1)
    parts = np.split(
        fused, np.cumsum([stack.shape[1] for stack in stacks])[:-1], axis=1
    )
    views = {
        name: part.reshape(state[name].shape)
        for name, part in zip(names, parts, strict=True)
    }
    return (
        {name: stack.copy() for name, stack in state.items()} | views | {FUSED: fused}
    )


@dataclass(frozen=True)
class Adam:
    """Adam optimizer, with decay rates for both moments and an epsilon for numerical stability."""

    beta_1: float = 0.9
    beta_2: float = 0.999
    epsilon: float = 1e-7

    def step(
        self, state: State, gradients: Weights, cache: Arrays, rate: float
    ) -> None:
        """Update ``state`` from a batch's gradients and forward ``cache``, skipping unused slots."""
        state[STEPS] += 1
        steps = state[STEPS].item()
        for name, gradient in gradients.items():
            stack = (
                state[name].take(cache["slots"], axis=1)
                if name == SLOT_WEIGHTS_KEY
                else state[name]
            )
            self._move(stack, gradient, rate, steps)
            if name == SLOT_WEIGHTS_KEY:
                state[name][:, cache["slots"]] = stack
        for name in state.keys() & cache.keys():
            state[name][0] += max(_NORM_UPDATE, 1 / steps) * (
                cache[name] - state[name][0]
            )

    def _move(
        self, stack: np.ndarray, gradient: np.ndarray, rate: float, steps: float
    ) -> None:
        """Update weights and moments in place to keep them in the CPU cache."""
        weight = stack[0]
        first_moment = stack[1]
        second_moment = stack[2]
        delta = gradient - first_moment
        scratch = gradient * gradient
        delta *= 1 - self.beta_1
        first_moment += delta
        scratch -= second_moment
        scratch *= 1 - self.beta_2
        second_moment += scratch
        np.sqrt(
            np.divide(second_moment, 1 - self.beta_2**steps, out=scratch), out=scratch
        )
        scratch += self.epsilon
        np.multiply(first_moment, rate / (1 - self.beta_1**steps), out=delta)
        delta /= scratch
        weight -= delta
