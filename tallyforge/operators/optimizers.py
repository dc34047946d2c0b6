"""Gradient descent update rules, applied to gradients aggregated by Spark."""

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

EPSILON = 1e-7
INITIAL_STDDEV = 0.1
UPDATE_RULES = ("sgd", "momentum", "nesterov", "adam", "adagrad", "rmsprop")


class TrainingState(NamedTuple):
    """Model coefficients and the optimizer state needed to resume training.

    ``velocity`` is a moving average of gradients. ``memory`` accumulates squared gradients, except
    under the Nesterov rule, where it stores the previous step's velocity.
    """

    coefficients: np.ndarray
    velocity: np.ndarray
    memory: np.ndarray
    steps: int = 0

    @classmethod
    def initial(cls, n_features: int, seed: int = 0) -> "TrainingState":
        """Create a state with small, seeded random coefficients and zeroed accumulators."""
        noise = np.random.RandomState(seed).standard_normal(n_features)
        return cls(INITIAL_STDDEV * noise, np.zeros(n_features), np.zeros(n_features))


@dataclass(frozen=True)
class Optimizer:
    """An update rule and its hyperparameters. ``penalty`` is the L2 regularization strength.

    Two rules differ from their textbook forms: "nesterov" looks ahead by the velocity from two
    steps ago unless ``lagged`` is false, and "rmsprop" weights all past squared gradients equally.
    With ``primed``, "adam" initializes its second moment to the number of coefficients instead
    of zero, which makes its early updates very small.
    """

    rule: str = "sgd"
    learning_rate: float = 0.01
    penalty: float = 0.01
    decay: float = 0.9
    square_decay: float = 0.999
    lagged: bool = True
    primed: bool = False

    def __post_init__(self) -> None:
        if self.rule not in UPDATE_RULES:
            raise ValueError(
                f"unknown optimizer {self.rule!r}; choose from {', '.join(UPDATE_RULES)}"
            )

    def step(self, state: TrainingState, gradient: np.ndarray) -> TrainingState:
        """Apply one descent step for ``gradient`` and return the updated state."""
        velocity = state.velocity
        memory = state.memory
        steps = state.steps + 1
        match self.rule:
            case "sgd":
                direction = gradient
            case "momentum":
                direction = velocity = self.decay * velocity + gradient
            case "nesterov":
                velocity, memory = self.decay * velocity + gradient, velocity
                direction = (
                    self.decay * (state.memory if self.lagged else velocity) + gradient
                )
            case "adam":
                if self.primed and steps == 1:
                    memory = np.full_like(memory, len(memory))
                velocity = _exponential_moving_average(velocity, gradient, self.decay)
                memory = _exponential_moving_average(
                    memory, gradient**2, self.square_decay
                )
                gradient_rms = np.sqrt(memory / (1 - self.square_decay**steps))
                direction = (
                    velocity / (1 - self.decay**steps) / (gradient_rms + EPSILON)
                )
            case "adagrad":
                memory = memory + gradient**2
                direction = gradient / (np.sqrt(memory) + EPSILON)
            case "rmsprop":
                mean_square = _exponential_moving_average(
                    memory / steps, gradient**2, self.decay
                )
                direction = gradient / np.sqrt(mean_square + EPSILON)
                memory = memory + gradient**2
        coefficients = state.coefficients - self.learning_rate * direction
        return TrainingState(coefficients, velocity, memory, steps)


def standard_optimizer(rule: str, **overrides: float | None) -> Optimizer:
    """Build an optimizer with the text classifier's defaults and any non-None ``overrides``."""
    defaults = Optimizer(rule, 0.05, 0.05) if rule == "rmsprop" else Optimizer(rule)
    return replace(
        defaults,
        **{name: value for name, value in overrides.items() if value is not None},
    )


def _exponential_moving_average(
    average: np.ndarray, value: np.ndarray, decay: float
) -> np.ndarray:
    return decay * average + (1 - decay) * value
