"""A fitted classifier and its scaler, as plain numbers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np


@dataclass(frozen=True, eq=False)
class Scaler:
    mean: np.ndarray
    scale: np.ndarray

    def standardise(self, features: np.ndarray) -> np.ndarray:
        return (features - self.mean) / self.scale

    def blind_to(self, feature_no: int) -> Scaler:
        """A scaler that turns one feature into 0 on every row, so that no model can use it."""
        return Scaler(
            self.mean,
            np.where(np.arange(len(self.scale)) == feature_no, np.inf, self.scale),
        )


class Layer(NamedTuple):
    """`weights[i]` holds unit i's weight for each input, and `bias[i]` its bias."""

    weights: np.ndarray
    bias: np.ndarray


@dataclass(frozen=True, eq=False)
class Classifier:
    """Rectified linear layers, then one score per outcome. A logistic model is the case of a single layer."""

    scaler: Scaler
    layers: Sequence[Layer]

    @classmethod
    def from_record(cls, record: Mapping[str, Any]) -> Classifier:
        scaler = Scaler(
            np.array(record["feature_mean"]), np.array(record["feature_scale"])
        )
        return cls(
            scaler,
            [
                Layer(np.array(layer["weights"]), np.array(layer["bias"]))
                for layer in record["layers"]
            ],
        )

    def to_record(self, name: str) -> tuple[Any, ...]:
        """This model as a row of a model store."""
        layers = [
            {"weights": weights.tolist(), "bias": bias.tolist()}
            for weights, bias in self.layers
        ]
        return name, self.scaler.mean.tolist(), self.scaler.scale.tolist(), layers

    def scores(self, features: np.ndarray) -> np.ndarray:
        """For each row of unscaled features, the three scores whose softmax gives the probabilities."""
        return layer_outputs(self.layers, self.scaler.standardise(features))[-1]


def layer_outputs(layers: Sequence[Layer], inputs: np.ndarray) -> list[np.ndarray]:
    """The inputs, followed by what each layer makes of them."""
    outputs = [inputs]
    for depth, (weights, bias) in enumerate(layers, start=1):
        output = outputs[-1] @ weights.T
        output += bias
        outputs.append(
            np.maximum(output, 0, out=output) if depth < len(layers) else output
        )
    return outputs
