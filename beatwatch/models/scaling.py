"""Min-max scaling per sample position."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column

from beatwatch.functions.arrays import rescale
from beatwatch.models.kernels import SCALED_CONSTANT


@dataclass(frozen=True, eq=False)
class Scaling:
    """Maps each position's training range to 0..1, without clipping. A constant position maps to 0.5."""

    minimum: np.ndarray
    maximum: np.ndarray

    @classmethod
    def identity(cls, length: int) -> Scaling:
        """Return a scaling that leaves every sample unchanged."""
        return cls(np.zeros(length), np.ones(length))

    @property
    def length(self) -> int:
        """The number of samples in a beat."""
        return len(self.minimum)

    @property
    def span(self) -> np.ndarray:
        return self.maximum - self.minimum

    @property
    def slope(self) -> np.ndarray:
        """The scale factor ``1 / span`` for each position; 0 at a constant position."""
        return np.divide(
            1.0, self.span, out=np.zeros(self.length), where=self.span != 0
        )

    def of_beat(self, samples: np.ndarray) -> np.ndarray:
        """Scale a single beat, such as a mean beat."""
        return np.where(
            self.span != 0, (samples - self.minimum) * self.slope, SCALED_CONSTANT
        )

    def apply(self, samples: str = "samples") -> Column:
        """Scale the named column of complete beats."""
        return rescale(samples, self.minimum, self.span, SCALED_CONSTANT)
