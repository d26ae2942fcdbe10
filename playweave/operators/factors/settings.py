"""Hyperparameters for the ALS factor model."""

from dataclasses import dataclass


@dataclass(frozen=True)
class FactorSettings:
    """Implicit-feedback ALS hyperparameters.

    A pair with confidence r has weight ``1 + alpha * r`` in the squared error. Each vector's L2
    penalty is ``regularization`` times its squared norm times its number of positive pairs.
    """

    factors: int = 64
    regularization: float = 0.01
    iterations: int = 20
    alpha: float = 40.0
    nonnegative: bool = False
    seed: int = 42


TRACK_SETTINGS = FactorSettings()
SONG_SETTINGS = FactorSettings(iterations=15)
