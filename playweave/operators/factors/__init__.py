"""Collaborative filtering by implicit-feedback ALS (Hu, Koren and Volinsky, 2008)."""

from playweave.operators.factors.folding import FoldedModel
from playweave.operators.factors.model import FactorModel, recommend_from_factors
from playweave.operators.factors.settings import (
    SONG_SETTINGS,
    TRACK_SETTINGS,
    FactorSettings,
)

__all__ = [
    "SONG_SETTINGS",
    "TRACK_SETTINGS",
    "FactorModel",
    "FactorSettings",
    "FoldedModel",
    "recommend_from_factors",
]
