"""An interpretable text quality classifier based on additive lookup tables."""

from fxledger.llm.quality.additive import AdditiveModel, Boosting
from fxledger.llm.quality.classifier import score_quality, train_quality_model

__all__ = ["AdditiveModel", "Boosting", "score_quality", "train_quality_model"]
