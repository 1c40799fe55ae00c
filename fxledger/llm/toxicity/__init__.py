"""Toxicity scoring that predicts the expected severity of each text using ordinal regression on its words."""

from fxledger.llm.toxicity.classifier import (
    ToxicityModel,
    drop_toxic,
    score_toxicity,
    train_toxicity_model,
)

__all__ = ["ToxicityModel", "drop_toxic", "score_toxicity", "train_toxicity_model"]
