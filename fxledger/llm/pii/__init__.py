"""Detection and redaction of personally identifiable information (PII).

``base``        high-precision patterns whose matches are always redacted
``candidates``  high-recall patterns that generate candidate spans, and span feature extraction
``boosting``    gradient-boosted trees and probability calibration
``examples``    synthetic training data, built by injecting fake values into text from the corpus
``detector``    training, detection and redaction on DataFrames
"""

from fxledger.llm.pii.detector import PiiModel, find_pii, redact_pii, train_pii_model
from fxledger.llm.pii.examples import planted_examples

__all__ = ["PiiModel", "find_pii", "planted_examples", "redact_pii", "train_pii_model"]
