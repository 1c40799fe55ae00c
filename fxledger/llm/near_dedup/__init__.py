"""Near-duplicate detection: SuperMinHash signatures, LSH banding, exact verification and union-find."""

from fxledger.llm.near_dedup.groups import drop_near_duplicates, find_near_duplicates
from fxledger.llm.near_dedup.signatures import Similarity

__all__ = ["Similarity", "drop_near_duplicates", "find_near_duplicates"]
