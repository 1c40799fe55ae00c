"""Deduplicate repeated passages using an incrementally built set of sparse suffix arrays.

A **window** is a substring of the minimum length that counts as a duplicate. Each window selects one position as its
**anchor** based only on its content, so identical windows select the same anchor. Only suffixes that start at anchors
are indexed, about one in 85. The consecutive windows that share an anchor form its **passage**.

``suffixes``    samples suffixes from texts
``index``       stores them in sorted levels and merge-scans each new batch against those levels
``extension``   extends matching suffixes to full windows
``removal``     removes the duplicate windows from the texts
"""

from fxledger.llm.passages.index import SuffixIndex
from fxledger.llm.passages.removal import cut_spans, remove_repeated_passages

__all__ = ["SuffixIndex", "cut_spans", "remove_repeated_passages"]
