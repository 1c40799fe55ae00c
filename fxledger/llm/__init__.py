"""Operators that turn a table of documents into training data for language models.

``quality``       quality scoring using an additive model with pairwise interactions
``toxicity``      toxicity grading using ordinal regression
``language``      language identification using naive Bayes over character n-grams
``pii``           PII detection and redaction using patterns and boosted trees
``fingerprints``  text and span comparison using prefix hashes
``exact_dedup``   exact deduplication by content hash
``near_dedup``    near-duplicate detection using SuperMinHash
``passages``      repeated passage removal using a logarithmic family of suffix arrays
``mixing``        upsampling and downsampling of sources to target weights
``packing``       tokenization and best-fit-decreasing sequence packing

A document is a row with a ``doc_id`` and a ``text``. Every operator follows these rules:

* Null text is treated as empty. Text is never truncated, regardless of length.
* Empty input produces an empty result with the usual schema.
* Extra columns may have any names and values. Operators that add columns overwrite those of the same name,
  operators that filter documents pass all columns through unchanged, and reporting operators omit extra columns.
* Null ids and duplicate rows are allowed; each operator documents how it handles them.
"""
