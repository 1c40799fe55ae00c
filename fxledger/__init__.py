"""A Spark warehouse for sole traders who are paid in US dollars and report in rubles.

``functions``  scalar SQL expressions: dates, money, text, hash keys
``operators``  DataFrame transformations, independent of table locations
``models``     estimators trained on historical data
``sources``    readers for workbooks, text sheets, the XML rate feed and Parquet tables
``storage``    atomic table publishing, scratch tables and the audit log
``plans``      batch jobs
``streaming``  Structured Streaming jobs
``llm``        operators for training corpora; no other subpackage depends on them
"""

__version__ = "0.2.0"
