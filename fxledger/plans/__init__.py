"""Batch jobs, organized as one package per domain.

Each package's ``jobs`` module defines functions that take ``(spark, data_dir)``, read the tables in that directory
(plain Parquet or a warehouse) and return a DataFrame. Jobs that write also take ``output_dir``, the warehouse root,
which defaults to a new subdirectory of the cluster's shared directory. Input files are never modified.
Jobs whose result depends on the retained date range take a ``calendar``.

The ``.sql`` files define the jobs' results in plain SQL; see :mod:`fxledger.definitions`.
"""
