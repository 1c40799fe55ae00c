"""Maintenance of tables related by foreign keys: impact reports, deletes, moves and merges.

All operations are set-based and use joins. No table is modified until a :class:`.edits.ChangePlan` is applied.
"""
