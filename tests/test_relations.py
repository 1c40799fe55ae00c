"""Tests for deletes, repointing and merges on a small schema of accounts, invoices and invoice lines."""

import pytest

from fxledger.operators.relations.deletes import plan_bulk_delete, plan_cascade_delete
from fxledger.operators.relations.impact import dependent_rows, find_missing_parents
from fxledger.operators.relations.model import Reference, RelatedTables
from fxledger.operators.relations.moves import plan_merge, plan_repoint
from fxledger.operators.relations.preview import build_preview_steps
from tests.support.rows import to_sorted_tuples

REFERENCES = [
    Reference("account", "parent_id", "account"),
    Reference("invoice", "account_id", "account"),
    Reference("line", "invoice_id", "invoice"),
]
ACCOUNTS = [(1, None), (2, 1), (3, None)]
INVOICES = [(10, 1, "A"), (11, 2, "B"), (12, 3, "A")]
LINES = [(100, 10), (101, 11)]


@pytest.fixture(scope="module")
def billing(frame):
    tables = {
        "account": frame("id INT, parent_id INT", ACCOUNTS),
        "invoice": frame("id BIGINT, account_id INT, number STRING", INVOICES),
        "line": frame("id BIGINT, invoice_id BIGINT", LINES),
    }
    return RelatedTables(
        tables, REFERENCES, unique_keys={"invoice": [("account_id", "number")]}
    )


@pytest.fixture(scope="module")
def key_one(frame):
    return frame("key BIGINT", [(1,), (1,), (None,)])


@pytest.fixture(scope="module")
def mapping(frame):
    return lambda *pairs: frame("old_key BIGINT, new_key BIGINT", pairs)


def collect_tables(plan):
    return {name: to_sorted_tuples(df) for name, df in plan.tables.items()}


def test_impact_lists_each_dependent_row(billing, key_one):
    assert to_sorted_tuples(
        dependent_rows(billing, "account", key_one),
        "level",
        "table_name",
        "column_name",
        "row_key",
    ) == [
        (1, "account", "parent_id", 2),
        (1, "invoice", "account_id", 10),
        (2, "invoice", "account_id", 11),
        (2, "line", "invoice_id", 100),
        (3, "line", "invoice_id", 101),
    ]


def test_impact_handles_circular_foreign_keys(frame, key_one):
    tables = {
        "team": frame("id INT, lead_id INT", [(1, 3), (2, 1), (3, 2), (4, None)]),
        "person": frame("team_id INT, id INT", [(1, 1), (2, 2), (3, 3), (4, 4)]),
    }
    references = [
        Reference("team", "lead_id", "person"),
        Reference("person", "team_id", "team"),
    ]
    dependents_df = dependent_rows(
        RelatedTables(tables, references, keys={"person": "id"}), "team", key_one
    )
    assert to_sorted_tuples(dependents_df, "level", "table_name", "row_key") == [
        (1, "person", 1),
        (2, "team", 2),
        (3, "person", 2),
        (4, "team", 3),
        (5, "person", 3),
    ]


def test_cascade_delete_is_dry_run_until_applied_and_leaves_no_orphans(
    frame, billing, key_one, warehouse
):
    cyclic_billing = billing.with_tables(
        {"account": frame("id INT, parent_id INT", [(1, 2), (2, 1), (3, None)])}
    )
    plan = plan_cascade_delete(cyclic_billing, "account", key_one)
    assert not warehouse.snapshot().tables
    assert plan.apply(warehouse).count() == 6
    stored_tables = {name: warehouse.read(name) for name in billing.tables}
    assert [to_sorted_tuples(df) for df in stored_tables.values()] == [
        [(3, None)],
        [(12, 3, "A")],
        [],
    ]
    assert find_missing_parents(billing.with_tables(stored_tables)).isEmpty()


def test_cascade_delete_stops_at_protected_table(billing, key_one):
    plan = plan_cascade_delete(billing, "account", key_one, shielded=["invoice"])
    assert collect_tables(plan) == {"account": [(3, None)]}
    dangling_df = plan.report.filter("action = 'dangling'")
    assert to_sorted_tuples(dangling_df, "table_name", "row_key") == [
        ("invoice", 10),
        ("invoice", 11),
    ]


def test_bulk_delete_cascades_only_one_level(billing, key_one):
    plan = plan_bulk_delete(billing, "account", key_one)
    assert collect_tables(plan) == {
        "account": [(2, None), (3, None)],
        "invoice": INVOICES[1:],
    }
    retained_df = plan.report.filter("action <> 'deleted'")
    assert to_sorted_tuples(retained_df) == [
        ("account", "nulled", 2, 1),
        ("line", "dangling", 100, 1),
    ]


def test_repoint_is_not_transitive_and_skips_constraint_violations(billing, mapping):
    plan = plan_repoint(billing, "account", mapping((1, 3), (2, 1), (3, 99), (7, 7)))
    assert collect_tables(plan) == {
        "account": [(1, None), (2, 3), (3, None)],
        "invoice": [(10, 1, "A"), (11, 1, "B"), (12, 3, "A")],
    }
    assert plan.tables["invoice"].dtypes == billing.tables["invoice"].dtypes


def test_repoint_skips_excluded_tables(billing, mapping):
    assert list(
        plan_repoint(billing, "account", mapping((2, 3)), excluded=["invoice"]).tables
    ) == ["account"]


def test_repoint_rejects_ambiguous_key_mapping(billing, mapping):
    with pytest.raises(Exception, match="several new keys"):
        plan_repoint(billing, "account", mapping((1, 2), (1, 3)))


def test_merge_cascade_deletes_rows_that_cannot_be_repointed(billing, mapping):
    plan = plan_merge(billing, "account", mapping((1, 3), (2, 1), (8, 99)))
    assert collect_tables(plan) == {
        "account": [(2, 3), (3, None)],
        "invoice": INVOICES[1:],
        "line": LINES[1:],
    }
    assert to_sorted_tuples(plan.report, "table_name", "action", "row_count") == [
        ("account", "deleted", 1),
        ("account", "moved", 1),
        ("invoice", "deleted", 1),
        ("line", "deleted", 1),
    ]
    assert to_sorted_tuples(plan.refused) == [
        (2, 1, "new_key_merged"),
        (8, 99, "new_key_missing"),
    ]


def test_merge_raises_on_unique_key_conflict_in_error_mode(billing, mapping):
    with pytest.raises(ValueError, match="unique key of invoice"):
        plan_merge(billing, "account", mapping((1, 3)), on_conflict="error")


def test_preview_orders_moves_before_deletes(frame, billing):
    requests_df = frame(
        "request_id BIGINT, operation INT, old_key BIGINT, new_key BIGINT",
        [(5, 3, 1, 3), (6, 2, 1, 1)],
    )
    assert to_sorted_tuples(
        build_preview_steps(billing, "account", requests_df),
        "step",
        "action",
        "level",
        "table_name",
    ) == [
        (1, "move", 1, "account"),
        (2, "skip", 1, "invoice"),
        (3, "delete", 2, "line"),
        (4, "delete", 1, "invoice"),
        (5, "delete", 0, "account"),
    ]


def test_reference_with_unknown_column_is_rejected(billing):
    with pytest.raises(ValueError, match="unknown table or column"):
        billing.with_references([Reference("line", "order_id", "invoice")])
