"""Tests for the command-line interface."""

import pytest

from fxledger.__main__ import main
from fxledger.jobs import JOBS
from fxledger.plans.views import create_views
from fxledger.storage.warehouse import Warehouse
from tests.support.awkward import write_empty_tables
from tests.support.feed import build_response, record
from tests.support.rows import to_sorted_tuples, write_table
from tests.support.workbooks import build_workbook


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, description in lines if description.endswith(".")] == list(
        JOBS
    )


def test_run_writes_warehouse_tables_and_result(spark, data_root, tmp_path):
    root = str(tmp_path / "warehouse")
    result_path = str(tmp_path / "result")
    main(
        [
            "run",
            "annual_income_statement",
            str(data_root / "sf0.001"),
            "--warehouse",
            root,
            "--result",
            result_path,
        ]
    )
    statements_df = Warehouse(spark, root).read("annual_statements")
    assert spark.read.parquet(result_path).count() == statements_df.count() > 0
    assert all("calendar_year=" in file for file in statements_df.inputFiles())


@pytest.mark.parametrize(
    ("option", "message"),
    [
        ("--warehouse=anywhere", "writes no tables"),
        ("--apply", "has no dry run"),
        ("--set=year=1", "no parameter"),
    ],
)
def test_run_rejects_unsupported_job_options(capsys, option, message):
    with pytest.raises(SystemExit):
        main(["run", "quarter_income", "tables", option])
    assert message in capsys.readouterr().err


def test_stored_facts_can_be_queried_after_rollback(spark, data_root, tmp_path, capsys):
    data_dir = str(data_root / "sf0.001")
    root = str(tmp_path)
    main(
        [
            "run",
            "roll_back_batches",
            data_dir,
            "--warehouse",
            root,
            "--apply",
            "--set",
            "before=2020-01-01",
        ]
    )
    main(["run", "fill_fact_income", data_dir, "--warehouse", root])
    capsys.readouterr()
    main(
        [
            "sql",
            root,
            "SELECT 'until ' || decimal_to_string(max(calendar_year)) FROM quarter_income",
        ]
    )
    assert "until 2019|" in capsys.readouterr().out


def test_maintenance_defaults_to_dry_run(spark, data_root, tmp_path, capsys):
    main(
        ["run", "bulk_delete", str(data_root / "sf0.01"), "--warehouse", str(tmp_path)]
    )
    assert "row_count" in capsys.readouterr().out
    assert not any(tmp_path.iterdir())


def test_reports_reflect_applied_maintenance(spark, tmp_path):
    write_empty_tables(tmp_path)
    write_table(
        tmp_path,
        "income_history",
        [(ledger_id, ledger_id, 20200101, 1, 1, None, 10) for ledger_id in (7, 8)],
    )
    write_table(tmp_path, "daily_rates", [(20200101, 1, 60)])
    write_table(tmp_path, "move_requests", [(1, 1, 8)])
    root = str(tmp_path / "warehouse")
    main(["init", str(tmp_path), root])
    main(["run", "bulk_delete", root, "--warehouse", root, "--apply"])
    main(["compact", root])
    assert to_sorted_tuples(JOBS["quarter_income"](spark, root)) == [(7, 2020, 1, 600)]


def test_load_and_run_compute_tax_from_workbook_with_custom_calendar(spark, tmp_path):
    # The workbook and feed response are synthetic; the response is read from a file named after the request URL.
    workbook_path = tmp_path / "book.xlsx"
    result_path = str(tmp_path / "result")
    workbook_path.write_bytes(build_workbook([["2025-03-05", 10, "2025-03-20", 10]]))
    response = build_response(record("01.03.2025", "80"), record("20.03.2025", "81,5"))
    (
        tmp_path / "feed?date_req1=01.03.2025&date_req2=01.04.2025&VAL_NM_RQ=R01235"
    ).write_text(response)
    options = [
        "--ledger=1",
        f"--feed={tmp_path.as_uri()}/feed",
        "--calendar=2025-01-01/2025-12-31",
    ]
    main(
        [
            "load",
            str(workbook_path),
            str(tmp_path / "warehouse"),
            *options,
            "--result",
            result_path,
        ]
    )
    assert to_sorted_tuples(spark.read.parquet(result_path)) == [(1, 2025, 1, 815)]
    create_views(Warehouse(spark, str(tmp_path / "warehouse")))
    history_df = spark.sql(
        "SELECT day_name, length(version_key) FROM income_history JOIN dim_date USING (date_id)"
    )
    assert to_sorted_tuples(history_df) == [("среда", 36)]

    options = [
        "--set=year=2025",
        '--set=scale={"2020": {"0": 10, "800": 20.5}}',
        f"--result={tmp_path}/tax",
    ]
    main(["run", "fill_tax_declarations", str(tmp_path / "warehouse"), *options])
    assert to_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/tax"), "calendar_year", "tax_base", "tax_value"
    ) == [(2025, 815, 83)]


@pytest.mark.parametrize(
    ("call", "report", "sales"),
    [
        (
            "report shop 1 --apply",
            [("note", "dependent"), ("sale", "dependent")],
            [(10, 1), (20, 2)],
        ),
        ("merge shop 1 2", [("sale", "moved"), ("shop", "deleted")], None),
        ("repoint shop 1 2 --apply", [("sale", "moved")], [(10, 2), (20, 2)]),
        ("repoint shop 1 9 --apply", [("sale", "skipped")], [(10, 1), (20, 2)]),
        (
            "delete shop 1 --apply --exclude=sale",
            [("sale", "dangling"), ("shop", "deleted")],
            [(10, 1), (20, 2)],
        ),
        (
            "delete sale 10 --apply --no-deletes=note",
            [("note", "dangling"), ("sale", "deleted")],
            [(20, 2)],
        ),
    ],
)
def test_maintain_handles_single_key_in_any_table(
    spark, warehouse, tmp_path, call, report, sales
):
    for name, rows in {
        "shop": [(1,), (2,)],
        "sale": [(10, 1), (20, 2)],
        "note": [(100, 10)],
    }.items():
        write_table(tmp_path, name, rows, "id BIGINT, owner INT")
    options = [
        "--reference=sale.owner=shop",
        "--reference=note.owner=sale",
        f"--tables={tmp_path}",
    ]
    main(
        [
            "maintain",
            warehouse.root,
            *call.split(),
            *options,
            f"--result={tmp_path}/report",
        ]
    )
    assert (
        to_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/report"), "table_name", "action"
        )
        == report
    )
    assert (
        to_sorted_tuples(warehouse.read("sale")) == sales
        if sales
        else not warehouse.snapshot().tables
    )


def test_load_fails_on_invalid_workbook(spark, tmp_path):
    # Synthetic workbook with a deliberately invalid date cell.
    (tmp_path / "book.xlsx").write_bytes(build_workbook([["soon", 10]]))
    with pytest.raises(SystemExit, match="rejected: bad_cell"):
        main(
            [
                "load",
                str(tmp_path / "book.xlsx"),
                str(tmp_path / "warehouse"),
                "--ledger=1",
                "--feed=unused",
            ]
        )
