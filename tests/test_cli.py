"""Tests that the CLI exposes every job and its options."""

import pytest

from tests.results import assert_rows_equal
from tests.shops import parse_timestamp, write_shop
from tillhouse.cli import main
from tillhouse.jobs import JOBS


@pytest.fixture
def source(tmp_path):
    timestamps = {
        "created_at": parse_timestamp("2025-06-01"),
        "shipped_at": parse_timestamp("2025-06-03"),
    }
    return write_shop(
        tmp_path / "raw",
        shop_orders=[{"order_id": 1, "user_id": 7, "status": "Shipped", **timestamps}],
    )


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_report_applies_options_and_writes_table_named_after_job(
    spark, source, warehouse
):
    options = [
        "--as-of",
        "2025-06-11",
        "--active-days",
        "5",
        "--frequency-floors",
        "1",
        "3",
        "5",
    ]
    main(
        ["rfm_segments", "--source", source, "--output", warehouse.location, *options],
        spark,
    )
    result_df = warehouse.read("rfm_segments").select(
        "dias_inativo", "segmento_recencia", "segmento_frequencia"
    )
    assert_rows_equal(result_df, [(10, "Em risco", "Ocasional")])


def test_job_that_writes_tables_requires_output_option(source, capsys):
    with pytest.raises(SystemExit):
        main(["orders_clean_sla", "--source", source])
    assert "--output" in capsys.readouterr().err


def test_date_dependent_job_requires_as_of_option(source, capsys):
    with pytest.raises(SystemExit):
        main(["churn_summary", "--source", source])
    assert "required: --as-of" in capsys.readouterr().err


def test_missing_table_exits_with_one_line_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="no raw table at .*shop_users.parquet"):
        main(["age_range", "--source", str(tmp_path)], spark)


def test_stored_tables_can_be_listed_shown_and_located(
    spark, source, warehouse, capsys
):
    def run_cli(*args):
        main(args, spark)
        return capsys.readouterr().out

    for days in ("3", "1"):
        run_cli(
            "orders_clean_sla",
            "--source",
            source,
            "--output",
            warehouse.location,
            "--late-after-days",
            days,
        )
    assert run_cli("tables", warehouse.location) == "orders_clean_sla\n"
    assert "true" in run_cli("show", warehouse.location, "orders_clean_sla")
    assert run_cli("folders", warehouse.location, "orders_clean_sla").split()[::2] == [
        "current",
        "unused",
    ]
