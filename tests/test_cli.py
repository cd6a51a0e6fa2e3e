import pyarrow.parquet as pq
from lendlake.cli import main
from lendlake.tables import ARREARS_FEED
from tests.builders import build_arrow_table, rows_from_columns, values


def test_create_reload_and_report(spark, extract, location, capsys):
    source = extract(
        fact_transactions=rows_from_columns(txn_id=["a", "a"]),
        fact_loans=[{"balance": 12345}],
    )
    assert main(["create", "--warehouse", location, "--prefix", "cli_"]) == 0
    assert main(["reload", "--source", source, "--warehouse", location]) == 0
    assert (
        main(
            [
                "load",
                "transaction_repeat_cleanup",
                "--source",
                source,
                "--warehouse",
                location,
            ]
        )
        == 0
    )
    capsys.readouterr()
    assert (
        main(["report", "portfolio_by_dpd", "--warehouse", location, "--localized"])
        == 0
    )
    assert "12.345" in capsys.readouterr().out
    assert main(["register", "--warehouse", location, "--prefix", "cli_"]) == 0
    assert spark.table("cli_fact.fact_transactions").count() == 1
    assert main(["unused", "--warehouse", location, "--keep", "1"]) == 0
    assert "fact/fact_transactions/write=2-" in capsys.readouterr().out


def test_copy_export_and_model(spark, extract, location, tmp_path):
    assert (
        main(
            [
                "copy",
                "--source",
                extract(fact_transactions=[{}]),
                "--warehouse",
                location,
            ]
        )
        == 0
    )
    assert (
        main(["export", "--warehouse", location, "--output", str(tmp_path / "volume")])
        == 0
    )
    assert (
        main(
            [
                "model",
                "rfm_clusters",
                "--warehouse",
                location,
                "--output",
                str(tmp_path / "tiers"),
            ]
        )
        == 0
    )
    assert (
        any((tmp_path / "volume").glob("*.csv"))
        and pq.read_table(tmp_path / "tiers").num_rows == 1
    )


def test_parameters_override_defaults(spark, extract, capsys):
    report_args = [
        "report",
        "delinquency_by_segment",
        "--warehouse",
        extract(fact_loans=[{"dpd": 1}]),
        "--set",
    ]
    assert main([*report_args, "low_band=1,5"]) == 0
    assert "|low" in capsys.readouterr().out
    assert main([*report_args, "low_band=1"]) == main([*report_args, "band=1,5"]) == 1
    assert "only ['low_band']" in capsys.readouterr().err


def test_pack_computes_recency_from_as_of_date(spark, extract, location):
    source = extract(fact_transactions=[{"date_sk": 20240110}])
    assert (
        main(
            [
                "pack",
                "--warehouse",
                source,
                "--output",
                location,
                "--as-of",
                "2024-01-15",
                "rfm_segments",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{location}/rfm_segments").first().recency == 5


def test_stream_processes_available_data_and_exits(spark, tmp_path, location, capsys):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        build_arrow_table(ARREARS_FEED, [{"dpd_delta": 77}]),
        tmp_path / "inbox" / "first.parquet",
    )
    stream_args = [
        "stream",
        "loan_arrears",
        "--inbox",
        str(tmp_path / "inbox"),
        "--output",
        location,
    ]
    assert main(stream_args) == 0
    assert "77" in capsys.readouterr().out
    assert main([*stream_args, "--period", "day"]) == 1
    assert "start a new one" in capsys.readouterr().err


def test_expected_error_prints_one_line_message(spark, location, capsys):
    assert main(["report", "portfolio_by_dpd", "--warehouse", location]) == 1
    assert capsys.readouterr().err.endswith(
        f"lendlake: {location} has no table fact_loans.\n"
    )
