from datetime import date

import pytest
from lendlake.loads.calendar import calendar_extend
from lendlake.loads.customers import (
    customer_dimension_build,
    customer_dimension_merge,
    take_in_customer_files,
)
from lendlake.loads.merchants import merchant_dimension_build
from lendlake.operators.calendar import build_calendar
from lendlake.sources.csv_files import write_csv
from lendlake.sources.releases import Release
from lendlake.tables import CUSTOMER_FEED, CUSTOMERS
from tests.builders import rows_from_columns, frame, values


def test_calendar_attributes(spark):
    days = build_calendar(spark, date(2022, 1, 1), date(2024, 12, 31))
    assert (
        days.count(),
        days.filter("is_holiday").count(),
        days.filter("is_payday").count(),
    ) == (1096, 36, 72)
    assert values(
        days.filter("date_sk = 20220101"), "weekday_no", "iso_week", "day_name"
    ) == [(6, 52, "Saturday")]
    assert values(days.filter("holiday_name = 'Good Friday'"), "cal_date") == [
        "2022-04-15",
        "2023-04-07",
        "2024-03-29",
    ]


def test_file_ingestion_stages_or_quarantines_every_record(
    spark, tmp_path, location, read
):
    records = [
        {"first_name": ' "Ana",\n ', "birth_date": "1990-02-30"},
        {"change_id": 1, "first_name": ' "Ana",\n ', "birth_date": "1990-02-30"},
        {"first_name": None, "gender": "FF"},
        {"gender": "FF"},
        {"first_name": "", "birth_date": "1990-02-28"},
    ]
    input_dir = tmp_path / "files"
    write_csv(frame(spark, CUSTOMER_FEED, records), str(input_dir))
    # Add a deliberately corrupt synthetic file with a truncated record.
    header = ",".join(field.name for field in CUSTOMER_FEED.fields)
    (input_dir / "cut-off.csv").write_text(f"{header}\n6,C6,not a day\n")

    take_in_customer_files(spark, str(input_dir), location)
    staged = values(
        read("staging/customer_records"),
        "change_id",
        "first_name",
        "birth_date",
        "is_current",
        "valid_to",
    )
    assert staged == [
        (1, ' "Ana",\n ', None, True, None),
        (5, "", "1990-02-28", True, None),
    ]
    rejected = values(read("quarantine/customer_records"), "change_id", "verdict")
    assert rejected == [(3, "missing_value"), (4, "too_long"), (6, "damaged")]


def test_customer_rebuild_overwrites_table_and_resets_surrogate_keys(
    spark, extract, location, read
):
    customer_dimension_build(
        spark,
        extract(customer_feed=rows_from_columns(customer_id=["X", "Y", "Z"])),
        location,
    )
    feed = rows_from_columns(
        effective_on=["2024-03-01", "2024-01-01", None], credit_score=[1200, None, 700]
    )
    dim_df = customer_dimension_build(spark, extract(customer_feed=feed), location)
    assert values(dim_df, "customer_sk", "valid_to", "credit_score", "risk_level") == [
        (1, "2024-02-29", None, "medium"),
        (2, None, 950, "low"),
    ]
    assert read("dim/dim_customer").dtypes == [
        (field.name, field.type) for field in CUSTOMERS.fields
    ]
    assert values(read("quarantine/customer_changes"), "change_id", "reason") == [
        (3, "missing_effective_on")
    ]


def test_single_customer_merge_rewrites_one_partition_and_matches_rebuild(
    spark, extract, location, set_conf
):
    initial_feed = rows_from_columns(customer_id=[f"C{i}" for i in range(200)])
    change = {
        "change_id": 999,
        "customer_id": "C7",
        "effective_on": "2024-06-01",
        "segment": "dormant",
    }
    customer_dimension_build(spark, extract(customer_feed=initial_feed), location)
    set_conf("spark.lendlake.customerPartitions", 5)
    merged_df = customer_dimension_merge(
        spark, extract(customer_feed=[change]), location
    )
    before, after = (
        set(Release(spark, location, version).stored(CUSTOMERS.path).folders)
        for version in (1, 2)
    )
    assert (len(before), len(after), len(before & after)) == (16, 16, 15)
    rebuilt_df = customer_dimension_build(
        spark, extract(customer_feed=[*initial_feed, change])
    )
    assert values(merged_df.drop("customer_sk")) == values(
        rebuilt_df.drop("customer_sk", "risk_level")
    )


def test_merchant_rebuild_is_idempotent(spark, extract, location):
    merchants = rows_from_columns(
        merchant_id=["B", "none", "A", "B"],
        sector=["food", "N/A", "toys", "food"],
        mdr=["0.01", 0, None, "0.02"],
    )
    expected = [
        (1, "COM0000", None, 0),
        (2, "COM0001", "A", None),
        (3, "COM0002", "B", 0.02),
    ]
    for source in (extract(dim_merchant=merchants), location):
        dim_df = merchant_dimension_build(spark, source, location)
        assert (
            values(dim_df, "merchant_sk", "merchant_id", "source_id", "mdr") == expected
        )
