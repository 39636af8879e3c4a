import os

import pytest

from retail_refinery.__main__ import _reports, main


def test_report_names_cover_reports_and_views():
    names = set(_reports())
    assert {"seller_sales", "orphan_report", "delivery_delay", "check_unique"} <= names


def test_report_command_writes_parquet(spark, data_root, tmp_path):
    main(["report", "seller_sales", "--tables", os.path.join(data_root, "sf0.001"), "--out", str(tmp_path)])
    assert spark.read.parquet(str(tmp_path / "seller_sales")).count() > 0


def test_clean_command_fails_when_a_table_fails_its_checks(spark, data_root, tmp_path):
    with pytest.raises(SystemExit) as stopped:  # the items hold a negative price
        main(["clean", "--tables", os.path.join(data_root, "sf0.01"), "--out", str(tmp_path)])
    assert stopped.value.code not in (None, 0)
    assert spark.read.parquet(str(tmp_path / "orders")).count() > 0
