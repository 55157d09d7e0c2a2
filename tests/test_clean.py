"""Required-column checks of the raw inputs."""

import pytest

from mailplan.operators.clean import MissingColumnsError, check_required_columns, clean_report, required_column_report
from mailplan.sources.tables import REQUIRED_COLUMNS


def frame(spark, cols):
    return spark.createDataFrame([tuple("x" for _ in cols)], ", ".join(f"`{c}` string" for c in cols))


def test_missing_columns_name_the_first_failing_table(spark):
    tables = {"send_report": frame(spark, REQUIRED_COLUMNS["send_report"] + ["extra"]),
              "campaigns": frame(spark, [c for c in REQUIRED_COLUMNS["campaigns"] if c not in ("tags", "cid")]),
              "list_inventory": frame(spark, ["isp_name"])}
    with pytest.raises(MissingColumnsError, match=r"campaigns: \['cid', 'tags'\]"):
        check_required_columns(tables)
    report = {(r.table_name, r.column_name): r.present for r in required_column_report(spark, tables).collect()}
    assert report[("campaigns", "tags")] is False and report[("send_report", "epc")] is True
    assert sum(not v for v in report.values()) == 5


def test_cleaning_refuses_a_report_without_required_columns(spark):
    with pytest.raises(MissingColumnsError, match="send_report"):
        clean_report(frame(spark, ["report_id", "cpm"]), "2025-04-30 12:00:00")
