from datetime import datetime

import pytest
from pyspark.sql import functions as F

from mailplan.functions import (
    file_category, name_key, parse_count, parse_log_date, parse_money, parse_offer_date, tag_priority,
)
from mailplan.params import budget_tier

AS_OF = "2025-04-30 12:00:00"


def one_col(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_parse_money(spark):
    # Made-up money text, junk included.
    vals = ["$1,234.50", "-$2.00", "1e3", "12,000", "(5.00)", "nan", "inf", "1d", "", None, " 7.5 ", "-", "1e999"]
    assert one_col(spark, vals, parse_money) == [1234.5, -2.0, 1000.0, 12000.0, None, None, None, None, None,
                                                 None, 7.5, None, None]


def test_parse_money_parses_a_value_once(spark):
    plan = spark.createDataFrame([("1",)], "v string").select(parse_money("v"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("as double") == 1


def test_parse_count_keeps_separators_unreadable(spark):
    assert one_col(spark, ["12000", "12,000", "1234.5", "n/a", "-", "", None, "-3.9"], parse_count) == \
        [12000, None, 1234, None, None, None, None, -3]


def test_name_key(spark):
    # Tab, newline and no-break space around the name.
    assert one_col(spark, ["\tAlpha\n", " BETA  ", None, "Über Café"], name_key) == \
        ["alpha", "beta", "none", "über café"]


def test_parse_offer_date(spark):
    got = one_col(spark, ["2025-04-10", "2025-04-10 08:30:00", "n/a", None, "04/10/2025", "2025-02-30", ""],
                  lambda c: parse_offer_date(c, AS_OF))
    as_of = datetime(2025, 4, 30, 12)
    assert got == [datetime(2025, 4, 10), datetime(2025, 4, 10, 8, 30), as_of, as_of, as_of, as_of, as_of]


def test_parse_log_date(spark):
    got = one_col(spark, ["2025-04-16", "2025/04/16", None, "2025-13-01"], parse_log_date)
    assert [str(x) if x else None for x in got] == ["2025-04-16", None, None, None]


def test_tag_priority(spark):
    vals = ["New, Top, Must Try", "new must try", "new laptop", "renewal", "top, must try", None, ""]
    assert one_col(spark, vals, tag_priority) == [1, 2, 3, 4, 99, 99, 99]


def test_file_category(spark):
    assert one_col(spark, ["ops_cls", "shops", "all", None, "clsx"], file_category) == \
        ["CLS", "OPS", "Normal", "Normal", "CLS"]


@pytest.mark.parametrize("volume,max_offers", [(749_999, 12), (750_000, 15), (1_500_000, 18), (2_000_000, 23)])
def test_budget_tiers(volume, max_offers):
    assert budget_tier(volume).max_offers == max_offers
