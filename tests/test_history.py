"""History repairs checked against brute-force versions on small made-up slices."""

from mailplan.operators.history import dedup, trim_max_offers, trim_volume

SCHEMA = ("id long, campaign_name string, datafile string, cpm double, volume long, priority int, "
          "isp_name string, sponsor string, category string, last_send_date string, recommendation_date string")


def hist(spark, rows):
    return spark.createDataFrame([(i, c, f, cpm, v, 1, isp, "S", "cat", "2025-04-01", d)
                                  for i, c, f, cpm, v, isp, d in rows], SCHEMA)


def brute_trim(rows, limit):
    kept = []
    slices = {}
    for r in rows:
        slices.setdefault((r[6], r[5]), []).append(r)
    for sl in slices.values():
        if sum(r[4] for r in sl) <= limit:
            kept += [r[0] for r in sl]
            continue
        used = 0
        for r in sorted(sl, key=lambda r: (r[3] is None, -(r[3] or 0), -r[4], r[0])):
            if used + r[4] <= limit:
                kept.append(r[0])
                used += r[4]
    return sorted(kept)


def test_trim_volume_skips_and_continues(spark):
    rows = [(1, "a", "f1", 5.0, 60, "rr", "d1"), (2, "b", "f2", 4.0, 50, "rr", "d1"),
            (3, "c", "f3", 3.0, 30, "rr", "d1"), (4, "d", "f4", 2.0, 10, "rr", "d1"),
            (5, "e", "f5", None, 5, "rr", "d1"), (6, "a", "f1", 1.0, 500, "aol", "d1"),
            (7, "a", "f1", 9.0, 40, "rr", "d2")]
    got = sorted(r.id for r in trim_volume(hist(spark, rows), 100).collect())
    assert got == brute_trim(rows, 100) == [1, 3, 4, 7]


def test_trim_max_offers_example(spark):
    rows = [(1, "a", "f1", 1.0, 1, "rr", "d"), (2, "b", "f1", 3.0, 1, "rr", "d"),
            (3, "b", "f2", 3.0, 1, "rr", "d"), (4, "c", "f3", 2.0, 1, "rr", "d")]
    got = sorted((r.campaign_name, r.datafile) for r in trim_max_offers(hist(spark, rows), 2).collect())
    assert got == [("b", "f1"), ("c", "f3")]


def test_dedup_keeps_first_stored_row_and_null_keys(spark):
    rows = [(1, "a", None, 1.0, 1, "rr", "d"), (2, "a", None, 2.0, 1, "rr", "d"), (3, "a", "f", 1.0, 1, "rr", "d"),
            (4, "a", "f", 1.0, 1, "rr", "d2")]
    assert sorted(r.id for r in dedup(hist(spark, rows)).collect()) == [1, 3, 4]
