"""Streams stopped and restarted over growing landing folders end equal to the batch jobs."""

import os
import tempfile
from datetime import datetime

from pyspark.sql import functions as F

from mailplan import jobs
from mailplan.operators import clean, files as lists, merge, offers as off
from mailplan.params import PlanParams
from mailplan.sources.tables import REQUIRED_COLUMNS, read_table
from mailplan.streaming import jobs as streams


def land_in_two_parts(spark, src, name, order_col):
    """Copy a table into a landing folder in two arrivals, split on ``order_col``."""
    base = tempfile.mkdtemp(prefix="landing-")
    landing = os.path.join(base, "in")
    df = read_table(spark, src, name)
    mid = df.approxQuantile(order_col, [0.5], 0.0)[0] if order_col != "landed_at" else \
        df.selectExpr("percentile_approx(landed_at, 0.5)").first()[0]
    first, second = df.where(F.col(order_col) <= F.lit(mid)), df.where(F.col(order_col) > F.lit(mid))
    return base, landing, first, second


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_clean_report_stream_resumes_without_loss_or_duplicates(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    base, landing, first, second = land_in_two_parts(spark, src, "send_report", "landed_at")
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    as_of = PlanParams().as_of
    first.write.parquet(landing)
    streams.clean_report_stream(streams.read_stream(spark, landing), out, ckpt, as_of)
    streams.clean_report_stream(streams.read_stream(spark, landing), out, ckpt, as_of)  # nothing new
    second.write.mode("append").parquet(landing)
    streams.clean_report_stream(streams.read_stream(spark, landing), out, ckpt, as_of)
    batch = clean.clean_report(read_table(spark, src, "send_report"), as_of)
    assert rows(spark.read.parquet(out)) == rows(batch)


def test_first_offer_stream_takes_smallest_key_even_when_late(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    # Land the larger report ids first, so later arrivals replace earlier choices.
    base = tempfile.mkdtemp(prefix="landing-")
    landing = os.path.join(base, "in")
    df = read_table(spark, src, "send_report")
    df.where("report_id > 1200").write.parquet(landing)
    campaigns = clean.clean_campaigns(read_table(spark, src, "campaigns"))
    inventory = clean.load_inventory(read_table(spark, src, "list_inventory"))
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    streams.first_offer_stream(streams.read_stream(spark, landing), campaigns, inventory, out, ckpt)
    df.where("report_id <= 1200").write.mode("append").parquet(landing)
    streams.first_offer_stream(streams.read_stream(spark, landing), campaigns, inventory, out, ckpt)
    report = clean.clean_report(df, PlanParams().as_of)
    batch = off.first_offers(merge.scope(merge.build_merged(report, campaigns, inventory), PlanParams()))
    assert rows(streams.latest_snapshot(spark, out).select(*batch.columns)) == rows(batch)
    # The same holds for the per-list maxima.
    out2, ckpt2 = os.path.join(base, "out2"), os.path.join(base, "ckpt2")
    streams.file_performance_stream(streams.read_stream(spark, landing), campaigns, inventory, out2, ckpt2)
    scoped = merge.scope(merge.build_merged(report, campaigns, inventory), PlanParams())
    assert rows(streams.file_performance_from(inventory, streams.latest_snapshot(spark, out2))) == \
        rows(lists.file_performance(inventory, scoped))


def test_streams_fall_back_to_the_report_until_the_catalogue_matches(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    base = tempfile.mkdtemp(prefix="landing-")
    landing = os.path.join(base, "in")
    report = read_table(spark, src, "send_report")
    known = clean.clean_campaigns(read_table(spark, src, "campaigns"))
    campaigns = known.where("campaign_name = 'golden meadow rewards'")
    inventory = clean.load_inventory(read_table(spark, src, "list_inventory"))
    matching = F.coalesce(F.lower("campaign_name").contains("golden"), F.lit(False))

    def check(landed):
        for name in ("offers", "lists"):
            job = streams.first_offer_stream if name == "offers" else streams.file_performance_stream
            job(streams.read_stream(spark, landing), campaigns, inventory, os.path.join(base, name), os.path.join(base, f"{name}-ckpt"))
        scoped = merge.scope(merge.build_merged(clean.clean_report(landed, PlanParams().as_of), campaigns, inventory), PlanParams())
        batch = off.first_offers(scoped)
        assert batch.count() > 0
        found = streams.latest_snapshot(spark, os.path.join(base, "offers")).select(*batch.columns)
        assert sorted(map(str, found.collect())) == sorted(map(str, batch.collect()))
        found = streams.file_performance_from(inventory, streams.latest_snapshot(spark, os.path.join(base, "lists")))
        assert sorted(map(str, found.collect())) == sorted(map(str, lists.file_performance(inventory, scoped).collect()))

    first, second = report.where(~matching & (F.col("report_id") % 2 == 0)), report.where(~matching & (F.col("report_id") % 2 == 1))
    first.write.parquet(landing)
    check(first)
    second.write.mode("append").parquet(landing)
    check(first.unionByName(second))
    report.where(matching).write.mode("append").parquet(landing)  # the first matches
    check(report)


def land_as_folders(spark, folder):
    """A few report, catalogue and inventory rows and responses, made up for the tests, each table a folder of files."""
    text = dict.fromkeys(["offer_code", "sent", "opens", "esp_name", "sub_id", "mailer_name", "epc"], "1")
    sent = [("Sun Club", "North", "a", "2.5", "3"), ("sun club", "north", "a", "1", "7"), ("Moon Club", "East", None, "4", "1")]
    tables = {
        "send_report": [dict(text, report_id=i, landed_at=datetime(2025, 4, i), offer_date=f"2025-04-0{i}", revenue="9", campaign_name=c,
                             isp_name=isp, datafile=file, cpm=cpm, clicks=clicks)
                        for i, (c, isp, file, cpm, clicks) in enumerate(sent, start=1)],
        "campaigns": [dict.fromkeys(REQUIRED_COLUMNS["campaigns"], "1") | {"catalog_id": i, "campaign_name": c}
                      for i, c in enumerate(["Sun Club", "Moon Club"])],
        "list_inventory": [{"inventory_id": i, "isp_name": isp, "datafile": file, "df_count": "5", "file_type": "x"}
                           for i, (isp, file) in enumerate([("North", "a"), ("East", "b")])],
        "send_log": [dict.fromkeys(["campaign_name", "datafile", "isp_name", "send_date"], "1")],
        "landed_responses": [{"response_id": i, "source": "report", "status_code": 200, "landed_at": datetime(2025, 4, i),
                              "body": '{"data": [{"campaign_name": "Sun Club", "cpm": 2.50}]}'} for i in (1, 2)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows).repartition(2).write.parquet(os.path.join(folder, f"{name}.parquet"))


def same_rows(stream, batch):
    found = sorted(map(str, stream.select(*batch.columns).collect()))
    return len(found) > 0 and found == sorted(map(str, batch.collect()))


def test_clean_report_stream_reads_a_table_of_several_files(spark, tmp_path):
    land_as_folders(spark, str(tmp_path))
    assert same_rows(jobs.stream_clean_report(spark, str(tmp_path)), jobs.clean_report(spark, str(tmp_path)))


def test_list_performance_stream_reads_a_table_of_several_files(spark, tmp_path):
    land_as_folders(spark, str(tmp_path))
    assert same_rows(jobs.stream_file_performance(spark, str(tmp_path)), jobs.file_performance(spark, str(tmp_path)))


def test_envelope_stream_reads_a_table_of_several_files(spark, tmp_path):
    land_as_folders(spark, str(tmp_path))
    assert same_rows(jobs.stream_envelope_ingest(spark, str(tmp_path)), jobs.ingest_report_envelopes(spark, str(tmp_path)))


def test_first_offer_stream_reads_a_table_of_several_files(spark, tmp_path):
    land_as_folders(spark, str(tmp_path))
    assert same_rows(jobs.stream_first_offer_per_isp_campaign(spark, str(tmp_path)),
                     jobs.first_offer_per_isp_campaign(spark, str(tmp_path)))
