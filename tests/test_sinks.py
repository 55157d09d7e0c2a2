"""Envelope parsing, history append, JSON export and delivery outcomes."""

import json
import os
import tempfile
from datetime import datetime

from mailplan.sinks import history as store
from mailplan.sources import envelopes
from mailplan.sources.envelopes import parse_envelope

FIELDS = ("offer_code", "cpm", "campaign_name")


def test_parse_envelope_reasons_and_literal_numbers():
    # Bodies below are made up for the test.
    ok = '{"data": [{"offer_code": "OC1", "cpm": 1.50, "campaign_name": " A\\u00e9 "}, {"cpm": 1e3, "x": 1}]}'
    assert parse_envelope(ok, FIELDS) == ("ok", [("OC1", "1.50", " Aé "), (None, "1e3", None)])
    assert parse_envelope(None, FIELDS)[0] == "not_json"
    assert parse_envelope('{"data": [', FIELDS)[0] == "not_json"
    assert parse_envelope("<html>oops</html>", FIELDS)[0] == "not_json"
    assert parse_envelope("[1, 2]", FIELDS)[0] == "not_json"
    assert parse_envelope('{"status": "ok"}', FIELDS)[0] == "no_data"
    assert parse_envelope('{"data": null}', FIELDS)[0] == "no_data"
    assert parse_envelope('{"data": {"a": 1}}', FIELDS)[0] == "data_not_array"
    assert parse_envelope('{"data": []}', FIELDS)[0] == "empty_data"


def test_half_surrogates_and_nested_numbers_keep_the_batch(spark):
    # Made up: the first body holds half of a surrogate pair, which Arrow text cannot carry.
    rows = [(1, "report", datetime(2025, 1, 1), 200, '{"data": [{"offer_code": "\\ud83d x", "cpm": {"a": 1.50, "b": [true, "1"]}}]}'),
            (2, "report", datetime(2025, 1, 1), 200, '{"data": [{"offer_code": "OC2"}]}')]
    df = spark.createDataFrame(rows, "response_id long, source string, landed_at timestamp_ntz, status_code int, body string")
    got = envelopes.ingest_envelopes(df, "report", FIELDS)
    assert dict(got.dtypes)["landed_at"] == "timestamp"
    assert sorted((r.response_id, r.offer_code, r.cpm) for r in got.collect()) == [
        (1, "\ufffd x", '{"a":1.50,"b":[true,"1"]}'), (2, "OC2", None)]


def test_classify_and_ingest(spark):
    rows = [(1, "report", datetime(2025, 1, 1), 200, '{"data": [{"cpm": 2}, {"cpm": "$1"}]}'),
            (2, "report", datetime(2025, 1, 1), 500, '{"data": [{"cpm": 2}]}'),
            (3, "report", datetime(2025, 1, 2), 200, '{"data": []}'),
            (4, "campaigns", datetime(2025, 1, 2), 200, '{"data": [{"cid": "1"}]}')]
    df = spark.createDataFrame(rows, "response_id long, source string, landed_at timestamp, status_code int, "
                                     "body string")
    got = {r.response_id: (r.outcome, r.record_count) for r in envelopes.classify_envelopes(df).collect()}
    assert got == {1: ("ok", 2), 2: ("bad_status", 0), 3: ("empty_data", 0), 4: ("ok", 1)}
    flat = envelopes.ingest_envelopes(df, "report", envelopes.REPORT_FIELDS).orderBy("position").collect()
    assert [(r.response_id, r.position, r.cpm) for r in flat] == [(1, 0, "2"), (1, 1, "$1")]
    q = envelopes.envelope_quarantine(df, "report", envelopes.REPORT_FIELDS).collect()
    assert sorted((r.response_id, r.reason) for r in q) == [(2, "bad_status"), (3, "empty_data")]


def plan_df(spark):
    rows = [(1, 1, "alpha", "a_cls", 3.0, 100, 1, "rr", "S1", "Recent High CPM Offer", "2025-04-29", None, "CLS"),
            (1, 2, "alpha", "b_ops", 3.0, 200, 1, "rr", None, "Recent High CPM Offer", "2025-04-29", "T", "OPS")]
    return spark.createDataFrame(rows, "isp_position int, placement int, campaign_name string, datafile string, "
                                       "cpm double, volume long, priority int, isp_name string, sponsor string, "
                                       "category string, last_send_date string, file_type string, "
                                       "file_category string")


def test_append_history_assigns_rising_ids_and_reruns_append_again(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="hist-"), "h")
    plan = plan_df(spark)
    h1 = store.append_history(spark, plan, path, "2025-04-30")
    h2 = store.append_history(spark, plan, path, "2025-04-30")
    assert sorted(r.id for r in h1.collect()) == [1, 2]
    assert sorted((r.id, r.datafile) for r in h2.collect()) == [(1, "a_cls"), (2, "b_ops"), (3, "a_cls"),
                                                               (4, "b_ops")]


def test_export_keeps_null_fields(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="hist-"), "h")
    h = store.append_history(spark, plan_df(spark), path, "2025-04-30")
    out = os.path.join(tempfile.mkdtemp(prefix="export-"), "records")
    recs = [json.loads(r.record) for r in store.export_records(h, out).collect()]
    assert all(r["file_type"] is None and r["file_category"] is None for r in recs)
    assert any(r["sponsor"] is None for r in recs)
    assert len(spark.read.text(out).collect()) == 2


def test_publish_outcomes(spark):
    # Fake receivers, defined here so they travel to the workers by value.
    def accept(records):
        return 200, json.dumps({"stored": len(records)})

    def refuse(records):
        return 404, "no such route"

    def fail(records):
        raise ConnectionError("receiver down")

    for send, outcome, stored in [(accept, "delivered", 0), (refuse, "rejected", 0), (fail, "fallback", 2)]:
        base = tempfile.mkdtemp(prefix="publish-")
        hist = os.path.join(base, "history")
        store.ensure_history(spark, hist)
        receipts = store.publish(spark, plan_df(spark), send, hist, os.path.join(base, "receipts"), "2025-04-30",
                                 batches=2)
        assert {r.outcome for r in receipts.collect()} == {outcome}
        assert store.read_history(spark, hist).count() == stored


def test_inventory_export_headers_map_to_inventory_columns(spark):
    from mailplan.operators.clean import load_inventory
    from mailplan.sources.tables import read_inventory_export
    path = os.path.join(tempfile.mkdtemp(prefix="export-"), "inventory.csv")
    with open(path, "w") as fh:
        # A made-up spreadsheet export with its original headers.
        fh.write("inventory_id,ISP Name,Data File,DF Count,FILE TYPE\n1, RR ,rr_cls,\"12,000\",T\n2,AOL,aol_ops,500,U\n")
    got = load_inventory(read_inventory_export(spark, path)).orderBy("inventory_id").collect()
    assert [(r.isp_name, r.datafile, r.df_count) for r in got] == [("rr", "rr_cls", None), ("aol", "aol_ops", 500)]
