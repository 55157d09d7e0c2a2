"""Responses of the report and catalogue services, landed as raw text.

Each response body should be a JSON object whose ``data`` member lists the
records.  Bodies are parsed on the executors by an Arrow-batched pandas UDF
with Python's JSON decoder, because the records must keep every value as the
text sent: a JSON number keeps its literal spelling ('1.50', '1e3'), which
Spark's own JSON reader would normalise.  Everything around the parse
(filtering, exploding, quarantining) is plain DataFrame work.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailplan.session import ship_package
from mailplan.sources.tables import REQUIRED_COLUMNS, landed_in_utc

REPORT_FIELDS = tuple(REQUIRED_COLUMNS["send_report"])
CAMPAIGN_FIELDS = tuple(REQUIRED_COLUMNS["campaigns"])

# Outcomes of a landed response, in the order they are tested ('not_objects'
# counts as usable data in the validation report but yields no rows).
OUTCOMES = ("bad_status", "not_json", "no_data", "data_not_array", "empty_data", "not_objects", "ok")


def _reject_constant(name):
    raise ValueError(f"not JSON: {name}")


class _Number(str):
    """A JSON number as it was written."""


_LONE_SURROGATE = re.compile("[\ud800-\udfff]")


def _encoded(value) -> str:
    """A decoded JSON value as JSON again, its numbers as written."""
    if isinstance(value, _Number):
        return str(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{_encoded(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_encoded, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def _text(value) -> str | None:
    """A decoded JSON value as text: strings and numbers as they are, other
    values re-encoded.  Half of a surrogate pair, which no text can hold, is
    replaced by U+FFFD, so that one such escape costs one character and not
    the batch."""
    if value is None:
        return None
    return _LONE_SURROGATE.sub("\ufffd", str(value) if isinstance(value, str) else _encoded(value))


def parse_envelope(body: str | None, fields: tuple[str, ...]):
    """Classify one body and extract its records as text.

    Returns (outcome, records); records is a list of tuples in ``fields``
    order, empty unless ``data`` is a non-empty array.  An array holding
    something other than objects gives one null record per element: it is
    counted as usable data but yields no rows."""
    if body is None:
        return "not_json", []
    try:
        doc = json.loads(body, parse_float=_Number, parse_int=_Number, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return "not_json", []
    if not isinstance(doc, dict):
        return "not_json", []
    data = doc.get("data")
    if data is None:
        return "no_data", []
    if not isinstance(data, list):
        return "data_not_array", []
    if not data:
        return "empty_data", []
    if not all(isinstance(rec, dict) for rec in data):
        return "not_objects", [None] * len(data)
    try:
        return "ok", [tuple(_text(rec.get(f)) for f in fields) for rec in data]
    except RecursionError:
        return "not_json", []


def _record_type(fields) -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType()) for f in fields])


def _parsed_type(fields) -> T.StructType:
    return T.StructType([
        T.StructField("outcome", T.StringType()),
        T.StructField("records", T.ArrayType(_record_type(fields))),
    ])


def _parser_udf(fields: tuple[str, ...]):
    @F.pandas_udf(_parsed_type(fields))
    def parse(bodies: pd.Series) -> pd.DataFrame:
        outcomes, records = [], []
        for body in bodies:
            outcome, recs = parse_envelope(body, fields)
            outcomes.append(outcome)
            records.append([dict(zip(fields, r)) if r is not None else None for r in recs])
        return pd.DataFrame({"outcome": outcomes, "records": records})
    return parse


def _parsed(responses: DataFrame, fields) -> DataFrame:
    ship_package(responses.sparkSession)
    ok_status = F.col("status_code") == 200
    parsed = _parser_udf(tuple(fields))(F.col("body"))
    # The body is parsed only for responses whose status allows it.
    return landed_in_utc(responses).withColumn("parsed", F.when(ok_status, parsed)).withColumn(
        "outcome", F.when(~ok_status, F.lit("bad_status")).otherwise(F.col("parsed.outcome")))


def classify_envelopes(responses: DataFrame, fields=REPORT_FIELDS) -> DataFrame:
    """One row per landed response: its outcome and, when usable, its record count.

    The reason is the first that applies of bad_status, not_json, no_data,
    data_not_array, empty_data; else 'ok'."""
    p = _parsed(responses, fields)
    outcome = F.when(F.col("outcome") == "not_objects", F.lit("ok")).otherwise(F.col("outcome"))
    return p.select(
        "response_id", "source", outcome.alias("outcome"),
        F.when(outcome == "ok", F.size("parsed.records")).otherwise(0).cast("long").alias("record_count"),
    )


def parse_source(responses: DataFrame, source: str, fields) -> DataFrame:
    """Responses of ``source`` with their parse: outcome and records.  Parse
    once and derive both the rows and the quarantine from the result."""
    return _parsed(responses.where(F.col("source") == source), fields)


def ingest_envelopes(responses: DataFrame, source: str, fields, parsed: DataFrame | None = None) -> DataFrame:
    """One raw row per record of each usable response of ``source``: the
    response id, the record's 0-based position, the landing time and the
    declared fields as text.  A response landed twice yields its rows twice."""
    p = parse_source(responses, source, fields) if parsed is None else parsed
    return (p.where(F.col("outcome") == "ok")
            .select("response_id", "landed_at", F.posexplode("parsed.records").alias("position", "rec"))
            .where(F.col("rec").isNotNull())
            .select("response_id", F.col("position").cast("int").alias("position"), "landed_at",
                    *[F.col("rec")[f].alias(f) for f in fields]))


def envelope_quarantine(responses: DataFrame, source: str, fields, parsed: DataFrame | None = None) -> DataFrame:
    """Responses of ``source`` that give no rows, with the reason."""
    p = parse_source(responses, source, fields) if parsed is None else parsed
    return p.where(F.col("outcome") != "ok").select("response_id", "source", "landed_at",
                                                    F.col("outcome").alias("reason"))


def source_fields(source: str) -> tuple[str, ...]:
    return {"report": REPORT_FIELDS, "campaigns": CAMPAIGN_FIELDS}[source]

