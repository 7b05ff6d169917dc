"""Builders of small bronze tables for rule tests."""

from __future__ import annotations

import datetime as dt
import json

BRONZE_SCHEMA = ("study_instance_uid string, series_instance_uid string, sop_instance_uid string, "
                 "dicom_payload string, _ingestion_timestamp timestamp")
T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def tag(vr, *values):
    return {"vr": vr, "Value": list(values)}


def header(study="2.25.1", series="2.25.1.1", sop="2.25.1.1.1", **tags):
    out = {"0020000D": tag("UI", study), "0020000E": tag("UI", series), "00080018": tag("UI", sop)}
    out.update(tags)
    return out


def bronze(spark, rows):
    """rows: (study, series, sop, payload dict or raw text, load time or minutes after T0)."""
    data = []
    for study, series, sop, payload, t in rows:
        text = payload if isinstance(payload, str) else json.dumps(payload)
        ts = T0 + dt.timedelta(minutes=t) if isinstance(t, (int, float)) else t
        data.append((study, series, sop, text, ts))
    return spark.createDataFrame(data, BRONZE_SCHEMA)


def rules(spark, rows):
    return spark.createDataFrame(rows, "rule_id int, signal_source string, match_operator string, match_value string, "
                                       "series_type string, priority int, description string")


def prepared_plan(df):
    """Spark's plan with its exchanges and sorts, as text: each step above the steps that feed it."""
    return df._jdf.queryExecution().executedPlan().toString()
