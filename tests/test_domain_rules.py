"""Normalisation, ages, times, percentages, long view, nested content and landing rules."""

import datetime as dt
import json

from pyspark.sql import functions as F

from scanlake.functions import payload as P
from scanlake.functions.normalize import acquisition_ts, age_days, age_unit, age_years, body_region, manufacturer_group
from scanlake.functions.numbers import pct
from scanlake.operators import explore, nested
from scanlake.sources import landing
from tests.helpers import bronze, header, prepared_plan, tag


def _map(spark, fn, values, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_manufacturer_groups(spark):
    names = ["ge medical systems ", "GEMS Ultrasound", "General Electric", "Merge Healthcare", "Gemini Scan Co",
             "Siemens Healthineers", "PHILIPS", "Toshiba", "HITACHI", "FUJIFILM Corporation", None, " Acme "]
    assert _map(spark, manufacturer_group, names) == [
        "GE", "GE", "GE", "Merge Healthcare", "Gemini Scan Co", "SIEMENS", "PHILIPS", "CANON", "HITACHI", "FUJIFILM", None, "Acme"]


def test_body_regions(spark):
    parts = ["SCAPULA", "CAP", "Chest Abdomen Pelvis", "Abd/Pelvis", "CERVICAL SPINE", "lumbar spine", "Schädel",
             "cranium", "THORAX", "ABDO", "", None, "Brain"]
    assert _map(spark, body_region, parts) == [
        "SCAPULA", "CHEST_ABDOMEN_PELVIS", "CHEST_ABDOMEN_PELVIS", "ABDOMEN_PELVIS", "NECK", "SPINE", "SCHÄDEL",
        "HEAD", "CHEST", "ABDOMEN", "", None, "HEAD"]


def test_ages(spark):
    ages = ["045Y", "45Y", "045", "006M", "003W", "095D", "089Y", " 12y ", "1234Y", "abc", None]
    assert _map(spark, age_years, ages) == [45, 45, 45, None, None, None, 89, 12, None, None, None]
    assert _map(spark, age_days, ages) == [16425, 16425, 16425, 180, 21, 95, 32485, 4380, None, None, None]
    assert _map(spark, age_unit, ages) == ["Y", "Y", "none", "M", "W", "D", "Y", "Y", "invalid", "invalid", "missing"]


def test_acquisition_times(spark):
    times = ["143000", "143000.000000", "14:30:00", "14 30 00", "143000.5", "243000", "14:3000", None, "1430"]
    fn = lambda c: acquisition_ts(F.lit(dt.date(2024, 3, 9)), c)
    want = dt.datetime(2024, 3, 9, 14, 30)
    assert _map(spark, fn, times) == [want, want, want, want, want, None, None, None, None]


def test_percentages_round_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (1, 800), (0, 5), (5, 0), (1, 200000)], "a long, b long")
    got = [r[0] for r in df.select(pct(F.col("a"), F.col("b"))).collect()]
    assert got == [12.5, 33.33, 66.67, 0.13, 0.0, None, 0.0]


def _dictionary(spark):
    return spark.createDataFrame([("00080060", "Modality", "Modality", "CS")],
                                 "tag_id string, tag_keyword string, tag_name string, vr string")


def test_long_view_collisions_and_values(spark):
    # Invented header values for the test.
    p1 = '{"00080060":{"vr":"CS","Value":["CT"]},"0008103e":{"vr":"LO","Value":["lower"]},' \
         '"0008103E":{"vr":"LO","Value":["upper"]},"00100010":{"vr":"PN","Value":[{"Alphabetic":"Doe^J","Ideographic":"x"}]},' \
         '"00181150":{"vr":"IS","Value":[120.0]},"7FE00010":{"vr":"OW","BulkDataURI":"u"},"00200013":{"vr":"IS","Value":[]}}'
    p2 = '{"00080060":{"vr":"CS","Value":["MR"]},"0008103e":{"vr":"LO","Value":["only-lower"]}}'
    b = bronze(spark, [("s", "s.1", "s.1.2", p1, 0), ("s", "s.1", "s.1.3", p2, 0)])
    got = {r["tag_id"]: (r["tag_keyword"], r["tag_name"], r["vr"], r["value"]) for r in explore.tags_long(b, _dictionary(spark)).collect()}
    assert got["00080060"] == ("Modality", "Modality", "CS", "CT")
    assert got["0008103E"] == ("0008103E", "unknown", "LO", "upper")
    assert got["00100010"][3] == '{"Alphabetic":"Doe^J","Ideographic":"x"}'
    assert got["00181150"][3] == "120.0"
    assert "7FE00010" not in got and "00200013" not in got


def _code(c):
    return {"0040A043": {"vr": "SQ", "Value": [{"00080100": {"vr": "SH", "Value": [c]}}]}}


def _num(c, x):
    item = _code(c)
    item["0040A300"] = {"vr": "SQ", "Value": [{"0040A30A": {"vr": "DS", "Value": [x]}}]}
    return item


def _container(*items, code=None):
    out = _code(code) if code else {}
    out["0040A730"] = {"vr": "SQ", "Value": list(items)}
    return out


def test_dose_events_walk_the_content_tree(spark):
    phantom = _code("113835")
    phantom["0040A168"] = {"vr": "SQ", "Value": [{"00080100": {"vr": "SH", "Value": ["113691"]}}]}
    ev1 = _container(_num("113830", "12.5"), _num("113838", "400"), phantom, _num("113830", "99"), code="113819")
    ev2 = _container(_container(_num("113830", "7.0"), _num("113733", "120")), code="113819")
    root = header("s", "s.9", "s.9.1", **{"00080060": tag("CS", "SR"), "00080016": tag("UI", nested.XRAY_DOSE_SR)})
    root["0040A730"] = {"vr": "SQ", "Value": [ev1, _container(ev2)]}
    b = bronze(spark, [("s", "s.9", "s.9.1", root, 0)])
    reports = nested.find_dose_reports(b, keep_payload=True)
    got = [tuple(r) for r in nested.dose_events(reports).orderBy("event_idx").collect()]
    assert got == [("s", "s.9.1", 0, 12.5, 400.0, None, "113691"), ("s", "s.9.1", 1, 7.0, None, 120.0, None)]


def test_private_tags_follow_their_creator(spark):
    p = header(**{"00080070": tag("LO", "Siemens"), "00290010": tag("LO", "OTHER"), "00290011": tag("LO", "XSCAN PRIVATE 2"),
                  "00291101": tag("LO", "found"), "00291001": tag("LO", "wrong"), "0029102A": tag("LO", "orphan?")})
    b = bronze(spark, [("s", "s.1", "s.1.1", p, 0)])
    assert [r["value"] for r in nested.private_tag(b).collect()] == ["found"]
    rows = sorted((r["group"], r["creator"], r["element"], r["value"]) for r in nested.resolve_private_tags(b).collect())
    assert rows == [("0029", "OTHER", "01", "wrong"), ("0029", "OTHER", "2A", "orphan?"), ("0029", "XSCAN PRIVATE 2", "01", "found")]


def test_landing_validation_and_merge(spark):
    good = json.dumps(header("s", "s.1", "s.1.1"))
    lines = spark.createDataFrame([
        ("f1", 1, good), ("f1", 2, "  " + good + " "), ("f1", 3, ""), ("f1", 4, "null"), ("f1", 5, "[]"),
        ("f1", 6, "{}"), ("f1", 7, good[:-5]), ("f1", 8, json.dumps(header("s", "s.1", ""))),
        ("f1", 9, "﻿" + good),
    ], "file_path string, line_no long, value string")
    checked = landing.validate_lines(lines)
    assert [r["line_no"] for r in checked.filter("accepted").orderBy("line_no").collect()] == [1, 2]
    assert landing.to_bronze(checked).filter(F.col("dicom_payload") == "  " + good + " ").count() == 1
    old = bronze(spark, [("s", "s.1", "s.1.1", '{"old":1}', 0), ("s", "s.1", "s.1.2", '{"a":1}', 0),
                         ("s", "s.1", "s.1.2", '{"b":1}', 0), ("s", "s.1", "s.1.3", '{"x":1}', 0), ("s", "s.1", "s.1.3", '{"y":1}', 9)])
    land = checked.filter("accepted").select("study_instance_uid", "series_instance_uid", "sop_instance_uid",
                                             F.col("value").alias("dicom_payload"), F.current_timestamp().alias("_ingestion_timestamp"),
                                             "file_path", "line_no")
    merged = {r["sop_instance_uid"]: r["dicom_payload"] for r in landing.merge_landing(old, land).collect()}
    assert merged == {"s.1.1": "  " + good + " ", "s.1.2": '{"b":1}', "s.1.3": '{"y":1}'}


def test_merge_sorts_payloads_after_dealing_them_out(spark):
    old = bronze(spark, [("s", "s.1", "s.1.1", '{"old":1}', 0)])
    land = old.withColumns({"file_path": F.lit("f"), "line_no": F.lit(1)})
    plan = prepared_plan(landing.merge_landing(old, land))
    assert plan.count("Exchange") == 1 and plan.rindex("Aggregate") < plan.index("Exchange")


def test_payload_is_one_whole_object(spark):
    """Deliberately broken payloads, made up for this test."""
    good, bad = ['{"a":1}', ' {"a":{"b":[1]}} \n'], ['{"a":1} x', '{"a":1}{"b":2}', '{"a":1}}', '{"a":1}]', '{"a":1},{"b":2}', '[{"a":1}]', '{"a":1,"a":2}', '{"a":', "null", "", None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "t string").select("t", P.parse_payload(F.col("t")).isNotNull().alias("ok")).collect()
    assert [r.t for r in rows if r.ok] == good


def test_numbers_as_json_and_as_text(spark):
    cases = [("1e10", 1e10, None), ("1.5e-7", 1.5e-7, None), ("120.0", 120.0, 120), ('"120.0"', 120.0, 120), ('"1.5"', 1.5, None), ('"1e3"', None, None), ("7", 7.0, 7), ('"1.25mm"', None, None), ("1.2E2", 120.0, 120)]
    df = spark.createDataFrame([('{"00180050":{"vr":"DS","Value":[%s]}}' % c[0],) for c in cases], "t string").select(P.parse_payload(F.col("t")).alias("v"))
    out = df.select(P.read_double(F.col("v"), "00180050").alias("d"), P.read_int(F.col("v"), "00180050").alias("i")).collect()
    assert [(r.d, r.i) for r in out] == [c[1:] for c in cases]


def test_flatten_reaches_any_depth(spark):
    entry = tag("LO", "deep")
    for _ in range(20):
        entry = tag("SQ", {"00400275": entry})
    rows = nested.flatten_nested_tags(bronze(spark, [("2.25.1", "2.25.1.1", "2.25.1.1.1", header(**{"00400275": entry}), 0)])).collect()
    assert [(r.depth, r.tag_path.count("/")) for r in rows if r.value == "deep"] == [(21, 40)]
