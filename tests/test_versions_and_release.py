"""Hand-written rows for enhanced objects, re-sent instances, dose by protocol, scan times and releases."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.helpers import bronze, header, prepared_plan, tag
from scanlake.functions.payload import parse_value
from scanlake.operators import dose, nested, utilisation, versions
from scanlake.operators.curate import rollup_series
from scanlake.operators.extract import extract_instances
from scanlake.sources.landing import validate_lines

ENHANCED = {"00080016": tag("UI", "1.2.840.10008.5.1.4.1.1.2.1")}


def group(thickness=None, dose=None):
    out = {}
    if thickness is not None:
        out["00289110"] = {"vr": "SQ", "Value": [{"00180050": tag("DS", thickness)}]}
    if dose is not None:
        out["00189321"] = {"vr": "SQ", "Value": [{"00189345": tag("FD", dose)}]}
    return out


def frames(*groups):
    return {"52009230": {"vr": "SQ", "Value": list(groups)}}


def shared(**values):
    return {"52009229": {"vr": "SQ", "Value": [group(**values)]}}


def test_nested_numbers_in_exponent_form(spark):
    text = json.dumps(header(**ENHANCED, **frames(group("1.5", 2)), **shared(dose=7))).replace('"1.5"', "1.5e-1").replace("[7]", "[1e10]")
    b = bronze(spark, [("s", "r", "i", text, 0)])
    assert nested.explode_frames(b).first().slice_thickness == 0.15
    assert nested.shared_group_params(b).first().ctdi_vol == 1e10
    assert nested.effective_frame_params(b).first().slice_thickness == 0.15


def test_fill_enhanced_parameters(spark):
    old = header(**ENHANCED, **frames(group("9")))
    rows = [
        ("s", "a", "i2", header(**ENHANCED, **frames(group(), group("2.5", 4.0), group("3"))), 0),
        ("s", "a", "i1", old, 0), ("s", "a", "i1", header(**ENHANCED, **frames(group(), group())), 5),  # the later version has no value
        ("s", "b", "i1", header(**ENHANCED, **shared(thickness="1.25"), **frames(group())), 0),
        ("s", "c", "i1", header(**ENHANCED, **shared(thickness="7", dose=3), **{"00180050": tag("DS", "5")}), 0),
        ("s", "d", "i1", header(**{"00180050": tag("DS", "4")}), 0),
        ("s", "e", "i1", header(), 0), ("s", "e", "i1", "{broken", 9),
    ]
    b = bronze(spark, rows)
    out = nested.fill_enhanced_parameters(rollup_series(extract_instances(b)), b).orderBy("series_instance_uid").collect()
    assert [tuple(r)[1:] for r in out] == [("a", 2.5, 4.0, 5, True), ("b", 1.25, None, 1, True), ("c", 5.0, 3.0, 0, True), ("d", 4.0, None, 0, False), ("e", None, None, 0, False)]


def test_resend_changes(spark):
    def with_tags(**tags):
        return json.dumps({k[1:]: v for k, v in tags.items()} | header(sop="i1"))

    first = with_tags(t00180050=tag("DS", 1.0, 100), t00100010=tag("PN", {"b": 1, "a": "x.0]"}), t00081030=tag("LO", "a"))
    same = with_tags(t00081030=tag("LO", "a"), t00100010=tag("PN", {"a": "x.0]", "b": 1}), t00180050={"Value": [1, 100.0], "vr": "DS"}).replace(", ", " ,  ")
    rows = [("s", "r", "i1", first, 0), ("s", "r", "i1", same, 1), ("s", "r", "i1", "{broken", 2),
            ("s", "r", "i1", with_tags(t00180050=tag("DS", 100, 1), t00100010=tag("PN", {"a": "x]", "b": 1}), t0018005a=tag("DS", 1)), 3),
            ("s", "r", "i9", "{}", 0)]
    line = with_tags(t00180050=tag("DS", 100, 1), t0018005a=tag("DS", 1), t0018005A=tag("DS", 2), t00081030=tag("LO", "b"))
    landing = validate_lines(spark.createDataFrame([("f1", 2, line), ("f1", 1, "null")], "file_path string, line_no long, value string"))
    dictionary = spark.createDataFrame([("00180050", "SliceThickness", "Slice Thickness", "DS")], "tag_id string, tag_keyword string, tag_name string, vr string")
    out = versions.resend_changes(bronze(spark, rows), landing, dictionary).orderBy("tag_id").collect()
    assert [tuple(r) for r in out] == [("00081030", "00081030", 1, 1, 0, 1), ("00100010", "00100010", 0, 1, 1, 1),
                                       ("00180050", "SliceThickness", 0, 0, 1, 1), ("0018005A", "0018005A", 1, 0, 1, 1)]


def item(code, *children, number=None, uid=None):
    out = {"0040A043": {"vr": "SQ", "Value": [{"00080100": tag("SH", code)}]}}
    if children:
        out["0040A730"] = {"vr": "SQ", "Value": list(children)}
    if number is not None:
        out["0040A300"] = {"vr": "SQ", "Value": [{"0040A30A": tag("DS", number)}]}
    if uid:
        out["0040A124"] = tag("UI", uid)
    return out


def test_dose_events_by_protocol(spark):
    def event(uid, ctdi):
        return item("113819", *([item("113769", uid=uid)] if uid else []), item("x", item("113830", number=ctdi)), item("113838", number=ctdi * 10))

    report = header(**{"00080060": tag("CS", "SR"), "00080016": tag("UI", nested.XRAY_DOSE_SR), "0040A730": {"vr": "SQ", "Value": [
        event("e1", 1), event("e2", 3), event("e3", 5), event(None, 7), event("e5", 9)]}})

    def image(protocol, *events, modality="CT"):
        return header(**{"00080060": tag("CS", modality), "00181030": tag("LO", protocol), "00083010": tag("UI", *events)})

    rows = [("s", "sr", "r1", report, 0), ("s", "a", "i1", image(" ", "e1"), 0), ("s", "a", "i2", image(" Head ", "e1", "e2"), 0), ("s", "b", "i3", image("Late", "e1"), 0),
            ("s", "b", "i4", image("old", "e3"), 0), ("s", "b", "i4", image("head", "e3"), 1), ("other", "b", "i5", image("Head", "e5"), 0), ("s", "b", "i6", image("Head", "e5", modality="MR"), 0)]
    latest = nested.latest_versions(bronze(spark, rows))
    events = nested.dose_events(nested.find_dose_reports(latest, keep_payload=True), with_uid=True)
    out = {r.protocol_name: tuple(r)[1:] for r in dose.dose_by_protocol(nested.events_with_protocol(events, latest)).collect()}
    assert out == {"Head": (2, 2.0, 2.5, pytest.approx(2.9), 20.0, 25.0, pytest.approx(29.0)), "head": (1, 5.0, 5.0, 5.0, 50.0, 50.0, 50.0),
                   None: (2, 8.0, 8.5, pytest.approx(8.9), 80.0, 85.0, pytest.approx(89.0))}


def test_dose_events_at_every_depth(spark):
    def sr(*items):
        return header(**{"00080060": tag("CS", "SR"), "00080016": tag("UI", nested.XRAY_DOSE_SR), "0040A730": {"vr": "SQ", "Value": list(items)}})

    inner = item("113819", item("113838", number=4), item("x", item("113830", number=3)))
    deep = item("113819", item("113838", number=8))
    for _ in range(3):
        deep = item("x", deep)
    rows = [("s", "r", "r1", sr(item("x"), item("113819", inner, item("113830", number=1), item("113830", number=2)), deep), 0), ("s", "r", "r2", sr(), 0), ("s", "r", "r3", header(), 0)]
    reports = bronze(spark, rows)
    events = {d: [tuple(r) for r in nested.dose_events(reports, max_depth=d).select("sop_instance_uid", "event_idx", "ctdi_vol", "dlp").orderBy("event_idx").collect()]
              for d in (1, 3, 8)}
    assert events == {1: [("r1", 0, None, None)], 3: [("r1", 0, 1.0, None), ("r1", 1, None, 4.0)],
                      8: [("r1", 0, 1.0, None), ("r1", 1, 3.0, 4.0), ("r1", 2, None, 8.0)]}


def test_dose_events_parse_each_report_once_and_sort_no_items(spark):
    reports = bronze(spark, [("s", "r", "r1", header(), 0)])
    plan = prepared_plan(nested.dose_events(reports, with_uid=True))
    assert plan.count("Scan") == 1 and "Union" not in plan
    assert not [line for line in plan.splitlines() if "Aggregate(" in line and "_item" in line]


def test_latest_versions_sort_payloads_after_dealing_them_out(spark):
    plan = prepared_plan(nested.latest_versions(bronze(spark, [("s", "r", "i", header(), 0)])))
    assert plan.count("Exchange") == 1 and plan.rindex("Aggregate") < plan.index("Exchange")


def test_series_scan_time(spark):
    def at(sop, minutes=0, **tags):
        return ("s", sop[0], sop, header(**{k[1:]: v for k, v in tags.items()}), minutes)

    day, time = {"t00080022": tag("DA", "20240229")}, "t00080032"
    rows = [at("a1", t0008002A=tag("DT", " 20240229235959.5+0100 ")), at("a1", 1, t0008002A=tag("DT", "20240229235959.5+0100")),
            at("a2", t0008002A=tag("DT", "20240301000000.000001")), at("a3", t0008002A=tag("DT", "20240230000000")),
            at("b1", t0008002A=tag("DT", "202402291200"), **day, **{time: tag("TM", "12:00:01.1234567")}), at("b2", **day, **{time: tag("TM", "120000.")}),
            at("c1", **day, **{time: tag("TM", "240000")}), at("d1", t00080020=tag("DA", "20240101"), **{time: tag("TM", "010203.5")})]
    out = utilisation.series_scan_time(extract_instances(bronze(spark, rows), utilisation.SCAN_TIME_TAGS)).orderBy("series_instance_uid").collect()
    when = dt.datetime
    assert [tuple(r)[1:] for r in out] == [
        ("a", 2, when(2024, 2, 29, 23, 59, 59, 500000), when(2024, 3, 1, 0, 0, 0, 1), 0.500001),
        ("b", 2, when(2024, 2, 29, 12, 0, 0), when(2024, 2, 29, 12, 0, 1, 123456), 1.123456),
        ("d", 1, when(2024, 1, 1, 1, 2, 3, 500000), when(2024, 1, 1, 1, 2, 3, 500000), 0.0)]


def test_only_whole_values_parse(spark):
    texts = ['{"a":1} x', '{"a":1}', "[1, 2]", '{"a":1,"a":2}', "", "3", None, '{"a":1},2']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", F.to_json(parse_value(F.col("t"))).alias("v"))
    assert [r.v for r in df.orderBy("i").collect()] == [None, '{"a":1}', "[1,2]", None, None, "3", None, None]
