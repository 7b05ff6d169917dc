"""Value rules of the instance extract, the series rollup order and the rule engine."""

import datetime as dt

from pyspark.sql import functions as F

from scanlake.functions.tags import INSTANCE_TAGS
from scanlake.operators.curate import classify_series, rollup_series
from scanlake.operators.explore import instance_tags
from scanlake.operators.extract import extract_instances
from tests.helpers import bronze, header, prepared_plan, rules, tag


def _one(spark, **tags):
    df = extract_instances(bronze(spark, [("2.25.1", "2.25.1.1", "2.25.1.1.1", header(**tags), 0)]))
    rows = df.collect()
    assert len(rows) == 1
    return rows[0]


def test_numbers_dates_and_empty_tags(spark):
    cases = {
        '"1.25"': 1.25, "1.25": 1.25, '" 1.5 "': 1.5, '"1.25mm"': None, "null": None, '"abc"': None, '"-2"': -2.0,
    }
    for raw, want in cases.items():
        payload = '{"0020000D":{"vr":"UI","Value":["s"]},"00180050":{"vr":"DS","Value":[%s]}}' % raw
        row = extract_instances(bronze(spark, [("s", "s.1", "s.1.1", payload, 0)])).collect()[0]
        assert row["slice_thickness"] == want, raw
    assert _one(spark, **{"00080020": tag("DA", "2024.03.09")})["study_date"] == dt.date(2024, 3, 9)
    assert _one(spark, **{"00080020": tag("DA", "2024-03-09")})["study_date"] == dt.date(2024, 3, 9)
    assert _one(spark, **{"00080020": tag("DA", "20241399")})["study_date"] is None
    assert _one(spark, **{"00080020": tag("DA", "")})["study_date"] is None
    assert _one(spark, **{"00080060": {"vr": "CS"}})["modality"] is None
    assert _one(spark, **{"00080060": tag("CS")})["modality"] is None
    assert _one(spark, **{"00080060": tag("CS", "  CT ")})["modality"] == "CT"
    assert _one(spark, **{"00080060": tag("CS", "   ")})["modality"] is None
    assert _one(spark, **{"00280010": tag("US", 512)})["rows_px"] == 512
    assert _one(spark, **{"00181150": tag("IS", "1.5")})["exposure_time"] is None
    row = _one(spark, **{"00280030": tag("DS", "0.5", "0.7"), "00200032": tag("DS", "1", "2", "3.5")})
    assert (row["pixel_spacing_row"], row["pixel_spacing_col"], row["image_position_z"]) == (0.5, 0.7, 3.5)
    assert _one(spark, **{"00080008": tag("CS", "ORIGINAL", "PRIMARY", "AXIAL")})["image_type"] == ["ORIGINAL", "PRIMARY", "AXIAL"]


def test_unparsable_payloads_are_left_out(spark):
    rows = [
        ("a", "a.1", "a.1.1", '{"00080060":{"vr":"CS","Value":["CT"]},"00080060":{"vr":"CS","Value":["MR"]}}', 0),
        ("a", "a.1", "a.1.2", '{"00080060":{"vr":"CS","Value":["CT"]}', 0),
        ("a", "a.1", "a.1.3", '[1, 2]', 0),
        ("a", "a.1", "a.1.4", '{"00080060":{"vr":"CS","Value":["CT"]}}', 0),
        ("a", "a.1", "a.1.5", '{"00080060":{"vr":"CS","Value":["CT"]}}', 0),
        ("a", "a.1", "a.1.5", '{"00080060":{"vr":"CS","Value":["CT"]}}', 0),
    ]
    df = extract_instances(bronze(spark, rows))
    assert sorted(r["sop_instance_uid"] for r in df.collect()) == ["a.1.4", "a.1.5", "a.1.5"]


def test_each_payload_is_parsed_once_and_each_value_read_once(spark):
    specs = [s for s in INSTANCE_TAGS if s.name in ("modality", "slice_thickness", "rows_px", "study_date")]
    plan = prepared_plan(extract_instances(bronze(spark, [("s", "s.1", "s.1.1", header(), 0)]), specs))
    assert plan.count("parseJson(") == 1
    for spec in specs:
        assert plan.count(f"$['{spec.tag}'].Value[0], StringType") == 1, spec.name


def test_lower_case_keys_are_not_read(spark):
    payload = '{"00080060":{"vr":"CS","Value":["CT"]},"00180050":{"vr":"DS","Value":["9"]},"0018005a":{"vr":"DS","Value":["1"]}}'
    row = extract_instances(bronze(spark, [("s", "s.1", "s.1.1", payload.replace("00180050", "0018005x"), 0)])).collect()[0]
    assert row["slice_thickness"] is None


def test_rollup_takes_smallest_uid_then_latest_then_greatest(spark):
    rows = [
        ("s", "s.1", "s.1.2", header("s", "s.1", "s.1.2", **{"00180050": tag("DS", "2")}), 0),
        ("s", "s.1", "s.1.10", header("s", "s.1", "s.1.10", **{"00180050": tag("DS", "10")}), 0),
        ("s", "s.1", "s.1.1", header("s", "s.1", "s.1.1", **{"00080070": tag("LO", "old")}), 0),
        ("s", "s.1", "s.1.1", header("s", "s.1", "s.1.1", **{"00080070": tag("LO", "new")}), 5),
        ("s", "s.1", "s.1.1", header("s", "s.1", "s.1.1", **{"00080070": tag("LO", "newer-tie")}), 5),
    ]
    out = rollup_series(extract_instances(bronze(spark, rows))).collect()
    assert len(out) == 1
    r = out[0]
    # "s.1.10" sorts before "s.1.2" as text; "s.1.1" has no thickness.
    assert r["slice_thickness"] == 10.0
    assert r["manufacturer"] == "newer-tie"
    assert r["instance_count"] == 5
    assert r["_last_ingestion_timestamp"] == dt.datetime(2024, 1, 1, 12, 5)


def test_rule_engine(spark):
    rs = rules(spark, [
        (1, "image_type_class", "equals", "LOCALIZER", "scout", 10, None),
        (5, "image_count_thickness", "lt_and", "4|50", "scout", 30, None),
        (6, "image_type_class", "in", "MPR,MIP", "reformat", 40, None),
        (10, "image_type_class", "in", "MIP,PROJECTION", "derived", 40, None),
        (8, "modality", "not_in", "CT,MR,PT", "non_volumetric", 60, None),
        (9, "modality", "in", "CT,MR,PT", "volumetric", 90, None),
        (12, "body_part", "equals", "PHANTOM", "other", 5, None),
        (13, "image_count_thickness", "lt_and", "2|bad", "scout", 1, None),
        (3, "series_description", "like", "%SCOUT%", "scout", 20, None),
    ])
    series = spark.createDataFrame([
        ("a", "CT", ["ORIGINAL", "PRIMARY", "localizer"], 100, 1.0, None),
        ("b", "CT", ["DERIVED", "SECONDARY", "MIP"], 100, 1.0, None),
        ("c", "CT", None, 4, 50.1, None),
        ("d", "CT", None, 5, 50.1, None),
        ("e", "CT", None, 4, 50.0, None),
        ("f", None, None, 10, 1.0, None),
        ("g", "DX", ["ORIGINAL"], 1, None, None),
        ("h", "MR", None, 10, 1.0, "t1 scout view"),
    ], "series_instance_uid string, modality string, image_type array<string>, instance_count long, "
       "slice_thickness double, protocol_name string")
    got = {r["series_instance_uid"]: r["series_type"] for r in classify_series(series, rs).collect()}
    assert got == {"a": "scout", "b": "reformat", "c": "scout", "d": "volumetric", "e": "volumetric",
                   "f": "other", "g": "non_volumetric", "h": "scout"}


def test_long_view_keeps_numbers_as_written(spark):
    values = {"00180050": "2.50", "00189345": "1e2", "00180060": "-0.10E-3", "00280010": "512", "00081030": '"TR: 2.50, TE \\"1.0\\" [3.0]"', "00180081": '" 4.50 "',
              "0040A730": '{"b": [1.50, "x: 1.0,"], "a": 2.0}', "00180088": "0.12345678901234567890"}
    text = "{" + ", ".join(f'"{t}": {{"vr": "DS", "Value": [{v}, 7.0]}}' for t, v in values.items()) + "}"
    got = {r.tag_id: r.value for r in instance_tags(bronze(spark, [("s", "r", "i", text, 0)])).collect()}
    assert got == {**values, "00081030": 'TR: 2.50, TE "1.0" [3.0]', "00180081": " 4.50 ", "0040A730": '{"b":[1.50,"x: 1.0,"],"a":2.0}'}
