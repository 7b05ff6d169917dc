"""Rule effects, scope without series types, station load and changes, onboarding, value profile, series refresh."""

import datetime as dt

import pytest

from scanlake.operators.curate import classify_series, rule_effect
from scanlake.operators.explore import tags_long
from scanlake.operators.fleet import study_changes
from scanlake.operators.profile import value_profile
from scanlake.operators.scope import normalize_manufacturer_by_config, scout_exclusion_gap, volumetric_scope
from scanlake.operators.utilisation import hourly_load
from scanlake.sources.archives import with_identifiers
from tests.helpers import bronze, header, rules, tag

SERIES = ("study_instance_uid string, series_instance_uid string, modality string, image_type array<string>, "
          "protocol_name string, instance_count long, slice_thickness double")


def series(spark):
    return spark.createDataFrame([
        ("a", "a.1", "CT", ["ORIGINAL", "PRIMARY", "localizer"], "Scout", 2, 6.0),
        ("a", "a.2", "CT", ["ORIGINAL", "PRIMARY", "AXIAL"], "Chest", 200, 1.0),
        ("a", "a.3", "CT", ["ORIGINAL", "PRIMARY"], "Topogram AP", 1, 8.0),
        ("b", "b.1", None, None, None, 1, None),
    ], SERIES)


RULES = [
    (1, "image_type_class", "equals", "LOCALIZER", "scout", 1, ""),
    (2, "series_description", "like", "%SCOUT%", "scout", 2, ""),
    (3, "image_count_thickness", "lt_and", "3|5", "scout", 3, ""),
    (4, "modality", "in", "CT,MR", "volumetric", 9, ""),
    (5, "modality", "not_in", "CT,MR", "non_volumetric", 9, ""),
    (6, "image_count_thickness", "lt_and", "three|5", "scout", 0, ""),
    (7, "weather", "equals", "rain", "scout", 0, ""),
]


def test_rules_decide_by_priority_and_report_their_effect(spark):
    typed = classify_series(series(spark), rules(spark, RULES))
    assert {r.series_instance_uid: r.series_type for r in typed.collect()} == {
        "a.1": "scout", "a.2": "volumetric", "a.3": "scout", "b.1": "other"}
    effect = {r.rule_id: (r.matched, r.decided, r.status) for r in rule_effect(series(spark), rules(spark, RULES)).collect()}
    assert effect == {1: (1, 1, "active"), 2: (1, 0, "shadowed"), 3: (2, 1, "active"), 4: (3, 1, "active"),
                      5: (0, 0, "dead"), 6: (0, 0, "dead"), 7: (0, 0, "dead")}


def test_any_number_of_rules_classifies(spark):
    many = [(i, "series_description", "like", f"NEVER {i}", "reformat", i, "") for i in range(10_001)]
    typed = classify_series(series(spark), rules(spark, many + [(20_000, "modality", "in", "CT", "volumetric", 20_000, "")]))
    assert typed.where("series_type = 'volumetric'").count() == 3


def test_no_rules_leave_every_series_other(spark):
    assert {r.series_type for r in classify_series(series(spark), rules(spark, RULES).limit(0)).collect()} == {"other"}


def test_longest_vendor_pattern_wins(spark):
    config = spark.createDataFrame([("GE%", "GE"), ("GE HEALTH%", "GE_HC"), ("%", "ANY")], "manufacturer_pattern string, manufacturer_group string")
    made = spark.createDataFrame([(" ge healthcare ",), ("GE",), ("Acme",), (None,)], "manufacturer string")
    assert [r.manufacturer_group for r in normalize_manufacturer_by_config(made, config).collect()] == ["GE_HC", "GE", "ANY", None]


def test_scope_of_a_table_without_series_types(spark):
    s = series(spark).replace("localizer", "LOCALIZER")
    s = s.withColumn("image_type", s.image_type.cast("array<string>"))
    rows = bronze(spark, [
        ("a", "a.1", "1", {"00080008": tag("CS", "ORIGINAL", "PRIMARY", "LOCALIZER")}, 0),
        ("a", "a.2", "2", {"00080008": tag("CS", "ORIGINAL")}, 0),
        ("a", "a.3", "3", {}, 0)])
    assert sorted(r.sop_instance_uid for r in volumetric_scope(rows).collect()) == ["2", "3"]
    gap = scout_exclusion_gap(classify_series(s, rules(spark, RULES))).collect()
    assert [tuple(r) for r in gap] == [("CT", 3, 1, 3, 2, 0, 1.0, 5.0)]


def test_weeks_without_studies_show(spark):
    day = dt.date
    rows = [("N", "1", day(2024, 1, 1)), ("N", "1", day(2024, 1, 1)), ("N", "2", day(2024, 1, 7)), ("N", "3", day(2024, 1, 24)),
            ("S", "4", day(2024, 1, 10)), (None, "5", day(2024, 3, 1)), ("S", "6", None)]
    s = spark.createDataFrame(rows, "station_name string, study_instance_uid string, study_date date")
    got = [tuple(r) for r in study_changes(s).orderBy("station_name", "period").collect()]
    assert got == [
        ("N", day(2024, 1, 1), 2, None, None, 0), ("N", day(2024, 1, 8), 0, 2, -2, 1), ("N", day(2024, 1, 15), 0, 0, 0, 2),
        ("N", day(2024, 1, 22), 1, 0, 1, 0), ("S", day(2024, 1, 8), 1, None, None, 0), ("S", day(2024, 1, 15), 0, 1, -1, 1),
        ("S", day(2024, 1, 22), 0, 0, 0, 2)]


def test_overlapping_visits_are_busy_once(spark):
    day = dt.date(2024, 1, 1)
    times = [("x", "093000"), ("x", "101000"), ("y", "094000"), ("y", "100000"), ("z", "110000"), ("w", "095000"), ("w", "102000")]
    inst = spark.createDataFrame([("CT", "N", s, day, day, t) for s, t in times],
                                 "modality string, station_name string, study_instance_uid string, acquisition_date date, study_date date, acquisition_time string")
    got = sorted(tuple(r) for r in hourly_load(inst).collect())
    assert got == [("N", 9, 3, 30.0), ("N", 10, 0, 20.0), ("N", 11, 1, 0.0)]


def test_archives_with_other_uid_columns(spark):
    rows = [("s", "i1", '{"0020000E":{"vr":"UI","Value":["e"]}}'), ("s", "i2", '{"0020000E":{"vr":"UI","Value":[5]}}'),
            ("s", "", '{"0020000E":{"vr":"UI","Value":["e"]}}'), ("s", "i4", '{"0020000E":{"vr":"UI","Value":["e"]}} x'), ("s", "i5", None)]
    feed = spark.createDataFrame([(*r, dt.datetime(2024, 1, 1)) for r in rows], "StudyUID string, instance_uid string, metadata string, received_at timestamp")
    got = with_identifiers(feed, "received_at").collect()
    assert [r.accepted for r in got] == [True, False, False, False, False]
    assert got[0][:4] == ("s", "e", "i1", rows[0][2])
    with pytest.raises(ValueError):
        with_identifiers(feed.drop("metadata"), "received_at")


def test_value_profile_ranks_values(spark):
    got = {(r.column_name, r.rank): (r.value, r.value_number, r.series_count, r.distinct_values) for r in value_profile(series(spark), k=2).collect()}
    assert got == {
        ("modality", 1): ("CT", None, 3, 1),
        ("image_type", 1): ("ORIGINAL\\PRIMARY", None, 1, 3), ("image_type", 2): ("ORIGINAL\\PRIMARY\\AXIAL", None, 1, 3),
        ("slice_thickness", 1): (None, 1.0, 1, 3), ("slice_thickness", 2): (None, 6.0, 1, 3)}


def test_long_view_of_chosen_tags(spark):
    rows = bronze(spark, [("s", "s.1", "1", header("s", "s.1", "1", **{"0018115a": tag("CS", "CONTINUOUS"), "00080060": tag("CS", "CT")}), 0)])
    known = spark.createDataFrame([("0018115A", "RadiationMode", "Radiation Mode", "CS")], "tag_id string, tag_keyword string, tag_name string, vr string")
    assert [(r.tag_keyword, r.value) for r in tags_long(rows, known, ["0018115A"]).collect()] == [("RadiationMode", "CONTINUOUS")]
    assert tags_long(rows, known).count() == 5
