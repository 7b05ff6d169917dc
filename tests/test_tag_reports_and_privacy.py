"""Hand-written rows for the tag reports, sequences and the rules that protect people."""

import datetime as dt

import pytest

from tests.helpers import bronze, header, tag
from scanlake.operators import explore, nested

LONG = "study_uid string, series_uid string, tag_id string, tag_keyword string, tag_name string, vr string, value string"
KERNEL, REGION, ECHO = ("00181210", "ConvolutionKernel"), ("00180015", "BodyPartExamined"), ("00180081", "EchoTime")


@pytest.fixture(scope="module")
def series(spark):
    return spark.createDataFrame([("s", "a", "CT"), ("s", "b", "CT"), ("s", "c", "MR"), ("t", "a", None)],
                                 "study_instance_uid string, series_instance_uid string, modality string")


@pytest.fixture(scope="module")
def long(spark):
    def row(study, one, known, value, vr="SH"):
        return (study, one, known[0], known[1], known[1], vr, value)

    return spark.createDataFrame([
        row("s", "a", KERNEL, "B30f"), row("s", "b", KERNEL, "B30f"), row("t", "a", KERNEL, "H60"),
        row("s", "a", REGION, "CHEST"), row("s", "c", REGION, "HEAD"), row("t", "a", REGION, "CHEST"), row("s", "b", REGION, "ARM"),
        row("s", "c", ECHO, "4.6", "DS")], LONG)


def test_inventory_and_commonest_tags(long, series):
    found = {r.tag_keyword: (r.series_with_value, r.coverage_pct) for r in explore.tag_inventory(long, series).collect()}
    assert found == {"ConvolutionKernel": (3, 75.0), "BodyPartExamined": (4, 100.0), "EchoTime": (1, 25.0)}
    assert [(r.tag_keyword, r.series_count, r.pct) for r in explore.top_tags(long, 2).collect()] == [
        ("BodyPartExamined", 4, 100.0), ("ConvolutionKernel", 3, 75.0)]


def test_values_of_a_tag(long, series):
    assert [(r["value"], r.series_count, r.distinct_values) for r in explore.value_counts(long, k=2).collect()] == [("CHEST", 2, 3), ("ARM", 1, 3)]
    assert {tuple(r) for r in explore.tag_values_by_modality(long, series).collect()} == {("CT", "B30f", 2), (None, "H60", 1)}
    for refused in (lambda: explore.value_counts(long, "PatientName"), lambda: explore.tag_values_by_modality(long, series, "PatientID")):
        with pytest.raises(PermissionError):
            refused()


def test_tags_of_one_modality_only(long, series):
    assert [r.tag_keyword for r in explore.tag_difference(long, series, "CT", "MR").collect()] == ["ConvolutionKernel"]
    assert [r.tag_keyword for r in explore.tag_difference(long, series, "MR", "CT").collect()] == ["EchoTime"]


def test_sequence_values_and_names(spark):
    # A made-up person.
    item = {"00081150": tag("UI", " 1.2 "), "00081155": tag("UI", "9.9")}
    named = header(**{"00081110": {"vr": "SQ", "Value": [item, {}]}, "00100010": {"vr": "PN", "Value": [{"Alphabetic": "Test^Person"}]}})
    b = bronze(spark, [("s", "r", "i1", named, 0), ("s", "r", "i2", header(), 0), ("s", "r", "i3", header(**{"00081110": {"vr": "SQ", "Value": []}}), 0)])
    assert [tuple(r) for r in nested.extract_sequence(b).collect()] == [("i1", "1.2", "9.9")]
    with pytest.raises(PermissionError):
        nested.extract_person_name(b)
    assert {tuple(r) for r in nested.extract_person_name(b, allow_phi=True).collect()} == {("i1", "Test^Person"), ("i2", None), ("i3", None)}
