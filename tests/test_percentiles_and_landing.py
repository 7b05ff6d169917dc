"""Percentiles across cells, gaps across days, sketched ranks, and landing files read by line."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from tests.helpers import header
from scanlake.functions import payload
from scanlake.operators import dose, fleet, utilisation
from scanlake.operators.ranks import exact_percentiles
from scanlake.sources.landing import validate_lines
from scanlake.streaming.ingest import read_quarantine, start_landing_ingest

LEVELS = {"p0": 0.0, "p33": 0.33, "p50": 0.5, "p90": 0.9, "p100": 1.0}


def test_percentiles_equal_those_of_one_buffer(spark):
    rng = random.Random(4)
    rows = [("one", 7.5), ("two", 1.0), ("two", 2.0), ("none", None), (None, -3.0), (None, 0.0), (None, 1e12)]
    rows += [("hot", rng.choice([0.0, 5.0, rng.gauss(0, 40), rng.expovariate(1e-5)])) for _ in range(3000)]
    rows += [("narrow", 100 + rng.random() / 100) for _ in range(500)] + [("same", 2.5)] * 50
    df = spark.createDataFrame(rows, "g string, x double")
    out = {r.g: tuple(r)[1:] for r in exact_percentiles(df, "x", ["g"], LEVELS).collect()}
    expected = df.where("x IS NOT NULL").groupBy("g").agg(F.count("x").alias("n"), F.percentile("x", list(LEVELS.values())).alias("p"))
    assert out == {r.g: (r.n, *r.p) for r in expected.collect()}
    assert exact_percentiles(df.limit(0), "x", ["g"], LEVELS).collect() == []


def test_dose_by_protocol_keeps_protocols_without_dose(spark):
    events = spark.createDataFrame([("a", 1.0, None), ("a", 3.0, 10.0), ("b", None, None), (None, 5.0, 6.0)],
                                   "protocol_name string, ctdi_vol double, dlp double")
    out = {r.protocol_name: tuple(r)[1:] for r in dose.dose_by_protocol(events, levels=(0.5,)).collect()}
    assert out == {"a": (2, 2.0, 10.0), "b": (1, None, None), None: (1, 5.0, 6.0)}


def series_at(spark, *rows):
    data = [(study, f"{study}.{i}", "CT", station, day, day, time) for i, (station, study, day, time) in enumerate(rows)]
    return spark.createDataFrame(data, "study_instance_uid string, series_instance_uid string, modality string, station_name string, "
                                       "study_date date, acquisition_date date, acquisition_time string")


def test_gaps_within_and_across_days(spark):
    d1, d2, d5 = (dt.date(2024, 3, d) for d in (1, 2, 5))
    s = series_at(spark, ("x", "s1", d1, "100000"), ("x", "s1", d1, "101000"), ("x", "s2", d1, "100500"), ("x", "s2", d1, "103000"),
                  ("x", "s3", d2, "103000"), ("x", "s4", d5, "103000"), ("y", "s5", d1, "080000"))
    assert [tuple(r) for r in utilisation.interpatient_gaps(s).collect()] == [("x", 1, -5.0)]
    assert [tuple(r) for r in utilisation.interpatient_gaps(s, same_day=False).collect()] == [("x", 3, 1440.0)]


@pytest.mark.parametrize("n", [1, 29, 39, 59, 79, 150, 1000])
def test_sketched_percentiles_are_the_nearest_ranks(spark, n):
    values = spark.range(n).select(F.lit("v").alias("vendor"), (F.col("id") * 0.5).alias("slice_thickness"))
    row = fleet.approx_distribution(values).first()
    assert row.series_count == n
    for level, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        assert abs(value / 0.5 - level * (n - 1)) <= 0.5


def test_array_text_is_trimmed_in_place(spark):
    row = spark.createDataFrame([('{"00080008": {"Value": [" ORIGINAL ", "", null, "AXIAL"]}}',)], "p string")
    assert row.select(payload.read_array(payload.parse_payload(F.col("p")), "00080008")).first()[0] == ["ORIGINAL", None, None, "AXIAL"]


def test_landing_files_are_shared_by_tasks_and_keep_line_numbers(spark, tmp_path):
    # Made-up lines: every seventh is broken, one is empty and one has no UIDs.
    source = tmp_path / "landing"
    source.mkdir()
    broken = {}
    for name, count in (("a.jsonl", 400), ("b.jsonl", 30)):
        lines = [json.dumps(header(sop=f"{name}.{i}", pad="é" * (i % 50))) for i in range(count)]
        for i in range(3, count, 7):
            lines[i] = f"{{broken {i}"
        lines[5], lines[6] = "", "{}"
        (source / name).write_bytes(("\r\n" if name == "b.jsonl" else "\n").join(lines).encode() + b"\n")
        valid = {i for i in range(count) if f"{name}.{i}" in lines[i]}
        broken |= {(name, i + 1): lines[i] for i in range(count) if i not in valid}
    out = [str(tmp_path / d) for d in ("bronze", "quarantine", "checkpoint")]
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        start_landing_ingest(spark, str(source), *out, files_per_batch=2).await_termination()
        assert spark.read.text(str(source / "a.jsonl")).rdd.getNumPartitions() > 3
        # A lost quarantine checkpoint repeats its batch; every line still counts once.
        start_landing_ingest(spark, str(source), str(tmp_path / "again"), out[1], str(tmp_path / "fresh")).await_termination()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    found = {(r.file_path.rsplit("/", 1)[1], r.line_no): r.value for r in read_quarantine(spark, out[1]).collect()}
    assert found == broken
    assert spark.read.parquet(out[1]).count() == 2 * len(broken)
    bronze = spark.read.parquet(out[0])
    assert bronze.count() == bronze.select("sop_instance_uid").distinct().count() == 430 - len(broken)


def test_validation_of_no_lines(spark):
    assert validate_lines(spark.createDataFrame([], "file_path string, line_no long, value string")).count() == 0
