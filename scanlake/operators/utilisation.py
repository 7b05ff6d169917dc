"""Scanner utilisation: study durations, gaps between patients, station sites.

Times are zone-free (``TIMESTAMP_NTZ``): an acquisition time is the scanner's
wall clock, and stations of one fleet may sit in different time zones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scanlake.functions.normalize import acquisition_ts, date_time
from scanlake.functions.tags import INSTANCE_TAGS, TagSpec
from scanlake.operators.ranks import exact_percentiles


def with_acquisition_ts(series: DataFrame, name: str = "acquisition_ts", fractional: bool = False) -> DataFrame:
    """Adds the acquisition timestamp: acquisition date (else study date) plus
    the acquisition time of day, whole seconds unless ``fractional``."""
    date = F.coalesce(F.col("acquisition_date"), F.col("study_date"))
    return series.withColumn(name, acquisition_ts(date, F.col("acquisition_time"), fractional))


# What series_scan_time reads of an instance.
SCAN_TIME_TAGS = (TagSpec("acquisition_date_time", "0008002A"), *(t for t in INSTANCE_TAGS if t.name in ("acquisition_date", "study_date", "acquisition_time")))


def series_scan_time(inst: DataFrame) -> DataFrame:
    """Per series, first and last acquisition and the seconds between them, fraction included.

    An instance's time is its acquisition date-time, or without a valid one its
    separate date and time.  Series without any time are left out; instances
    sent again count once.
    """
    timed = with_acquisition_ts(inst, "_parts", fractional=True).withColumn("at", F.coalesce(date_time(F.col("acquisition_date_time")), "_parts"))
    spans = timed.filter(F.col("at").isNotNull()).groupBy("study_instance_uid", "series_instance_uid").agg(
        F.count_distinct("sop_instance_uid").alias("instances"), F.min("at").alias("first_acquired"), F.max("at").alias("last_acquired"))
    return spans.withColumn("scan_seconds", F.timestamp_diff("MICROSECOND", "first_acquired", "last_acquired") / F.lit(1e6))


def study_spans(series: DataFrame, modality: str = "CT") -> DataFrame:
    """Per (station, study): earliest and latest acquisition timestamp."""
    s = with_acquisition_ts(series.filter((F.col("modality") == modality) & F.col("station_name").isNotNull()))
    return s.filter(F.col("acquisition_ts").isNotNull()).groupBy("station_name", "study_instance_uid").agg(
        F.min("acquisition_ts").alias("start"), F.max("acquisition_ts").alias("end"))


def _minutes(a, b):
    return F.timestamp_diff("SECOND", a, b) / F.lit(60.0)


def study_duration(series: DataFrame, modality: str = "CT", as_of: str | dt.date = "2025-12-31", window_days: int = 90) -> DataFrame:
    """Per station: studies, median and p90 minutes from a study's first to
    last acquisition, for studies dated in the look-back window."""
    end = F.lit(str(as_of)).cast("date")
    s = series.filter(F.col("study_date").between(F.date_sub(end, window_days), end))
    spans = study_spans(s, modality).withColumn("minutes", _minutes(F.col("start"), F.col("end")))
    return exact_percentiles(spans, "minutes", ["station_name"], {"median_minutes": 0.5, "p90_minutes": 0.9}, "studies")


def interpatient_gaps(series: DataFrame, modality: str = "CT", same_day: bool = True) -> DataFrame:
    """Per station: consecutive study pairs and the median minutes from one
    study's end to the next one's start (overlaps negative).

    Studies are put in order within each (station, start date), so no
    station's history has to sit in one task.  With ``same_day`` those are all
    the pairs.  Without it, each day's first study also follows the last one of
    the station's previous day with studies.
    """
    spans = study_spans(series, modality).withColumn("day", F.to_date("start"))
    in_day = Window.partitionBy("station_name", "day").orderBy("start", "study_instance_uid")
    pairs = spans.select("station_name", F.lag("end").over(in_day).alias("prev_end"), "start")
    if not same_day:
        place = F.struct("start", "study_instance_uid", "end")
        days = spans.groupBy("station_name", "day").agg(F.min(place).alias("first"), F.max(place).alias("last"))
        by_day = Window.partitionBy("station_name").orderBy("day")
        pairs = pairs.unionByName(days.select(
            "station_name", F.lag("last.end").over(by_day).alias("prev_end"), F.col("first.start").alias("start")))
    gaps = pairs.where("prev_end IS NOT NULL").withColumn("gap", _minutes(F.col("prev_end"), F.col("start")))
    return exact_percentiles(gaps, "gap", ["station_name"], {"median_gap_minutes": 0.5}, "pairs")


def hourly_load(inst: DataFrame, modality: str = "CT") -> DataFrame:
    """Per station and clock hour, all days together: visits started and minutes busy.

    A visit is a study's acquisitions at one station on one day.  Of each visit
    only the time after the latest end so far counts, so overlaps count once.
    """
    timed = with_acquisition_ts(inst.filter((F.col("modality") == modality) & F.col("station_name").isNotNull()))
    ts = F.col("acquisition_ts")
    second = F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
    visits = timed.filter(ts.isNotNull()).groupBy("station_name", F.to_date(ts).alias("day"), "study_instance_uid").agg(
        F.min(second).alias("start"), F.max(second).alias("end"))
    before = Window.partitionBy("station_name", "day").orderBy("start", "end", "study_instance_uid").rowsBetween(
        Window.unboundedPreceding, -1)
    fresh = visits.withColumn("fresh", F.greatest("start", F.max("end").over(before)))
    hours = fresh.select("station_name", "start", "end", "fresh", F.explode(
        F.sequence(F.floor(F.col("start") / 3600), F.floor(F.col("end") / 3600))).alias("hour"))
    busy = F.least("end", (F.col("hour") + 1) * 3600) - F.greatest("fresh", F.col("hour") * 3600)
    runs = F.least("end", (F.col("hour") + 1) * 3600) > F.greatest("start", F.col("hour") * 3600)
    starts = F.floor(F.col("start") / 3600) == F.col("hour")
    return hours.filter(starts | runs).groupBy("station_name", F.col("hour").cast("int").alias("hour")).agg(
        F.count_if(starts).alias("studies_started"),
        (F.sum(F.greatest(busy, F.lit(0))) / F.lit(60.0)).alias("busy_minutes"))


def station_sites(series: DataFrame, registry: DataFrame, modality: str = "CT") -> DataFrame:
    """Distinct stations of ``modality`` with registered institution and time
    zone; 'unknown' for both when the station is not registered."""
    stations = series.filter((F.col("modality") == modality) & F.col("station_name").isNotNull()).select("station_name").distinct()
    reg = (registry.select(
        F.col("station_name").alias("_reg_station"), "institution_name", "time_zone", F.lit(True).alias("_registered")))
    joined = stations.join(reg, stations["station_name"] == reg["_reg_station"], "left")
    known = F.coalesce(F.col("_registered"), F.lit(False))
    return joined.select(
        "station_name",
        F.when(known, F.col("institution_name")).otherwise("unknown").alias("institution_name"),
        F.when(known, F.col("time_zone")).otherwise("unknown").alias("time_zone"),
    )


def station_utilisation_report(duration: DataFrame, gaps: DataFrame, sites: DataFrame) -> DataFrame:
    """One row per station of either measure, with its registered site."""
    both = duration.join(gaps, "station_name", "full")
    return both.join(sites, "station_name", "left").select(
        "station_name", "studies", "median_minutes", "p90_minutes", "pairs", "median_gap_minutes",
        "institution_name", "time_zone")
