"""Free-text normalisation: vendors, body regions, ages and acquisition times.

All rules are ordered CASE expressions over built-in string functions, so they
stay inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from scanlake.functions.payload import PLAIN_DECIMAL


def _word(term: str) -> str:
    """Regex for ``term`` with no letter adjacent on either side."""
    return rf"(?<!\p{{L}}){term}(?!\p{{L}})"


def manufacturer_group(manufacturer: Column) -> Column:
    """Vendor group by ordered name matching on the trimmed, upper-cased name.

    GE (the word GE or GEMS, or GENERAL ELECTRIC), SIEMENS, PHILIPS, CANON
    (also TOSHIBA), HITACHI, FUJIFILM (FUJI); otherwise the trimmed name with
    its case kept.  Word matching keeps names such as 'Merge Healthcare' or
    'Gemini' out of GE.
    """
    raw = F.trim(manufacturer)
    u = F.upper(raw)
    return (
        F.when(u.rlike(_word("(GE|GEMS)")) | u.contains("GENERAL ELECTRIC"), F.lit("GE"))
        .when(u.contains("SIEMENS"), F.lit("SIEMENS"))
        .when(u.contains("PHILIPS"), F.lit("PHILIPS"))
        .when(u.contains("CANON") | u.contains("TOSHIBA"), F.lit("CANON"))
        .when(u.contains("HITACHI"), F.lit("HITACHI"))
        .when(u.contains("FUJI"), F.lit("FUJIFILM"))
        .otherwise(raw)
    )


def body_region(body_part: Column) -> Column:
    """One of twelve anatomical regions by ordered matching; else the trimmed
    upper-cased text.  CAP matches only as a word (not SCAPULA); CERVICAL
    SPINE gives NECK because NECK is tested before SPINE."""
    u = F.upper(F.trim(body_part))
    return (
        F.when((u.contains("CHEST") & u.contains("ABDOMEN") & u.contains("PELVIS")) | u.rlike(_word("CAP")),
               F.lit("CHEST_ABDOMEN_PELVIS"))
        .when((u.contains("ABDOMEN") & u.contains("PELVIS")) | u.like("ABD%PEL%"), F.lit("ABDOMEN_PELVIS"))
        .when(u.contains("CHEST") | u.contains("THORAX"), F.lit("CHEST"))
        .when(u.contains("ABDOMEN") | u.startswith("ABD"), F.lit("ABDOMEN"))
        .when(u.contains("PELVIS"), F.lit("PELVIS"))
        .when(u.contains("HEAD") | u.contains("BRAIN") | (u == "CRANIUM"), F.lit("HEAD"))
        .when(u.contains("NECK") | u.contains("CERVICAL"), F.lit("NECK"))
        .when(u.contains("SPINE") | u.contains("LUMBAR") | u.contains("THORACIC"), F.lit("SPINE"))
        .when(u.contains("KNEE"), F.lit("KNEE"))
        .when(u.contains("SHOULDER"), F.lit("SHOULDER"))
        .when(u.contains("LIVER"), F.lit("LIVER"))
        .when(u.contains("HEART") | u.contains("CARDIAC"), F.lit("HEART"))
        .otherwise(u)
    )


# ---------------------------------------------------------------- ages

AGE_PATTERN = r"^(\d{1,3})([YMWDymwd]?)$"


def age_parts(patient_age: Column) -> tuple[Column, Column]:
    """(number, unit) of an AS age text; NULLs when it is not 1-3 digits plus
    an optional Y/M/W/D unit.  The unit is upper-cased; '' means none."""
    t = F.trim(patient_age)
    ok = t.rlike(AGE_PATTERN)
    number = F.when(ok, F.regexp_extract(t, AGE_PATTERN, 1).cast("int"))
    unit = F.when(ok, F.upper(F.regexp_extract(t, AGE_PATTERN, 2)))
    return number, unit


def age_years(patient_age: Column) -> Column:
    """Age in years for Y or unit-less ages; NULL for other units or bad text."""
    number, unit = age_parts(patient_age)
    return F.when(unit.isin("Y", ""), number)


def age_days(patient_age: Column) -> Column:
    number, unit = age_parts(patient_age)
    factor = F.when(unit.isin("Y", ""), 365).when(unit == "M", 30).when(unit == "W", 7).when(unit == "D", 1)
    return number * factor


def age_unit(patient_age: Column) -> Column:
    """'Y', 'M', 'W', 'D', 'none' (digits only), 'missing' (NULL) or 'invalid'."""
    number, unit = age_parts(patient_age)
    return (
        F.when(patient_age.isNull(), F.lit("missing"))
        .when(number.isNull(), F.lit("invalid"))
        .when(unit == "", F.lit("none"))
        .otherwise(unit)
    )


# ---------------------------------------------------------------- times

TIME_PATTERN = r"^(\d{2})([: ]?)(\d{2})\2(\d{2})(\.\d*)?$"


def time_of_day_seconds(time_text: Column) -> Column:
    """Seconds after midnight of a TM text (HHMMSS, HH:MM:SS or HH MM SS, with
    an ignored fraction); NULL when it does not parse or is out of range."""
    t = F.trim(time_text)
    ok = t.rlike(TIME_PATTERN)
    h = F.regexp_extract(t, TIME_PATTERN, 1).cast("int")
    m = F.regexp_extract(t, TIME_PATTERN, 3).cast("int")
    s = F.regexp_extract(t, TIME_PATTERN, 4).cast("int")
    valid = ok & (h <= 23) & (m <= 59) & (s <= 59)
    return F.when(valid, h * 3600 + m * 60 + s)


def fraction_of_second(text: Column, pattern: str, group: int) -> Column:
    """The microseconds that a matched '.ffffff' group stands for; 0 without one."""
    digits = F.regexp_extract(text, pattern, group).substr(2, 6)
    return F.rpad(digits, 6, "0").cast("int")


def acquisition_ts(date: Column, time_text: Column, fractional: bool = False) -> Column:
    """Zone-free timestamp of a date plus a TM time of day; NULL if either fails.

    ``fractional`` keeps the first six digits of the seconds' fraction.
    """
    secs = time_of_day_seconds(time_text)
    micros = fraction_of_second(F.trim(time_text), TIME_PATTERN, 5) if fractional else F.lit(0)
    return F.when(
        date.isNotNull() & secs.isNotNull(),
        F.make_timestamp_ntz(
            F.year(date), F.month(date), F.dayofmonth(date),
            F.floor(secs / 3600).cast("int"), F.floor((secs % 3600) / 60).cast("int"),
            (secs % 60 + micros.cast("decimal(7,0)") / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(8,6)"),
        ),
    )


DATE_TIME_PATTERN = r"^(\d{8})(\d{6})(\.\d{1,6})?([+-]\d{4})?$"


def date_time(text: Column) -> Column:
    """Zone-free timestamp of a DT text with all parts down to the second.

    A fraction of up to six digits counts; a UTC offset is left out, as the
    clock on the wall is wanted.  NULL when the text or its date or time is invalid.
    """
    t = F.trim(text)
    ok = t.rlike(DATE_TIME_PATTERN)
    date = F.when(ok, F.try_to_date(F.regexp_extract(t, DATE_TIME_PATTERN, 1), "yyyyMMdd"))
    time = F.concat(F.regexp_extract(t, DATE_TIME_PATTERN, 2), F.regexp_extract(t, DATE_TIME_PATTERN, 3))
    return acquisition_ts(date, time, fractional=True)


# ---------------------------------------------------------------- dates

GRAINS = ("year", "quarter", "month", "week", "day")


def period_start(date: Column, grain: str) -> Column:
    """First day of the calendar period containing ``date`` (weeks start Monday)."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    if grain == "day":
        return date
    return F.trunc(date, grain)

