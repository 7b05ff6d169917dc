-- Age units present and how many series a years-only filter drops.
, a AS (SELECT CASE WHEN patient_age IS NULL THEN 'missing'
        WHEN NOT regexp_full_match(trim(patient_age), '\d{1,3}[YMWDymwd]?') THEN 'invalid'
        WHEN regexp_full_match(trim(patient_age), '\d{1,3}') THEN 'none'
        ELSE upper(right(trim(patient_age), 1)) END AS unit FROM series)
SELECT unit, count(*) AS series_count,
    CASE WHEN unit IN ('M', 'W', 'D', 'invalid', 'missing') THEN count(*) ELSE 0 END AS years_filter_drops
FROM a GROUP BY unit
