-- Rounded mean, min, max, median and count of slice thickness by modality and vendor.
, v AS (SELECT modality, CASE WHEN regexp_matches(upper(trim(manufacturer)), '(^|[^\p{L}])(GE|GEMS)([^\p{L}]|$)') OR contains(upper(trim(manufacturer)), 'GENERAL ELECTRIC') THEN 'GE' WHEN contains(upper(trim(manufacturer)), 'SIEMENS') THEN 'SIEMENS' WHEN contains(upper(trim(manufacturer)), 'PHILIPS') THEN 'PHILIPS' WHEN contains(upper(trim(manufacturer)), 'CANON') OR contains(upper(trim(manufacturer)), 'TOSHIBA') THEN 'CANON' WHEN contains(upper(trim(manufacturer)), 'HITACHI') THEN 'HITACHI' WHEN contains(upper(trim(manufacturer)), 'FUJI') THEN 'FUJIFILM' ELSE trim(manufacturer) END AS vendor, slice_thickness AS x FROM vol)
SELECT modality, vendor, round(avg(x), 2) AS mean_value, round(min(x), 2) AS min_value, round(max(x), 2) AS max_value,
    round(quantile_cont(x, 0.5), 2) AS median_value, count(x) AS n
FROM v GROUP BY modality, vendor
