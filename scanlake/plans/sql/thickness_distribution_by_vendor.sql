-- Exact interpolated p50/p90/p99 slice thickness of volumetric CT per vendor.
, ct AS (SELECT CASE WHEN regexp_matches(upper(trim(manufacturer)), '(^|[^\p{L}])(GE|GEMS)([^\p{L}]|$)') OR contains(upper(trim(manufacturer)), 'GENERAL ELECTRIC') THEN 'GE' WHEN contains(upper(trim(manufacturer)), 'SIEMENS') THEN 'SIEMENS' WHEN contains(upper(trim(manufacturer)), 'PHILIPS') THEN 'PHILIPS' WHEN contains(upper(trim(manufacturer)), 'CANON') OR contains(upper(trim(manufacturer)), 'TOSHIBA') THEN 'CANON' WHEN contains(upper(trim(manufacturer)), 'HITACHI') THEN 'HITACHI' WHEN contains(upper(trim(manufacturer)), 'FUJI') THEN 'FUJIFILM' ELSE trim(manufacturer) END AS vendor, slice_thickness FROM vol WHERE modality = 'CT' AND slice_thickness IS NOT NULL)
SELECT vendor, q[1] AS p50, q[2] AS p90, q[3] AS p99, n AS series_count
FROM (SELECT vendor, quantile_cont(slice_thickness, [0.5, 0.9, 0.99]) AS q, count(*) AS n FROM ct GROUP BY vendor)
ORDER BY series_count DESC, vendor NULLS FIRST
