-- Per vendor: CT series qualifying against the vendor thickness threshold.
, q AS (SELECT CASE WHEN regexp_matches(upper(trim(manufacturer)), '(^|[^\p{L}])(GE|GEMS)([^\p{L}]|$)') OR contains(upper(trim(manufacturer)), 'GENERAL ELECTRIC') THEN 'GE' WHEN contains(upper(trim(manufacturer)), 'SIEMENS') THEN 'SIEMENS' WHEN contains(upper(trim(manufacturer)), 'PHILIPS') THEN 'PHILIPS' WHEN contains(upper(trim(manufacturer)), 'CANON') OR contains(upper(trim(manufacturer)), 'TOSHIBA') THEN 'CANON' WHEN contains(upper(trim(manufacturer)), 'HITACHI') THEN 'HITACHI' WHEN contains(upper(trim(manufacturer)), 'FUJI') THEN 'FUJIFILM' ELSE trim(manufacturer) END AS vendor, slice_thickness AS x FROM vol WHERE modality = 'CT'),
l AS (SELECT vendor, CASE WHEN vendor IS NOT NULL AND x IS NOT NULL
        AND x <= CASE WHEN vendor = 'PHILIPS' THEN 0.80 ELSE 0.425 END THEN 1 ELSE 0 END AS ok FROM q)
SELECT vendor, count(*) AS total, sum(ok)::BIGINT AS qualifying, CAST((20000 * sum(ok) + count(*)) // (2 * count(*)) AS DOUBLE) / 100 AS pct_qualifying
FROM l GROUP BY vendor ORDER BY vendor NULLS FIRST
