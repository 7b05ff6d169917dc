-- Vendor group of every series by ordered name matching.
SELECT study_instance_uid, series_instance_uid, manufacturer, CASE WHEN regexp_matches(upper(trim(manufacturer)), '(^|[^\p{L}])(GE|GEMS)([^\p{L}]|$)') OR contains(upper(trim(manufacturer)), 'GENERAL ELECTRIC') THEN 'GE' WHEN contains(upper(trim(manufacturer)), 'SIEMENS') THEN 'SIEMENS' WHEN contains(upper(trim(manufacturer)), 'PHILIPS') THEN 'PHILIPS' WHEN contains(upper(trim(manufacturer)), 'CANON') OR contains(upper(trim(manufacturer)), 'TOSHIBA') THEN 'CANON' WHEN contains(upper(trim(manufacturer)), 'HITACHI') THEN 'HITACHI' WHEN contains(upper(trim(manufacturer)), 'FUJI') THEN 'FUJIFILM' ELSE trim(manufacturer) END AS manufacturer_normalized FROM series
