-- The series table in DuckDB SQL: parsable payloads, typed attributes by
-- value representation, first non-NULL value per series in instance order
-- (smallest SOP UID, latest load, greatest value), and rule classification.
-- Views expected: dicom_raw, series_type_rules.  Defines CTEs raw, inst,
-- series_base, series_class, series, vol.
raw AS (
    SELECT study_instance_uid, series_instance_uid, sop_instance_uid, _ingestion_timestamp, dicom_payload AS p
    FROM dicom_raw
    WHERE regexp_matches(dicom_payload, '^\s*\{')
      AND json_valid(dicom_payload)
      AND len(json_keys(dicom_payload)) = len(list_distinct(json_keys(dicom_payload)))
),
inst AS (
    SELECT study_instance_uid, series_instance_uid, sop_instance_uid,
        NULLIF(trim(json_extract_string(p, '$."00080060".Value[0]')), '') AS modality,
        NULLIF(trim(json_extract_string(p, '$."00080070".Value[0]')), '') AS manufacturer,
        NULLIF(trim(json_extract_string(p, '$."00081090".Value[0]')), '') AS manufacturer_model_name,
        NULLIF(trim(json_extract_string(p, '$."00081010".Value[0]')), '') AS station_name,
        NULLIF(trim(json_extract_string(p, '$."00180015".Value[0]')), '') AS body_part_examined,
        NULLIF(trim(json_extract_string(p, '$."00181030".Value[0]')), '') AS protocol_name,
        CASE WHEN regexp_full_match(regexp_replace(trim(json_extract_string(p, '$."00080020".Value[0]')), '[./-]', '', 'g'), '\d{8}') THEN CAST(try_strptime(regexp_replace(trim(json_extract_string(p, '$."00080020".Value[0]')), '[./-]', '', 'g'), '%Y%m%d') AS DATE) END AS study_date,
        CASE WHEN regexp_full_match(regexp_replace(trim(json_extract_string(p, '$."00080021".Value[0]')), '[./-]', '', 'g'), '\d{8}') THEN CAST(try_strptime(regexp_replace(trim(json_extract_string(p, '$."00080021".Value[0]')), '[./-]', '', 'g'), '%Y%m%d') AS DATE) END AS series_date,
        CASE WHEN regexp_full_match(regexp_replace(trim(json_extract_string(p, '$."00080022".Value[0]')), '[./-]', '', 'g'), '\d{8}') THEN CAST(try_strptime(regexp_replace(trim(json_extract_string(p, '$."00080022".Value[0]')), '[./-]', '', 'g'), '%Y%m%d') AS DATE) END AS acquisition_date,
        NULLIF(trim(json_extract_string(p, '$."00101010".Value[0]')), '') AS patient_age,
        NULLIF(trim(json_extract_string(p, '$."00100040".Value[0]')), '') AS patient_sex,
        CASE WHEN regexp_full_match(trim(json_extract_string(p, '$."00180050".Value[0]')), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(trim(json_extract_string(p, '$."00180050".Value[0]')) AS DOUBLE) END AS slice_thickness,
        CASE WHEN regexp_full_match(trim(json_extract_string(p, '$."00180088".Value[0]')), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(trim(json_extract_string(p, '$."00180088".Value[0]')) AS DOUBLE) END AS spacing_between_slices,
        CASE WHEN regexp_full_match(trim(json_extract_string(p, '$."00180060".Value[0]')), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(trim(json_extract_string(p, '$."00180060".Value[0]')) AS DOUBLE) END AS kvp,
        CASE WHEN regexp_full_match(trim(json_extract_string(p, '$."00180080".Value[0]')), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(trim(json_extract_string(p, '$."00180080".Value[0]')) AS DOUBLE) END AS repetition_time,
        CASE WHEN regexp_full_match(trim(json_extract_string(p, '$."00180081".Value[0]')), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(trim(json_extract_string(p, '$."00180081".Value[0]')) AS DOUBLE) END AS echo_time,
        CASE WHEN regexp_full_match(trim(json_extract_string(p, '$."00181314".Value[0]')), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(trim(json_extract_string(p, '$."00181314".Value[0]')) AS DOUBLE) END AS flip_angle,
        CASE WHEN regexp_full_match(trim(json_extract_string(p, '$."00180087".Value[0]')), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(trim(json_extract_string(p, '$."00180087".Value[0]')) AS DOUBLE) END AS magnetic_field_strength,
        CASE WHEN regexp_full_match(trim(json_extract_string(p, '$."00280030".Value[0]')), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(trim(json_extract_string(p, '$."00280030".Value[0]')) AS DOUBLE) END AS pixel_spacing_row,
        CASE WHEN regexp_full_match(trim(json_extract_string(p, '$."00280030".Value[1]')), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(trim(json_extract_string(p, '$."00280030".Value[1]')) AS DOUBLE) END AS pixel_spacing_col,
        CASE WHEN regexp_full_match(trim(json_extract_string(p, '$."00200032".Value[0]')), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(trim(json_extract_string(p, '$."00200032".Value[0]')) AS DOUBLE) END AS image_position_x,
        CASE WHEN regexp_full_match(trim(json_extract_string(p, '$."00200032".Value[1]')), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(trim(json_extract_string(p, '$."00200032".Value[1]')) AS DOUBLE) END AS image_position_y,
        CASE WHEN regexp_full_match(trim(json_extract_string(p, '$."00200032".Value[2]')), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(trim(json_extract_string(p, '$."00200032".Value[2]')) AS DOUBLE) END AS image_position_z,
        list_transform(TRY_CAST(json_extract(p, '$."00080008".Value') AS VARCHAR[]), lambda x: nullif(trim(x), '')) AS image_type,
        NULLIF(trim(json_extract_string(p, '$."00280004".Value[0]')), '') AS photometric_interpretation,
        CASE WHEN regexp_full_match(trim(json_extract_string(p, '$."00280010".Value[0]')), '[+-]?\d+') THEN TRY_CAST(trim(json_extract_string(p, '$."00280010".Value[0]')) AS INTEGER) END AS rows_px,
        CASE WHEN regexp_full_match(trim(json_extract_string(p, '$."00280011".Value[0]')), '[+-]?\d+') THEN TRY_CAST(trim(json_extract_string(p, '$."00280011".Value[0]')) AS INTEGER) END AS columns_px,
        NULLIF(trim(json_extract_string(p, '$."00080030".Value[0]')), '') AS study_time,
        NULLIF(trim(json_extract_string(p, '$."00080031".Value[0]')), '') AS series_time,
        NULLIF(trim(json_extract_string(p, '$."00080032".Value[0]')), '') AS acquisition_time,
        NULLIF(trim(json_extract_string(p, '$."00180010".Value[0]')), '') AS contrast_bolus_agent,
        CASE WHEN regexp_full_match(trim(json_extract_string(p, '$."00189345".Value[0]')), '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(trim(json_extract_string(p, '$."00189345".Value[0]')) AS DOUBLE) END AS ctdi_vol,
        CASE WHEN regexp_full_match(trim(json_extract_string(p, '$."00181150".Value[0]')), '[+-]?\d+') THEN TRY_CAST(trim(json_extract_string(p, '$."00181150".Value[0]')) AS INTEGER) END AS exposure_time,
        CASE WHEN regexp_full_match(trim(json_extract_string(p, '$."00181151".Value[0]')), '[+-]?\d+') THEN TRY_CAST(trim(json_extract_string(p, '$."00181151".Value[0]')) AS INTEGER) END AS xray_tube_current,
        list_transform(TRY_CAST(json_extract(p, '$."00180022".Value') AS VARCHAR[]), lambda x: nullif(trim(x), '')) AS scan_options,
        _ingestion_timestamp
    FROM raw
),
series_base AS (
    SELECT study_instance_uid, series_instance_uid,
        first(modality ORDER BY sop_instance_uid, _ingestion_timestamp DESC, modality DESC) FILTER (WHERE modality IS NOT NULL) AS modality,
        first(manufacturer ORDER BY sop_instance_uid, _ingestion_timestamp DESC, manufacturer DESC) FILTER (WHERE manufacturer IS NOT NULL) AS manufacturer,
        first(manufacturer_model_name ORDER BY sop_instance_uid, _ingestion_timestamp DESC, manufacturer_model_name DESC) FILTER (WHERE manufacturer_model_name IS NOT NULL) AS manufacturer_model_name,
        first(station_name ORDER BY sop_instance_uid, _ingestion_timestamp DESC, station_name DESC) FILTER (WHERE station_name IS NOT NULL) AS station_name,
        first(body_part_examined ORDER BY sop_instance_uid, _ingestion_timestamp DESC, body_part_examined DESC) FILTER (WHERE body_part_examined IS NOT NULL) AS body_part_examined,
        first(protocol_name ORDER BY sop_instance_uid, _ingestion_timestamp DESC, protocol_name DESC) FILTER (WHERE protocol_name IS NOT NULL) AS protocol_name,
        first(study_date ORDER BY sop_instance_uid, _ingestion_timestamp DESC, study_date DESC) FILTER (WHERE study_date IS NOT NULL) AS study_date,
        first(series_date ORDER BY sop_instance_uid, _ingestion_timestamp DESC, series_date DESC) FILTER (WHERE series_date IS NOT NULL) AS series_date,
        first(acquisition_date ORDER BY sop_instance_uid, _ingestion_timestamp DESC, acquisition_date DESC) FILTER (WHERE acquisition_date IS NOT NULL) AS acquisition_date,
        first(patient_age ORDER BY sop_instance_uid, _ingestion_timestamp DESC, patient_age DESC) FILTER (WHERE patient_age IS NOT NULL) AS patient_age,
        first(patient_sex ORDER BY sop_instance_uid, _ingestion_timestamp DESC, patient_sex DESC) FILTER (WHERE patient_sex IS NOT NULL) AS patient_sex,
        first(slice_thickness ORDER BY sop_instance_uid, _ingestion_timestamp DESC, slice_thickness DESC) FILTER (WHERE slice_thickness IS NOT NULL) AS slice_thickness,
        first(spacing_between_slices ORDER BY sop_instance_uid, _ingestion_timestamp DESC, spacing_between_slices DESC) FILTER (WHERE spacing_between_slices IS NOT NULL) AS spacing_between_slices,
        first(kvp ORDER BY sop_instance_uid, _ingestion_timestamp DESC, kvp DESC) FILTER (WHERE kvp IS NOT NULL) AS kvp,
        first(repetition_time ORDER BY sop_instance_uid, _ingestion_timestamp DESC, repetition_time DESC) FILTER (WHERE repetition_time IS NOT NULL) AS repetition_time,
        first(echo_time ORDER BY sop_instance_uid, _ingestion_timestamp DESC, echo_time DESC) FILTER (WHERE echo_time IS NOT NULL) AS echo_time,
        first(flip_angle ORDER BY sop_instance_uid, _ingestion_timestamp DESC, flip_angle DESC) FILTER (WHERE flip_angle IS NOT NULL) AS flip_angle,
        first(magnetic_field_strength ORDER BY sop_instance_uid, _ingestion_timestamp DESC, magnetic_field_strength DESC) FILTER (WHERE magnetic_field_strength IS NOT NULL) AS magnetic_field_strength,
        first(pixel_spacing_row ORDER BY sop_instance_uid, _ingestion_timestamp DESC, pixel_spacing_row DESC) FILTER (WHERE pixel_spacing_row IS NOT NULL) AS pixel_spacing_row,
        first(pixel_spacing_col ORDER BY sop_instance_uid, _ingestion_timestamp DESC, pixel_spacing_col DESC) FILTER (WHERE pixel_spacing_col IS NOT NULL) AS pixel_spacing_col,
        first(image_position_x ORDER BY sop_instance_uid, _ingestion_timestamp DESC, image_position_x DESC) FILTER (WHERE image_position_x IS NOT NULL) AS image_position_x,
        first(image_position_y ORDER BY sop_instance_uid, _ingestion_timestamp DESC, image_position_y DESC) FILTER (WHERE image_position_y IS NOT NULL) AS image_position_y,
        first(image_position_z ORDER BY sop_instance_uid, _ingestion_timestamp DESC, image_position_z DESC) FILTER (WHERE image_position_z IS NOT NULL) AS image_position_z,
        first(image_type ORDER BY sop_instance_uid, _ingestion_timestamp DESC, image_type DESC) FILTER (WHERE image_type IS NOT NULL) AS image_type,
        first(photometric_interpretation ORDER BY sop_instance_uid, _ingestion_timestamp DESC, photometric_interpretation DESC) FILTER (WHERE photometric_interpretation IS NOT NULL) AS photometric_interpretation,
        first(rows_px ORDER BY sop_instance_uid, _ingestion_timestamp DESC, rows_px DESC) FILTER (WHERE rows_px IS NOT NULL) AS rows_px,
        first(columns_px ORDER BY sop_instance_uid, _ingestion_timestamp DESC, columns_px DESC) FILTER (WHERE columns_px IS NOT NULL) AS columns_px,
        first(study_time ORDER BY sop_instance_uid, _ingestion_timestamp DESC, study_time DESC) FILTER (WHERE study_time IS NOT NULL) AS study_time,
        first(series_time ORDER BY sop_instance_uid, _ingestion_timestamp DESC, series_time DESC) FILTER (WHERE series_time IS NOT NULL) AS series_time,
        first(acquisition_time ORDER BY sop_instance_uid, _ingestion_timestamp DESC, acquisition_time DESC) FILTER (WHERE acquisition_time IS NOT NULL) AS acquisition_time,
        first(contrast_bolus_agent ORDER BY sop_instance_uid, _ingestion_timestamp DESC, contrast_bolus_agent DESC) FILTER (WHERE contrast_bolus_agent IS NOT NULL) AS contrast_bolus_agent,
        first(ctdi_vol ORDER BY sop_instance_uid, _ingestion_timestamp DESC, ctdi_vol DESC) FILTER (WHERE ctdi_vol IS NOT NULL) AS ctdi_vol,
        first(exposure_time ORDER BY sop_instance_uid, _ingestion_timestamp DESC, exposure_time DESC) FILTER (WHERE exposure_time IS NOT NULL) AS exposure_time,
        first(xray_tube_current ORDER BY sop_instance_uid, _ingestion_timestamp DESC, xray_tube_current DESC) FILTER (WHERE xray_tube_current IS NOT NULL) AS xray_tube_current,
        first(scan_options ORDER BY sop_instance_uid, _ingestion_timestamp DESC, scan_options DESC) FILTER (WHERE scan_options IS NOT NULL) AS scan_options,
        count(*) AS instance_count,
        max(_ingestion_timestamp) AS _last_ingestion_timestamp
    FROM inst
    GROUP BY study_instance_uid, series_instance_uid
),
signals AS (
    -- Every series says one thing per signal; counts and thickness go along for the numeric rule.
    SELECT study_instance_uid, series_instance_uid, instance_count, slice_thickness,
        unnest(map_entries(MAP {
            'image_type_class': upper(image_type[3]), 'series_description': upper(protocol_name),
            'modality': modality, 'image_count_thickness': '-'})) AS signal
    FROM series_base
),
ranked_matches AS (
    SELECT study_instance_uid, series_instance_uid, rule.series_type,
        row_number() OVER (PARTITION BY study_instance_uid, series_instance_uid ORDER BY rule.priority, rule.rule_id) AS place
    FROM signals
    JOIN series_type_rules AS rule ON rule.signal_source = signal.key
    WHERE CASE rule.match_operator
        WHEN 'equals' THEN signal.value = rule.match_value
        WHEN 'like' THEN signal.value LIKE rule.match_value
        WHEN 'in' THEN signal.value IN (SELECT unnest(string_split(rule.match_value, ',')))
        WHEN 'not_in' THEN signal.value NOT IN (SELECT unnest(string_split(rule.match_value, ',')))
        WHEN 'lt_and' THEN instance_count <= TRY_CAST(split_part(rule.match_value, '|', 1) AS BIGINT)
            AND slice_thickness > TRY_CAST(split_part(rule.match_value, '|', 2) AS DOUBLE)
        END
),
series_class AS (SELECT * EXCLUDE (place) FROM ranked_matches WHERE place = 1),
series AS (
    SELECT b.*, coalesce(c.series_type, 'other') AS series_type
    FROM series_base b
    LEFT JOIN series_class c USING (study_instance_uid, series_instance_uid)
),
vol AS (
    SELECT * FROM series
    WHERE (modality IN ('CT', 'MR', 'PT') AND series_type = 'volumetric')
       OR ((modality IS NULL OR modality NOT IN ('CT', 'MR', 'PT'))
           AND NOT coalesce(list_has_any(image_type, ['LOCALIZER', 'SCOUT']), false))
)
