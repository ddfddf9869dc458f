-- First arrival of every key combination of the link.
WITH lines_load_webshop_vereinspartner AS (
    SELECT file_name, line_no, line, list_transform(regexp_extract_all(';' || line, ';((?:[^;\\]|\\.|\\$)*)', 1), lambda x: CASE WHEN x = '\N' THEN NULL ELSE regexp_replace(x, '\\([;\\])', '\1', 'g') END) AS fs
    FROM feed_lines WHERE starts_with(file_name, 'ldts/webshop/vereinspartner/') AND line_no > 1
), raw_load_webshop_vereinspartner AS (
    SELECT CASE WHEN len(fs) = 5 THEN fs[1] END AS vereinspartnerid, CASE WHEN len(fs) = 5 THEN fs[2] END AS kundeidverein, CASE WHEN len(fs) = 5 THEN fs[3] END AS rabatt1, CASE WHEN len(fs) = 5 THEN fs[4] END AS rabatt2, CASE WHEN len(fs) = 5 THEN fs[5] END AS rabatt3, file_name, line_no AS row_number, line AS raw_data, len(fs) = 5 AS field_count_ok
    FROM lines_load_webshop_vereinspartner
), stamped_load_webshop_vereinspartner AS (
    SELECT *, strptime(regexp_extract(file_name, '_(\d{8})_(\d{8})_(\d{6})\.csv$', 2) || regexp_extract(file_name, '_(\d{8})_(\d{8})_(\d{6})\.csv$', 3), '%Y%m%d%H%M%S') AS ldts,
           strptime(regexp_extract(file_name, '_(\d{8})_(\d{8})_(\d{6})\.csv$', 1), '%Y%m%d')::DATE AS edts_in, nullif(trim(vereinspartnerid), '') AS t_vereinspartnerid, nullif(trim(kundeidverein), '') AS t_kundeidverein, nullif(trim(rabatt1), '') AS t_rabatt1, nullif(trim(rabatt2), '') AS t_rabatt2, nullif(trim(rabatt3), '') AS t_rabatt3
    FROM raw_load_webshop_vereinspartner
), typed_load_webshop_vereinspartner AS (
    SELECT *, nullif(trim(vereinspartnerid), '') AS v_vereinspartnerid, nullif(trim(kundeidverein), '') AS v_kundeidverein, TRY_CAST(nullif(trim(rabatt1), '') AS DECIMAL(38,0)) AS v_rabatt1, TRY_CAST(nullif(trim(rabatt2), '') AS DECIMAL(38,0)) AS v_rabatt2, TRY_CAST(nullif(trim(rabatt3), '') AS DECIMAL(38,0)) AS v_rabatt3,
           NOT field_count_ok OR (t_rabatt1 IS NOT NULL AND v_rabatt1 IS NULL) OR (t_rabatt2 IS NOT NULL AND v_rabatt2 IS NULL) OR (t_rabatt3 IS NOT NULL AND v_rabatt3 IS NULL) AS type_failed,
           CASE WHEN field_count_ok THEN concat_ws(', ', CASE WHEN t_rabatt1 IS NOT NULL AND v_rabatt1 IS NULL THEN 'rabatt1' END, CASE WHEN t_rabatt2 IS NOT NULL AND v_rabatt2 IS NULL THEN 'rabatt2' END, CASE WHEN t_rabatt3 IS NOT NULL AND v_rabatt3 IS NULL THEN 'rabatt3' END) ELSE 'field_count' END AS type_names,
           dense_rank() OVER (PARTITION BY ldts, t_vereinspartnerid, t_kundeidverein ORDER BY file_name, row_number) = 1 AS dub_ok,
           t_vereinspartnerid IS NOT NULL AS key_ok
    FROM stamped_load_webshop_vereinspartner
), load_webshop_vereinspartner AS (
    SELECT v_vereinspartnerid AS vereinspartnerid, v_kundeidverein AS kundeidverein, v_rabatt1 AS rabatt1, v_rabatt2 AS rabatt2, v_rabatt3 AS rabatt3, ldts, edts_in, file_name AS rsrc, row_number, raw_data,
           dub_ok AS is_dub_check_ok, key_ok AS is_key_check_ok, dub_ok AND key_ok AND NOT type_failed AS is_check_ok,
           list_filter([CASE WHEN NOT dub_ok THEN '{"dub_check": "ldts, vereinspartnerid, kundeidverein"}' END, CASE WHEN NOT key_ok THEN '{"key_check": "vereinspartnerid"}' END,
                        CASE WHEN type_failed THEN '{"type_check": "' || type_names || '"}' END], lambda x: x IS NOT NULL) AS chk_all_msg
    FROM typed_load_webshop_vereinspartner
), u AS (SELECT md5(coalesce('"' || replace(replace(CASE WHEN nullif(upper(trim(kundeidverein)), '') IS NOT NULL THEN nullif(upper(trim(kundeidverein)), '') END, '\', '\\'), '"', '\"') || '"', '~') || ',' || coalesce('"' || replace(replace(CASE WHEN nullif(upper(trim(vereinspartnerid)), '') IS NOT NULL THEN nullif(upper(trim(vereinspartnerid)), '') END, '\', '\\'), '"', '\"') || '"', '~')) AS hk_associationpartner_customer_l, CASE WHEN nullif(upper(trim(kundeidverein)), '') IS NOT NULL THEN md5('"' || replace(replace(nullif(upper(trim(kundeidverein)), ''), '\', '\\'), '"', '\"') || '"') ELSE '00000000000000000000000000000000' END AS hk_customer_h, CASE WHEN nullif(upper(trim(kundeidverein)), '') IS NOT NULL THEN nullif(upper(trim(kundeidverein)), '') END AS customer_bk, CASE WHEN nullif(upper(trim(vereinspartnerid)), '') IS NOT NULL THEN md5('"' || replace(replace(nullif(upper(trim(vereinspartnerid)), ''), '\', '\\'), '"', '\"') || '"') ELSE '00000000000000000000000000000000' END AS hk_associationpartner_h, CASE WHEN nullif(upper(trim(vereinspartnerid)), '') IS NOT NULL THEN nullif(upper(trim(vereinspartnerid)), '') END AS associationpartner_bk, ldts, rsrc, row_number, 0 AS src_rank FROM load_webshop_vereinspartner WHERE is_check_ok AND nullif(upper(trim(vereinspartnerid)), '') IS NOT NULL)
SELECT hk_associationpartner_customer_l, hk_customer_h, hk_associationpartner_h, customer_bk, associationpartner_bk, ldts, rsrc FROM (
    SELECT *, row_number() OVER (PARTITION BY hk_associationpartner_customer_l ORDER BY ldts, src_rank, row_number, rsrc) AS rn FROM u
) WHERE rn = 1
