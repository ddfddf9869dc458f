-- Typed, checked and lineage-stamped rows of every webshop/produktkategorie delivery.
WITH lines_load_webshop_produktkategorie AS (
    SELECT file_name, line_no, line, list_transform(regexp_extract_all(';' || line, ';((?:[^;\\]|\\.|\\$)*)', 1), lambda x: CASE WHEN x = '\N' THEN NULL ELSE regexp_replace(x, '\\([;\\])', '\1', 'g') END) AS fs
    FROM feed_lines WHERE starts_with(file_name, 'ldts/webshop/produktkategorie/') AND line_no > 1
), raw_load_webshop_produktkategorie AS (
    SELECT CASE WHEN len(fs) = 3 THEN fs[1] END AS katid, CASE WHEN len(fs) = 3 THEN fs[2] END AS oberkatid, CASE WHEN len(fs) = 3 THEN fs[3] END AS name, file_name, line_no AS row_number, line AS raw_data, len(fs) = 3 AS field_count_ok
    FROM lines_load_webshop_produktkategorie
), stamped_load_webshop_produktkategorie AS (
    SELECT *, strptime(regexp_extract(file_name, '_(\d{8})_(\d{8})_(\d{6})\.csv$', 2) || regexp_extract(file_name, '_(\d{8})_(\d{8})_(\d{6})\.csv$', 3), '%Y%m%d%H%M%S') AS ldts,
           strptime(regexp_extract(file_name, '_(\d{8})_(\d{8})_(\d{6})\.csv$', 1), '%Y%m%d')::DATE AS edts_in, nullif(trim(katid), '') AS t_katid, nullif(trim(oberkatid), '') AS t_oberkatid, nullif(trim(name), '') AS t_name
    FROM raw_load_webshop_produktkategorie
), typed_load_webshop_produktkategorie AS (
    SELECT *, nullif(trim(katid), '') AS v_katid, nullif(trim(oberkatid), '') AS v_oberkatid, nullif(trim(name), '') AS v_name,
           NOT field_count_ok OR false AS type_failed,
           CASE WHEN field_count_ok THEN '' ELSE 'field_count' END AS type_names,
           dense_rank() OVER (PARTITION BY ldts, t_katid ORDER BY file_name, row_number) = 1 AS dub_ok,
           t_katid IS NOT NULL AS key_ok
    FROM stamped_load_webshop_produktkategorie
), load_webshop_produktkategorie AS (
    SELECT v_katid AS katid, v_oberkatid AS oberkatid, v_name AS name, ldts, edts_in, file_name AS rsrc, row_number, raw_data,
           dub_ok AS is_dub_check_ok, key_ok AS is_key_check_ok, dub_ok AND key_ok AND NOT type_failed AS is_check_ok,
           list_filter([CASE WHEN NOT dub_ok THEN '{"dub_check": "ldts, katid"}' END, CASE WHEN NOT key_ok THEN '{"key_check": "katid"}' END,
                        CASE WHEN type_failed THEN '{"type_check": "' || type_names || '"}' END], lambda x: x IS NOT NULL) AS chk_all_msg
    FROM typed_load_webshop_produktkategorie
)
SELECT * FROM load_webshop_produktkategorie
