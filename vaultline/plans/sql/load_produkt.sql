-- Typed, checked and lineage-stamped rows of every webshop/produkt delivery.
WITH lines_load_webshop_produkt AS (
    SELECT file_name, line_no, line, list_transform(regexp_extract_all(';' || line, ';((?:[^;\\]|\\.|\\$)*)', 1), lambda x: CASE WHEN x = '\N' THEN NULL ELSE regexp_replace(x, '\\([;\\])', '\1', 'g') END) AS fs
    FROM feed_lines WHERE starts_with(file_name, 'ldts/webshop/produkt/') AND line_no > 1
), raw_load_webshop_produkt AS (
    SELECT CASE WHEN len(fs) = 8 THEN fs[1] END AS produktid, CASE WHEN len(fs) = 8 THEN fs[2] END AS katid, CASE WHEN len(fs) = 8 THEN fs[3] END AS bezeichnung, CASE WHEN len(fs) = 8 THEN fs[4] END AS umfang, CASE WHEN len(fs) = 8 THEN fs[5] END AS typ, CASE WHEN len(fs) = 8 THEN fs[6] END AS preis, CASE WHEN len(fs) = 8 THEN fs[7] END AS pflanzort, CASE WHEN len(fs) = 8 THEN fs[8] END AS pflanzabstand, file_name, line_no AS row_number, line AS raw_data, len(fs) = 8 AS field_count_ok
    FROM lines_load_webshop_produkt
), stamped_load_webshop_produkt AS (
    SELECT *, strptime(regexp_extract(file_name, '_(\d{8})_(\d{8})_(\d{6})\.csv$', 2) || regexp_extract(file_name, '_(\d{8})_(\d{8})_(\d{6})\.csv$', 3), '%Y%m%d%H%M%S') AS ldts,
           strptime(regexp_extract(file_name, '_(\d{8})_(\d{8})_(\d{6})\.csv$', 1), '%Y%m%d')::DATE AS edts_in, nullif(trim(produktid), '') AS t_produktid, nullif(trim(katid), '') AS t_katid, nullif(trim(bezeichnung), '') AS t_bezeichnung, nullif(trim(umfang), '') AS t_umfang, nullif(trim(typ), '') AS t_typ, nullif(trim(preis), '') AS t_preis, nullif(trim(pflanzort), '') AS t_pflanzort, nullif(trim(pflanzabstand), '') AS t_pflanzabstand
    FROM raw_load_webshop_produkt
), typed_load_webshop_produkt AS (
    SELECT *, nullif(trim(produktid), '') AS v_produktid, nullif(trim(katid), '') AS v_katid, nullif(trim(bezeichnung), '') AS v_bezeichnung, nullif(trim(umfang), '') AS v_umfang, TRY_CAST(nullif(trim(typ), '') AS DECIMAL(38,0)) AS v_typ, TRY_CAST(nullif(trim(preis), '') AS DECIMAL(28,10)) AS v_preis, nullif(trim(pflanzort), '') AS v_pflanzort, nullif(trim(pflanzabstand), '') AS v_pflanzabstand,
           NOT field_count_ok OR (t_typ IS NOT NULL AND v_typ IS NULL) OR (t_preis IS NOT NULL AND v_preis IS NULL) AS type_failed,
           CASE WHEN field_count_ok THEN concat_ws(', ', CASE WHEN t_typ IS NOT NULL AND v_typ IS NULL THEN 'typ' END, CASE WHEN t_preis IS NOT NULL AND v_preis IS NULL THEN 'preis' END) ELSE 'field_count' END AS type_names,
           dense_rank() OVER (PARTITION BY ldts, t_produktid ORDER BY file_name, row_number) = 1 AS dub_ok,
           t_produktid IS NOT NULL AS key_ok
    FROM stamped_load_webshop_produkt
), load_webshop_produkt AS (
    SELECT v_produktid AS produktid, v_katid AS katid, v_bezeichnung AS bezeichnung, v_umfang AS umfang, v_typ AS typ, v_preis AS preis, v_pflanzort AS pflanzort, v_pflanzabstand AS pflanzabstand, ldts, edts_in, file_name AS rsrc, row_number, raw_data,
           dub_ok AS is_dub_check_ok, key_ok AS is_key_check_ok, dub_ok AND key_ok AND NOT type_failed AS is_check_ok,
           list_filter([CASE WHEN NOT dub_ok THEN '{"dub_check": "ldts, produktid"}' END, CASE WHEN NOT key_ok THEN '{"key_check": "produktid"}' END,
                        CASE WHEN type_failed THEN '{"type_check": "' || type_names || '"}' END], lambda x: x IS NOT NULL) AS chk_all_msg
    FROM typed_load_webshop_produkt
)
SELECT * FROM load_webshop_produkt
