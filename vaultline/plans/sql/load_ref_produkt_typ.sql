-- Typed, checked and lineage-stamped rows of every webshop/ref_produkt_typ delivery.
WITH lines_load_webshop_ref_produkt_typ AS (
    SELECT file_name, line_no, line, list_transform(regexp_extract_all(';' || line, ';((?:[^;\\]|\\.|\\$)*)', 1), lambda x: CASE WHEN x = '\N' THEN NULL ELSE regexp_replace(x, '\\([;\\])', '\1', 'g') END) AS fs
    FROM feed_lines WHERE starts_with(file_name, 'ldts/webshop/ref_produkt_typ/') AND line_no > 1
), raw_load_webshop_ref_produkt_typ AS (
    SELECT CASE WHEN len(fs) = 2 THEN fs[1] END AS typ, CASE WHEN len(fs) = 2 THEN fs[2] END AS bezeichnung, file_name, line_no AS row_number, line AS raw_data, len(fs) = 2 AS field_count_ok
    FROM lines_load_webshop_ref_produkt_typ
), stamped_load_webshop_ref_produkt_typ AS (
    SELECT *, strptime(regexp_extract(file_name, '_(\d{8})_(\d{8})_(\d{6})\.csv$', 2) || regexp_extract(file_name, '_(\d{8})_(\d{8})_(\d{6})\.csv$', 3), '%Y%m%d%H%M%S') AS ldts,
           strptime(regexp_extract(file_name, '_(\d{8})_(\d{8})_(\d{6})\.csv$', 1), '%Y%m%d')::DATE AS edts_in, nullif(trim(typ), '') AS t_typ, nullif(trim(bezeichnung), '') AS t_bezeichnung
    FROM raw_load_webshop_ref_produkt_typ
), typed_load_webshop_ref_produkt_typ AS (
    SELECT *, nullif(trim(typ), '') AS v_typ, nullif(trim(bezeichnung), '') AS v_bezeichnung,
           NOT field_count_ok OR false AS type_failed,
           CASE WHEN field_count_ok THEN '' ELSE 'field_count' END AS type_names,
           dense_rank() OVER (PARTITION BY ldts, t_typ ORDER BY file_name, row_number) = 1 AS dub_ok,
           t_typ IS NOT NULL AS key_ok
    FROM stamped_load_webshop_ref_produkt_typ
), load_webshop_ref_produkt_typ AS (
    SELECT v_typ AS typ, v_bezeichnung AS bezeichnung, ldts, edts_in, file_name AS rsrc, row_number, raw_data,
           dub_ok AS is_dub_check_ok, key_ok AS is_key_check_ok, dub_ok AND key_ok AND NOT type_failed AS is_check_ok,
           list_filter([CASE WHEN NOT dub_ok THEN '{"dub_check": "ldts, typ"}' END, CASE WHEN NOT key_ok THEN '{"key_check": "typ"}' END,
                        CASE WHEN type_failed THEN '{"type_check": "' || type_names || '"}' END], lambda x: x IS NOT NULL) AS chk_all_msg
    FROM typed_load_webshop_ref_produkt_typ
)
SELECT * FROM load_webshop_ref_produkt_typ
