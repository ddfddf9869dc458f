-- Payload versions stored when they differ from the key's previous one.
WITH lines_load_webshop_lieferdienst AS (
    SELECT file_name, line_no, line, list_transform(regexp_extract_all(';' || line, ';((?:[^;\\]|\\.|\\$)*)', 1), lambda x: CASE WHEN x = '\N' THEN NULL ELSE regexp_replace(x, '\\([;\\])', '\1', 'g') END) AS fs
    FROM feed_lines WHERE starts_with(file_name, 'ldts/webshop/lieferdienst/') AND line_no > 1
), raw_load_webshop_lieferdienst AS (
    SELECT CASE WHEN len(fs) = 10 THEN fs[1] END AS lieferdienstid, CASE WHEN len(fs) = 10 THEN fs[2] END AS name, CASE WHEN len(fs) = 10 THEN fs[3] END AS telefon, CASE WHEN len(fs) = 10 THEN fs[4] END AS fax, CASE WHEN len(fs) = 10 THEN fs[5] END AS email, CASE WHEN len(fs) = 10 THEN fs[6] END AS strasse, CASE WHEN len(fs) = 10 THEN fs[7] END AS hausnummer, CASE WHEN len(fs) = 10 THEN fs[8] END AS plz, CASE WHEN len(fs) = 10 THEN fs[9] END AS ort, CASE WHEN len(fs) = 10 THEN fs[10] END AS land, file_name, line_no AS row_number, line AS raw_data, len(fs) = 10 AS field_count_ok
    FROM lines_load_webshop_lieferdienst
), stamped_load_webshop_lieferdienst AS (
    SELECT *, strptime(regexp_extract(file_name, '_(\d{8})_(\d{8})_(\d{6})\.csv$', 2) || regexp_extract(file_name, '_(\d{8})_(\d{8})_(\d{6})\.csv$', 3), '%Y%m%d%H%M%S') AS ldts,
           strptime(regexp_extract(file_name, '_(\d{8})_(\d{8})_(\d{6})\.csv$', 1), '%Y%m%d')::DATE AS edts_in, nullif(trim(lieferdienstid), '') AS t_lieferdienstid, nullif(trim(name), '') AS t_name, nullif(trim(telefon), '') AS t_telefon, nullif(trim(fax), '') AS t_fax, nullif(trim(email), '') AS t_email, nullif(trim(strasse), '') AS t_strasse, nullif(trim(hausnummer), '') AS t_hausnummer, nullif(trim(plz), '') AS t_plz, nullif(trim(ort), '') AS t_ort, nullif(trim(land), '') AS t_land
    FROM raw_load_webshop_lieferdienst
), typed_load_webshop_lieferdienst AS (
    SELECT *, nullif(trim(lieferdienstid), '') AS v_lieferdienstid, nullif(trim(name), '') AS v_name, nullif(trim(telefon), '') AS v_telefon, nullif(trim(fax), '') AS v_fax, nullif(trim(email), '') AS v_email, nullif(trim(strasse), '') AS v_strasse, nullif(trim(hausnummer), '') AS v_hausnummer, nullif(trim(plz), '') AS v_plz, nullif(trim(ort), '') AS v_ort, nullif(trim(land), '') AS v_land,
           NOT field_count_ok OR false AS type_failed,
           CASE WHEN field_count_ok THEN '' ELSE 'field_count' END AS type_names,
           dense_rank() OVER (PARTITION BY ldts, t_lieferdienstid ORDER BY file_name, row_number) = 1 AS dub_ok,
           t_lieferdienstid IS NOT NULL AS key_ok
    FROM stamped_load_webshop_lieferdienst
), load_webshop_lieferdienst AS (
    SELECT v_lieferdienstid AS lieferdienstid, v_name AS name, v_telefon AS telefon, v_fax AS fax, v_email AS email, v_strasse AS strasse, v_hausnummer AS hausnummer, v_plz AS plz, v_ort AS ort, v_land AS land, ldts, edts_in, file_name AS rsrc, row_number, raw_data,
           dub_ok AS is_dub_check_ok, key_ok AS is_key_check_ok, dub_ok AND key_ok AND NOT type_failed AS is_check_ok,
           list_filter([CASE WHEN NOT dub_ok THEN '{"dub_check": "ldts, lieferdienstid"}' END, CASE WHEN NOT key_ok THEN '{"key_check": "lieferdienstid"}' END,
                        CASE WHEN type_failed THEN '{"type_check": "' || type_names || '"}' END], lambda x: x IS NOT NULL) AS chk_all_msg
    FROM typed_load_webshop_lieferdienst
), s AS (
    SELECT nullif(upper(trim(lieferdienstid)), '') AS bk, md5('"' || replace(replace(nullif(upper(trim(lieferdienstid)), ''), '\', '\\'), '"', '\"') || '"') AS hk, ldts, rsrc, row_number, email, fax, hausnummer, land, name, ort, plz, strasse, telefon
    FROM load_webshop_lieferdienst WHERE is_check_ok AND nullif(upper(trim(lieferdienstid)), '') IS NOT NULL
), first_per_delivery AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY bk, ldts ORDER BY row_number, rsrc) AS rn FROM s) WHERE rn = 1
), versions AS (
    SELECT *, row_number() OVER w AS k, lag(email) OVER w AS prev_email, lag(fax) OVER w AS prev_fax, lag(hausnummer) OVER w AS prev_hausnummer, lag(land) OVER w AS prev_land, lag(name) OVER w AS prev_name, lag(ort) OVER w AS prev_ort, lag(plz) OVER w AS prev_plz, lag(strasse) OVER w AS prev_strasse, lag(telefon) OVER w AS prev_telefon FROM first_per_delivery WINDOW w AS (PARTITION BY bk ORDER BY ldts)
)
SELECT hk AS hk_deliveryservice_h, bk AS deliveryservice_bk, ldts, rsrc, md5(coalesce('"' || replace(replace(CAST(email AS VARCHAR), '\', '\\'), '"', '\"') || '"', '~') || ',' || coalesce('"' || replace(replace(CAST(fax AS VARCHAR), '\', '\\'), '"', '\"') || '"', '~') || ',' || coalesce('"' || replace(replace(CAST(hausnummer AS VARCHAR), '\', '\\'), '"', '\"') || '"', '~') || ',' || coalesce('"' || replace(replace(CAST(land AS VARCHAR), '\', '\\'), '"', '\"') || '"', '~') || ',' || coalesce('"' || replace(replace(CAST(name AS VARCHAR), '\', '\\'), '"', '\"') || '"', '~') || ',' || coalesce('"' || replace(replace(CAST(ort AS VARCHAR), '\', '\\'), '"', '\"') || '"', '~') || ',' || coalesce('"' || replace(replace(CAST(plz AS VARCHAR), '\', '\\'), '"', '\"') || '"', '~') || ',' || coalesce('"' || replace(replace(CAST(strasse AS VARCHAR), '\', '\\'), '"', '\"') || '"', '~') || ',' || coalesce('"' || replace(replace(CAST(telefon AS VARCHAR), '\', '\\'), '"', '\"') || '"', '~')) AS hd_deliveryservice_ws_s, email, fax, hausnummer, land, name, ort, plz, strasse, telefon
FROM versions WHERE k = 1 OR email IS DISTINCT FROM prev_email OR fax IS DISTINCT FROM prev_fax OR hausnummer IS DISTINCT FROM prev_hausnummer OR land IS DISTINCT FROM prev_land OR name IS DISTINCT FROM prev_name OR ort IS DISTINCT FROM prev_ort OR plz IS DISTINCT FROM prev_plz OR strasse IS DISTINCT FROM prev_strasse OR telefon IS DISTINCT FROM prev_telefon
