-- Typed, checked and lineage-stamped rows of every webshop/wohnort delivery.
WITH raw_load_webshop_wohnort AS (
    SELECT DISTINCT kundeid, von, bis, strasse, hausnummer, adresszusatz, plz, ort, land, file_name, row_number,
           concat_ws(';', coalesce(replace(replace(kundeid, '\', '\\'), ';', '\;'), '\N'), coalesce(replace(replace(von, '\', '\\'), ';', '\;'), '\N'), coalesce(replace(replace(bis, '\', '\\'), ';', '\;'), '\N'), coalesce(replace(replace(strasse, '\', '\\'), ';', '\;'), '\N'), coalesce(replace(replace(hausnummer, '\', '\\'), ';', '\;'), '\N'), coalesce(replace(replace(adresszusatz, '\', '\\'), ';', '\;'), '\N'), coalesce(replace(replace(plz, '\', '\\'), ';', '\;'), '\N'), coalesce(replace(replace(ort, '\', '\\'), ';', '\;'), '\N'), coalesce(replace(replace(land, '\', '\\'), ';', '\;'), '\N')) AS raw_data, true AS field_count_ok
    FROM wohnort
), stamped_load_webshop_wohnort AS (
    SELECT *, strptime(regexp_extract(file_name, '_(\d{8})_(\d{8})_(\d{6})\.csv$', 2) || regexp_extract(file_name, '_(\d{8})_(\d{8})_(\d{6})\.csv$', 3), '%Y%m%d%H%M%S') AS ldts,
           strptime(regexp_extract(file_name, '_(\d{8})_(\d{8})_(\d{6})\.csv$', 1), '%Y%m%d')::DATE AS edts_in, nullif(trim(kundeid), '') AS t_kundeid, nullif(trim(von), '') AS t_von, nullif(trim(bis), '') AS t_bis, nullif(trim(strasse), '') AS t_strasse, nullif(trim(hausnummer), '') AS t_hausnummer, nullif(trim(adresszusatz), '') AS t_adresszusatz, nullif(trim(plz), '') AS t_plz, nullif(trim(ort), '') AS t_ort, nullif(trim(land), '') AS t_land
    FROM raw_load_webshop_wohnort
), typed_load_webshop_wohnort AS (
    SELECT *, nullif(trim(kundeid), '') AS v_kundeid, CASE WHEN regexp_full_match(nullif(trim(von), ''), '\d{2}\.\d{2}\.\d{4}') THEN try_strptime(nullif(trim(von), ''), '%d.%m.%Y')::DATE END AS v_von, CASE WHEN regexp_full_match(nullif(trim(bis), ''), '\d{2}\.\d{2}\.\d{4}') THEN try_strptime(nullif(trim(bis), ''), '%d.%m.%Y')::DATE END AS v_bis, nullif(trim(strasse), '') AS v_strasse, nullif(trim(hausnummer), '') AS v_hausnummer, nullif(trim(adresszusatz), '') AS v_adresszusatz, nullif(trim(plz), '') AS v_plz, nullif(trim(ort), '') AS v_ort, nullif(trim(land), '') AS v_land,
           NOT field_count_ok OR (t_von IS NOT NULL AND v_von IS NULL) OR (t_bis IS NOT NULL AND v_bis IS NULL) AS type_failed,
           CASE WHEN field_count_ok THEN concat_ws(', ', CASE WHEN t_von IS NOT NULL AND v_von IS NULL THEN 'von' END, CASE WHEN t_bis IS NOT NULL AND v_bis IS NULL THEN 'bis' END) ELSE 'field_count' END AS type_names,
           dense_rank() OVER (PARTITION BY ldts, t_kundeid, v_von ORDER BY file_name, row_number) = 1 AS dub_ok,
           t_kundeid IS NOT NULL AND v_von IS NOT NULL AS key_ok
    FROM stamped_load_webshop_wohnort
), load_webshop_wohnort AS (
    SELECT v_kundeid AS kundeid, v_von AS von, v_bis AS bis, v_strasse AS strasse, v_hausnummer AS hausnummer, v_adresszusatz AS adresszusatz, v_plz AS plz, v_ort AS ort, v_land AS land, ldts, edts_in, file_name AS rsrc, row_number, raw_data,
           dub_ok AS is_dub_check_ok, key_ok AS is_key_check_ok, dub_ok AND key_ok AND NOT type_failed AS is_check_ok,
           list_filter([CASE WHEN NOT dub_ok THEN '{"dub_check": "ldts, kundeid, von"}' END, CASE WHEN NOT key_ok THEN '{"key_check": "kundeid, von"}' END,
                        CASE WHEN type_failed THEN '{"type_check": "' || type_names || '"}' END], lambda x: x IS NOT NULL) AS chk_all_msg
    FROM typed_load_webshop_wohnort
)
SELECT * FROM load_webshop_wohnort
