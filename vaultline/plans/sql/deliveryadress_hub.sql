-- First arrival of every business key over all sources.
WITH raw_load_webshop_lieferadresse AS (
    SELECT DISTINCT lieferadrid, kundeid, strasse, hausnummer, adresszusatz, plz, ort, land, file_name, row_number,
           concat_ws(';', coalesce(replace(replace(lieferadrid, '\', '\\'), ';', '\;'), '\N'), coalesce(replace(replace(kundeid, '\', '\\'), ';', '\;'), '\N'), coalesce(replace(replace(strasse, '\', '\\'), ';', '\;'), '\N'), coalesce(replace(replace(hausnummer, '\', '\\'), ';', '\;'), '\N'), coalesce(replace(replace(adresszusatz, '\', '\\'), ';', '\;'), '\N'), coalesce(replace(replace(plz, '\', '\\'), ';', '\;'), '\N'), coalesce(replace(replace(ort, '\', '\\'), ';', '\;'), '\N'), coalesce(replace(replace(land, '\', '\\'), ';', '\;'), '\N')) AS raw_data, true AS field_count_ok
    FROM lieferadresse
), stamped_load_webshop_lieferadresse AS (
    SELECT *, strptime(regexp_extract(file_name, '_(\d{8})_(\d{8})_(\d{6})\.csv$', 2) || regexp_extract(file_name, '_(\d{8})_(\d{8})_(\d{6})\.csv$', 3), '%Y%m%d%H%M%S') AS ldts,
           strptime(regexp_extract(file_name, '_(\d{8})_(\d{8})_(\d{6})\.csv$', 1), '%Y%m%d')::DATE AS edts_in, nullif(trim(lieferadrid), '') AS t_lieferadrid, nullif(trim(kundeid), '') AS t_kundeid, nullif(trim(strasse), '') AS t_strasse, nullif(trim(hausnummer), '') AS t_hausnummer, nullif(trim(adresszusatz), '') AS t_adresszusatz, nullif(trim(plz), '') AS t_plz, nullif(trim(ort), '') AS t_ort, nullif(trim(land), '') AS t_land
    FROM raw_load_webshop_lieferadresse
), typed_load_webshop_lieferadresse AS (
    SELECT *, nullif(trim(lieferadrid), '') AS v_lieferadrid, nullif(trim(kundeid), '') AS v_kundeid, nullif(trim(strasse), '') AS v_strasse, nullif(trim(hausnummer), '') AS v_hausnummer, nullif(trim(adresszusatz), '') AS v_adresszusatz, nullif(trim(plz), '') AS v_plz, nullif(trim(ort), '') AS v_ort, nullif(trim(land), '') AS v_land,
           NOT field_count_ok OR false AS type_failed,
           CASE WHEN field_count_ok THEN '' ELSE 'field_count' END AS type_names,
           dense_rank() OVER (PARTITION BY ldts, t_lieferadrid ORDER BY file_name, row_number) = 1 AS dub_ok,
           t_lieferadrid IS NOT NULL AS key_ok
    FROM stamped_load_webshop_lieferadresse
), load_webshop_lieferadresse AS (
    SELECT v_lieferadrid AS lieferadrid, v_kundeid AS kundeid, v_strasse AS strasse, v_hausnummer AS hausnummer, v_adresszusatz AS adresszusatz, v_plz AS plz, v_ort AS ort, v_land AS land, ldts, edts_in, file_name AS rsrc, row_number, raw_data,
           dub_ok AS is_dub_check_ok, key_ok AS is_key_check_ok, dub_ok AND key_ok AND NOT type_failed AS is_check_ok,
           list_filter([CASE WHEN NOT dub_ok THEN '{"dub_check": "ldts, lieferadrid"}' END, CASE WHEN NOT key_ok THEN '{"key_check": "lieferadrid"}' END,
                        CASE WHEN type_failed THEN '{"type_check": "' || type_names || '"}' END], lambda x: x IS NOT NULL) AS chk_all_msg
    FROM typed_load_webshop_lieferadresse
),
raw_load_webshop_lieferung AS (
    SELECT DISTINCT bestellungid, posid, lieferadrid, lieferdienstid, lieferdatum, file_name, row_number,
           concat_ws(';', coalesce(replace(replace(bestellungid, '\', '\\'), ';', '\;'), '\N'), coalesce(replace(replace(posid, '\', '\\'), ';', '\;'), '\N'), coalesce(replace(replace(lieferadrid, '\', '\\'), ';', '\;'), '\N'), coalesce(replace(replace(lieferdienstid, '\', '\\'), ';', '\;'), '\N'), coalesce(replace(replace(lieferdatum, '\', '\\'), ';', '\;'), '\N')) AS raw_data, true AS field_count_ok
    FROM lieferung
), stamped_load_webshop_lieferung AS (
    SELECT *, strptime(regexp_extract(file_name, '_(\d{8})_(\d{8})_(\d{6})\.csv$', 2) || regexp_extract(file_name, '_(\d{8})_(\d{8})_(\d{6})\.csv$', 3), '%Y%m%d%H%M%S') AS ldts,
           strptime(regexp_extract(file_name, '_(\d{8})_(\d{8})_(\d{6})\.csv$', 1), '%Y%m%d')::DATE AS edts_in, nullif(trim(bestellungid), '') AS t_bestellungid, nullif(trim(posid), '') AS t_posid, nullif(trim(lieferadrid), '') AS t_lieferadrid, nullif(trim(lieferdienstid), '') AS t_lieferdienstid, nullif(trim(lieferdatum), '') AS t_lieferdatum
    FROM raw_load_webshop_lieferung
), typed_load_webshop_lieferung AS (
    SELECT *, nullif(trim(bestellungid), '') AS v_bestellungid, nullif(trim(posid), '') AS v_posid, nullif(trim(lieferadrid), '') AS v_lieferadrid, nullif(trim(lieferdienstid), '') AS v_lieferdienstid, CASE WHEN regexp_full_match(nullif(trim(lieferdatum), ''), '\d{2}\.\d{2}\.\d{4}') THEN try_strptime(nullif(trim(lieferdatum), ''), '%d.%m.%Y')::DATE END AS v_lieferdatum,
           NOT field_count_ok OR (t_lieferdatum IS NOT NULL AND v_lieferdatum IS NULL) AS type_failed,
           CASE WHEN field_count_ok THEN concat_ws(', ', CASE WHEN t_lieferdatum IS NOT NULL AND v_lieferdatum IS NULL THEN 'lieferdatum' END) ELSE 'field_count' END AS type_names,
           dense_rank() OVER (PARTITION BY ldts, t_bestellungid, t_posid ORDER BY file_name, row_number) = 1 AS dub_ok,
           t_bestellungid IS NOT NULL AND t_posid IS NOT NULL AS key_ok
    FROM stamped_load_webshop_lieferung
), load_webshop_lieferung AS (
    SELECT v_bestellungid AS bestellungid, v_posid AS posid, v_lieferadrid AS lieferadrid, v_lieferdienstid AS lieferdienstid, v_lieferdatum AS lieferdatum, ldts, edts_in, file_name AS rsrc, row_number, raw_data,
           dub_ok AS is_dub_check_ok, key_ok AS is_key_check_ok, dub_ok AND key_ok AND NOT type_failed AS is_check_ok,
           list_filter([CASE WHEN NOT dub_ok THEN '{"dub_check": "ldts, bestellungid, posid"}' END, CASE WHEN NOT key_ok THEN '{"key_check": "bestellungid, posid"}' END,
                        CASE WHEN type_failed THEN '{"type_check": "' || type_names || '"}' END], lambda x: x IS NOT NULL) AS chk_all_msg
    FROM typed_load_webshop_lieferung
), u AS (SELECT nullif(upper(trim(lieferadrid)), '') AS bk, md5('"' || replace(replace(nullif(upper(trim(lieferadrid)), ''), '\', '\\'), '"', '\"') || '"') AS hk, ldts, 0 AS src_rank, row_number, rsrc FROM load_webshop_lieferadresse WHERE is_check_ok AND nullif(upper(trim(lieferadrid)), '') IS NOT NULL UNION ALL SELECT nullif(upper(trim(lieferadrid)), '') AS bk, md5('"' || replace(replace(nullif(upper(trim(lieferadrid)), ''), '\', '\\'), '"', '\"') || '"') AS hk, ldts, 1 AS src_rank, row_number, rsrc FROM load_webshop_lieferung WHERE is_check_ok AND nullif(upper(trim(lieferadrid)), '') IS NOT NULL)
SELECT hk AS hk_deliveryadress_h, bk AS deliveryadress_bk, ldts, rsrc FROM (
    SELECT *, row_number() OVER (PARTITION BY bk ORDER BY ldts, src_rank, row_number, rsrc) AS rn FROM u
) WHERE rn = 1
