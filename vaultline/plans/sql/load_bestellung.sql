-- Typed, checked and lineage-stamped rows of every webshop/bestellung delivery.
WITH raw_load_webshop_bestellung AS (
    SELECT DISTINCT bestellungid, kundeid, allglieferadrid, bestelldatum, wunschdatum, rabatt, file_name, row_number,
           concat_ws(';', coalesce(replace(replace(bestellungid, '\', '\\'), ';', '\;'), '\N'), coalesce(replace(replace(kundeid, '\', '\\'), ';', '\;'), '\N'), coalesce(replace(replace(allglieferadrid, '\', '\\'), ';', '\;'), '\N'), coalesce(replace(replace(bestelldatum, '\', '\\'), ';', '\;'), '\N'), coalesce(replace(replace(wunschdatum, '\', '\\'), ';', '\;'), '\N'), coalesce(replace(replace(rabatt, '\', '\\'), ';', '\;'), '\N')) AS raw_data, true AS field_count_ok
    FROM bestellung
), stamped_load_webshop_bestellung AS (
    SELECT *, strptime(regexp_extract(file_name, '_(\d{8})_(\d{8})_(\d{6})\.csv$', 2) || regexp_extract(file_name, '_(\d{8})_(\d{8})_(\d{6})\.csv$', 3), '%Y%m%d%H%M%S') AS ldts,
           strptime(regexp_extract(file_name, '_(\d{8})_(\d{8})_(\d{6})\.csv$', 1), '%Y%m%d')::DATE AS edts_in, nullif(trim(bestellungid), '') AS t_bestellungid, nullif(trim(kundeid), '') AS t_kundeid, nullif(trim(allglieferadrid), '') AS t_allglieferadrid, nullif(trim(bestelldatum), '') AS t_bestelldatum, nullif(trim(wunschdatum), '') AS t_wunschdatum, nullif(trim(rabatt), '') AS t_rabatt
    FROM raw_load_webshop_bestellung
), typed_load_webshop_bestellung AS (
    SELECT *, nullif(trim(bestellungid), '') AS v_bestellungid, nullif(trim(kundeid), '') AS v_kundeid, TRY_CAST(nullif(trim(allglieferadrid), '') AS DECIMAL(38,0)) AS v_allglieferadrid, CASE WHEN regexp_full_match(nullif(trim(bestelldatum), ''), '\d{2}\.\d{2}\.\d{4}') THEN try_strptime(nullif(trim(bestelldatum), ''), '%d.%m.%Y')::DATE END AS v_bestelldatum, CASE WHEN regexp_full_match(nullif(trim(wunschdatum), ''), '\d{2}\.\d{2}\.\d{4}') THEN try_strptime(nullif(trim(wunschdatum), ''), '%d.%m.%Y')::DATE END AS v_wunschdatum, TRY_CAST(nullif(trim(rabatt), '') AS DECIMAL(28,10)) AS v_rabatt,
           NOT field_count_ok OR (t_allglieferadrid IS NOT NULL AND v_allglieferadrid IS NULL) OR (t_bestelldatum IS NOT NULL AND v_bestelldatum IS NULL) OR (t_wunschdatum IS NOT NULL AND v_wunschdatum IS NULL) OR (t_rabatt IS NOT NULL AND v_rabatt IS NULL) AS type_failed,
           CASE WHEN field_count_ok THEN concat_ws(', ', CASE WHEN t_allglieferadrid IS NOT NULL AND v_allglieferadrid IS NULL THEN 'allglieferadrid' END, CASE WHEN t_bestelldatum IS NOT NULL AND v_bestelldatum IS NULL THEN 'bestelldatum' END, CASE WHEN t_wunschdatum IS NOT NULL AND v_wunschdatum IS NULL THEN 'wunschdatum' END, CASE WHEN t_rabatt IS NOT NULL AND v_rabatt IS NULL THEN 'rabatt' END) ELSE 'field_count' END AS type_names,
           dense_rank() OVER (PARTITION BY ldts, t_bestellungid, t_kundeid ORDER BY file_name, row_number) = 1 AS dub_ok,
           t_bestellungid IS NOT NULL AS key_ok
    FROM stamped_load_webshop_bestellung
), load_webshop_bestellung AS (
    SELECT v_bestellungid AS bestellungid, v_kundeid AS kundeid, v_allglieferadrid AS allglieferadrid, v_bestelldatum AS bestelldatum, v_wunschdatum AS wunschdatum, v_rabatt AS rabatt, ldts, edts_in, file_name AS rsrc, row_number, raw_data,
           dub_ok AS is_dub_check_ok, key_ok AS is_key_check_ok, dub_ok AND key_ok AND NOT type_failed AS is_check_ok,
           list_filter([CASE WHEN NOT dub_ok THEN '{"dub_check": "ldts, bestellungid, kundeid"}' END, CASE WHEN NOT key_ok THEN '{"key_check": "bestellungid"}' END,
                        CASE WHEN type_failed THEN '{"type_check": "' || type_names || '"}' END], lambda x: x IS NOT NULL) AS chk_all_msg
    FROM typed_load_webshop_bestellung
)
SELECT * FROM load_webshop_bestellung
