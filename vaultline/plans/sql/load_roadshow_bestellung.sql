-- Typed, checked and lineage-stamped rows of every roadshow/bestellung delivery.
WITH raw_load_roadshow_bestellung AS (
    SELECT DISTINCT bestellungid, kundeid, vereinspartnerid, kaufdatum, kreditkarte, gueltigbis, kkfirma, produktid, menge, preis, rabatt, file_name, row_number,
           concat_ws(';', coalesce(replace(replace(bestellungid, '\', '\\'), ';', '\;'), '\N'), coalesce(replace(replace(kundeid, '\', '\\'), ';', '\;'), '\N'), coalesce(replace(replace(vereinspartnerid, '\', '\\'), ';', '\;'), '\N'), coalesce(replace(replace(kaufdatum, '\', '\\'), ';', '\;'), '\N'), coalesce(replace(replace(kreditkarte, '\', '\\'), ';', '\;'), '\N'), coalesce(replace(replace(gueltigbis, '\', '\\'), ';', '\;'), '\N'), coalesce(replace(replace(kkfirma, '\', '\\'), ';', '\;'), '\N'), coalesce(replace(replace(produktid, '\', '\\'), ';', '\;'), '\N'), coalesce(replace(replace(menge, '\', '\\'), ';', '\;'), '\N'), coalesce(replace(replace(preis, '\', '\\'), ';', '\;'), '\N'), coalesce(replace(replace(rabatt, '\', '\\'), ';', '\;'), '\N')) AS raw_data, true AS field_count_ok
    FROM roadshow_bestellung
), stamped_load_roadshow_bestellung AS (
    SELECT *, strptime(regexp_extract(file_name, '_(\d{8})_(\d{8})_(\d{6})\.csv$', 2) || regexp_extract(file_name, '_(\d{8})_(\d{8})_(\d{6})\.csv$', 3), '%Y%m%d%H%M%S') AS ldts,
           strptime(regexp_extract(file_name, '_(\d{8})_(\d{8})_(\d{6})\.csv$', 1), '%Y%m%d')::DATE AS edts_in, nullif(trim(bestellungid), '') AS t_bestellungid, nullif(trim(kundeid), '') AS t_kundeid, nullif(trim(vereinspartnerid), '') AS t_vereinspartnerid, nullif(trim(kaufdatum), '') AS t_kaufdatum, nullif(trim(kreditkarte), '') AS t_kreditkarte, nullif(trim(gueltigbis), '') AS t_gueltigbis, nullif(trim(kkfirma), '') AS t_kkfirma, nullif(trim(produktid), '') AS t_produktid, nullif(trim(menge), '') AS t_menge, nullif(trim(preis), '') AS t_preis, nullif(trim(rabatt), '') AS t_rabatt
    FROM raw_load_roadshow_bestellung
), typed_load_roadshow_bestellung AS (
    SELECT *, nullif(trim(bestellungid), '') AS v_bestellungid, nullif(trim(kundeid), '') AS v_kundeid, nullif(trim(vereinspartnerid), '') AS v_vereinspartnerid, CASE WHEN regexp_full_match(nullif(trim(kaufdatum), ''), '\d{2}\.\d{2}\.\d{4}') THEN try_strptime(nullif(trim(kaufdatum), ''), '%d.%m.%Y')::DATE END AS v_kaufdatum, nullif(trim(kreditkarte), '') AS v_kreditkarte, nullif(trim(gueltigbis), '') AS v_gueltigbis, nullif(trim(kkfirma), '') AS v_kkfirma, nullif(trim(produktid), '') AS v_produktid, TRY_CAST(nullif(trim(menge), '') AS DECIMAL(38,0)) AS v_menge, TRY_CAST(nullif(trim(preis), '') AS DECIMAL(20,8)) AS v_preis, TRY_CAST(nullif(trim(rabatt), '') AS DECIMAL(20,8)) AS v_rabatt,
           NOT field_count_ok OR (t_kaufdatum IS NOT NULL AND v_kaufdatum IS NULL) OR (t_menge IS NOT NULL AND v_menge IS NULL) OR (t_preis IS NOT NULL AND v_preis IS NULL) OR (t_rabatt IS NOT NULL AND v_rabatt IS NULL) AS type_failed,
           CASE WHEN field_count_ok THEN concat_ws(', ', CASE WHEN t_kaufdatum IS NOT NULL AND v_kaufdatum IS NULL THEN 'kaufdatum' END, CASE WHEN t_menge IS NOT NULL AND v_menge IS NULL THEN 'menge' END, CASE WHEN t_preis IS NOT NULL AND v_preis IS NULL THEN 'preis' END, CASE WHEN t_rabatt IS NOT NULL AND v_rabatt IS NULL THEN 'rabatt' END) ELSE 'field_count' END AS type_names,
           dense_rank() OVER (PARTITION BY ldts, t_bestellungid, t_produktid ORDER BY file_name, row_number) = 1 AS dub_ok,
           t_bestellungid IS NOT NULL AND t_produktid IS NOT NULL AS key_ok
    FROM stamped_load_roadshow_bestellung
), load_roadshow_bestellung AS (
    SELECT v_bestellungid AS bestellungid, v_kundeid AS kundeid, v_vereinspartnerid AS vereinspartnerid, v_kaufdatum AS kaufdatum, v_kreditkarte AS kreditkarte, v_gueltigbis AS gueltigbis, v_kkfirma AS kkfirma, v_produktid AS produktid, v_menge AS menge, v_preis AS preis, v_rabatt AS rabatt, ldts, edts_in, file_name AS rsrc, row_number, raw_data,
           dub_ok AS is_dub_check_ok, key_ok AS is_key_check_ok, dub_ok AND key_ok AND NOT type_failed AS is_check_ok,
           list_filter([CASE WHEN NOT dub_ok THEN '{"dub_check": "ldts, bestellungid, produktid"}' END, CASE WHEN NOT key_ok THEN '{"key_check": "bestellungid, produktid"}' END,
                        CASE WHEN type_failed THEN '{"type_check": "' || type_names || '"}' END], lambda x: x IS NOT NULL) AS chk_all_msg
    FROM typed_load_roadshow_bestellung
)
SELECT * FROM load_roadshow_bestellung
