-- First arrival of every business key over all sources.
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
),
raw_load_webshop_bestellung AS (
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
),
raw_load_webshop_position AS (
    SELECT DISTINCT bestellungid, posid, produktid, spezlieferadrid, menge, preis, file_name, row_number,
           concat_ws(';', coalesce(replace(replace(bestellungid, '\', '\\'), ';', '\;'), '\N'), coalesce(replace(replace(posid, '\', '\\'), ';', '\;'), '\N'), coalesce(replace(replace(produktid, '\', '\\'), ';', '\;'), '\N'), coalesce(replace(replace(spezlieferadrid, '\', '\\'), ';', '\;'), '\N'), coalesce(replace(replace(menge, '\', '\\'), ';', '\;'), '\N'), coalesce(replace(replace(preis, '\', '\\'), ';', '\;'), '\N')) AS raw_data, true AS field_count_ok
    FROM bestellposition
), stamped_load_webshop_position AS (
    SELECT *, strptime(regexp_extract(file_name, '_(\d{8})_(\d{8})_(\d{6})\.csv$', 2) || regexp_extract(file_name, '_(\d{8})_(\d{8})_(\d{6})\.csv$', 3), '%Y%m%d%H%M%S') AS ldts,
           strptime(regexp_extract(file_name, '_(\d{8})_(\d{8})_(\d{6})\.csv$', 1), '%Y%m%d')::DATE AS edts_in, nullif(trim(bestellungid), '') AS t_bestellungid, nullif(trim(posid), '') AS t_posid, nullif(trim(produktid), '') AS t_produktid, nullif(trim(spezlieferadrid), '') AS t_spezlieferadrid, nullif(trim(menge), '') AS t_menge, nullif(trim(preis), '') AS t_preis
    FROM raw_load_webshop_position
), typed_load_webshop_position AS (
    SELECT *, nullif(trim(bestellungid), '') AS v_bestellungid, nullif(trim(posid), '') AS v_posid, nullif(trim(produktid), '') AS v_produktid, TRY_CAST(nullif(trim(spezlieferadrid), '') AS DECIMAL(38,0)) AS v_spezlieferadrid, TRY_CAST(nullif(trim(menge), '') AS DECIMAL(38,0)) AS v_menge, nullif(trim(preis), '') AS v_preis,
           NOT field_count_ok OR (t_spezlieferadrid IS NOT NULL AND v_spezlieferadrid IS NULL) OR (t_menge IS NOT NULL AND v_menge IS NULL) AS type_failed,
           CASE WHEN field_count_ok THEN concat_ws(', ', CASE WHEN t_spezlieferadrid IS NOT NULL AND v_spezlieferadrid IS NULL THEN 'spezlieferadrid' END, CASE WHEN t_menge IS NOT NULL AND v_menge IS NULL THEN 'menge' END) ELSE 'field_count' END AS type_names,
           dense_rank() OVER (PARTITION BY ldts, t_bestellungid, t_posid ORDER BY file_name, row_number) = 1 AS dub_ok,
           t_bestellungid IS NOT NULL AND t_posid IS NOT NULL AS key_ok
    FROM stamped_load_webshop_position
), load_webshop_position AS (
    SELECT v_bestellungid AS bestellungid, v_posid AS posid, v_produktid AS produktid, v_spezlieferadrid AS spezlieferadrid, v_menge AS menge, v_preis AS preis, ldts, edts_in, file_name AS rsrc, row_number, raw_data,
           dub_ok AS is_dub_check_ok, key_ok AS is_key_check_ok, dub_ok AND key_ok AND NOT type_failed AS is_check_ok,
           list_filter([CASE WHEN NOT dub_ok THEN '{"dub_check": "ldts, bestellungid, posid"}' END, CASE WHEN NOT key_ok THEN '{"key_check": "bestellungid, posid"}' END,
                        CASE WHEN type_failed THEN '{"type_check": "' || type_names || '"}' END], lambda x: x IS NOT NULL) AS chk_all_msg
    FROM typed_load_webshop_position
), u AS (SELECT nullif(upper(trim(bestellungid)), '') AS bk, md5('"' || replace(replace(nullif(upper(trim(bestellungid)), ''), '\', '\\'), '"', '\"') || '"') AS hk, ldts, 0 AS src_rank, row_number, rsrc FROM load_roadshow_bestellung WHERE is_check_ok AND nullif(upper(trim(bestellungid)), '') IS NOT NULL UNION ALL SELECT nullif(upper(trim(bestellungid)), '') AS bk, md5('"' || replace(replace(nullif(upper(trim(bestellungid)), ''), '\', '\\'), '"', '\"') || '"') AS hk, ldts, 1 AS src_rank, row_number, rsrc FROM load_webshop_bestellung WHERE is_check_ok AND nullif(upper(trim(bestellungid)), '') IS NOT NULL UNION ALL SELECT nullif(upper(trim(bestellungid)), '') AS bk, md5('"' || replace(replace(nullif(upper(trim(bestellungid)), ''), '\', '\\'), '"', '\"') || '"') AS hk, ldts, 2 AS src_rank, row_number, rsrc FROM load_webshop_lieferung WHERE is_check_ok AND nullif(upper(trim(bestellungid)), '') IS NOT NULL UNION ALL SELECT nullif(upper(trim(bestellungid)), '') AS bk, md5('"' || replace(replace(nullif(upper(trim(bestellungid)), ''), '\', '\\'), '"', '\"') || '"') AS hk, ldts, 3 AS src_rank, row_number, rsrc FROM load_webshop_position WHERE is_check_ok AND nullif(upper(trim(bestellungid)), '') IS NOT NULL)
SELECT hk AS hk_order_h, bk AS order_bk, ldts, rsrc FROM (
    SELECT *, row_number() OVER (PARTITION BY bk ORDER BY ldts, src_rank, row_number, rsrc) AS rn FROM u
) WHERE rn = 1
