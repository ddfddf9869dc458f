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
),
lines_load_webshop_produkt AS (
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
), u AS (SELECT nullif(upper(trim(produktid)), '') AS bk, md5('"' || replace(replace(nullif(upper(trim(produktid)), ''), '\', '\\'), '"', '\"') || '"') AS hk, ldts, 0 AS src_rank, row_number, rsrc FROM load_roadshow_bestellung WHERE is_check_ok AND nullif(upper(trim(produktid)), '') IS NOT NULL UNION ALL SELECT nullif(upper(trim(produktid)), '') AS bk, md5('"' || replace(replace(nullif(upper(trim(produktid)), ''), '\', '\\'), '"', '\"') || '"') AS hk, ldts, 1 AS src_rank, row_number, rsrc FROM load_webshop_position WHERE is_check_ok AND nullif(upper(trim(produktid)), '') IS NOT NULL UNION ALL SELECT nullif(upper(trim(produktid)), '') AS bk, md5('"' || replace(replace(nullif(upper(trim(produktid)), ''), '\', '\\'), '"', '\"') || '"') AS hk, ldts, 2 AS src_rank, row_number, rsrc FROM load_webshop_produkt WHERE is_check_ok AND nullif(upper(trim(produktid)), '') IS NOT NULL)
SELECT hk AS hk_product_h, bk AS product_bk, ldts, rsrc FROM (
    SELECT *, row_number() OVER (PARTITION BY bk ORDER BY ldts, src_rank, row_number, rsrc) AS rn FROM u
) WHERE rn = 1
