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
raw_load_webshop_kunde AS (
    SELECT DISTINCT kundeid, vereinspartnerid, vorname, name, geschlecht, geburtsdatum, telefon, mobil, email, kreditkarte, gueltigbis, kkfirma, file_name, row_number,
           concat_ws(';', coalesce(replace(replace(kundeid, '\', '\\'), ';', '\;'), '\N'), coalesce(replace(replace(vereinspartnerid, '\', '\\'), ';', '\;'), '\N'), coalesce(replace(replace(vorname, '\', '\\'), ';', '\;'), '\N'), coalesce(replace(replace(name, '\', '\\'), ';', '\;'), '\N'), coalesce(replace(replace(geschlecht, '\', '\\'), ';', '\;'), '\N'), coalesce(replace(replace(geburtsdatum, '\', '\\'), ';', '\;'), '\N'), coalesce(replace(replace(telefon, '\', '\\'), ';', '\;'), '\N'), coalesce(replace(replace(mobil, '\', '\\'), ';', '\;'), '\N'), coalesce(replace(replace(email, '\', '\\'), ';', '\;'), '\N'), coalesce(replace(replace(kreditkarte, '\', '\\'), ';', '\;'), '\N'), coalesce(replace(replace(gueltigbis, '\', '\\'), ';', '\;'), '\N'), coalesce(replace(replace(kkfirma, '\', '\\'), ';', '\;'), '\N')) AS raw_data, true AS field_count_ok
    FROM kunde
), stamped_load_webshop_kunde AS (
    SELECT *, strptime(regexp_extract(file_name, '_(\d{8})_(\d{8})_(\d{6})\.csv$', 2) || regexp_extract(file_name, '_(\d{8})_(\d{8})_(\d{6})\.csv$', 3), '%Y%m%d%H%M%S') AS ldts,
           strptime(regexp_extract(file_name, '_(\d{8})_(\d{8})_(\d{6})\.csv$', 1), '%Y%m%d')::DATE AS edts_in, nullif(trim(kundeid), '') AS t_kundeid, nullif(trim(vereinspartnerid), '') AS t_vereinspartnerid, nullif(trim(vorname), '') AS t_vorname, nullif(trim(name), '') AS t_name, nullif(trim(geschlecht), '') AS t_geschlecht, nullif(trim(geburtsdatum), '') AS t_geburtsdatum, nullif(trim(telefon), '') AS t_telefon, nullif(trim(mobil), '') AS t_mobil, nullif(trim(email), '') AS t_email, nullif(trim(kreditkarte), '') AS t_kreditkarte, nullif(trim(gueltigbis), '') AS t_gueltigbis, nullif(trim(kkfirma), '') AS t_kkfirma
    FROM raw_load_webshop_kunde
), typed_load_webshop_kunde AS (
    SELECT *, nullif(trim(kundeid), '') AS v_kundeid, nullif(trim(vereinspartnerid), '') AS v_vereinspartnerid, nullif(trim(vorname), '') AS v_vorname, nullif(trim(name), '') AS v_name, nullif(trim(geschlecht), '') AS v_geschlecht, CASE WHEN regexp_full_match(nullif(trim(geburtsdatum), ''), '\d{2}\.\d{2}\.\d{4}') THEN try_strptime(nullif(trim(geburtsdatum), ''), '%d.%m.%Y')::DATE END AS v_geburtsdatum, nullif(trim(telefon), '') AS v_telefon, nullif(trim(mobil), '') AS v_mobil, nullif(trim(email), '') AS v_email, nullif(trim(kreditkarte), '') AS v_kreditkarte, nullif(trim(gueltigbis), '') AS v_gueltigbis, nullif(trim(kkfirma), '') AS v_kkfirma,
           NOT field_count_ok OR (t_geburtsdatum IS NOT NULL AND v_geburtsdatum IS NULL) AS type_failed,
           CASE WHEN field_count_ok THEN concat_ws(', ', CASE WHEN t_geburtsdatum IS NOT NULL AND v_geburtsdatum IS NULL THEN 'geburtsdatum' END) ELSE 'field_count' END AS type_names,
           dense_rank() OVER (PARTITION BY ldts, t_kundeid ORDER BY file_name, row_number) = 1 AS dub_ok,
           t_kundeid IS NOT NULL AS key_ok
    FROM stamped_load_webshop_kunde
), load_webshop_kunde AS (
    SELECT v_kundeid AS kundeid, v_vereinspartnerid AS vereinspartnerid, v_vorname AS vorname, v_name AS name, v_geschlecht AS geschlecht, v_geburtsdatum AS geburtsdatum, v_telefon AS telefon, v_mobil AS mobil, v_email AS email, v_kreditkarte AS kreditkarte, v_gueltigbis AS gueltigbis, v_kkfirma AS kkfirma, ldts, edts_in, file_name AS rsrc, row_number, raw_data,
           dub_ok AS is_dub_check_ok, key_ok AS is_key_check_ok, dub_ok AND key_ok AND NOT type_failed AS is_check_ok,
           list_filter([CASE WHEN NOT dub_ok THEN '{"dub_check": "ldts, kundeid"}' END, CASE WHEN NOT key_ok THEN '{"key_check": "kundeid"}' END,
                        CASE WHEN type_failed THEN '{"type_check": "' || type_names || '"}' END], lambda x: x IS NOT NULL) AS chk_all_msg
    FROM typed_load_webshop_kunde
),
lines_load_webshop_vereinspartner AS (
    SELECT file_name, line_no, line, list_transform(regexp_extract_all(';' || line, ';((?:[^;\\]|\\.|\\$)*)', 1), lambda x: CASE WHEN x = '\N' THEN NULL ELSE regexp_replace(x, '\\([;\\])', '\1', 'g') END) AS fs
    FROM feed_lines WHERE starts_with(file_name, 'ldts/webshop/vereinspartner/') AND line_no > 1
), raw_load_webshop_vereinspartner AS (
    SELECT CASE WHEN len(fs) = 5 THEN fs[1] END AS vereinspartnerid, CASE WHEN len(fs) = 5 THEN fs[2] END AS kundeidverein, CASE WHEN len(fs) = 5 THEN fs[3] END AS rabatt1, CASE WHEN len(fs) = 5 THEN fs[4] END AS rabatt2, CASE WHEN len(fs) = 5 THEN fs[5] END AS rabatt3, file_name, line_no AS row_number, line AS raw_data, len(fs) = 5 AS field_count_ok
    FROM lines_load_webshop_vereinspartner
), stamped_load_webshop_vereinspartner AS (
    SELECT *, strptime(regexp_extract(file_name, '_(\d{8})_(\d{8})_(\d{6})\.csv$', 2) || regexp_extract(file_name, '_(\d{8})_(\d{8})_(\d{6})\.csv$', 3), '%Y%m%d%H%M%S') AS ldts,
           strptime(regexp_extract(file_name, '_(\d{8})_(\d{8})_(\d{6})\.csv$', 1), '%Y%m%d')::DATE AS edts_in, nullif(trim(vereinspartnerid), '') AS t_vereinspartnerid, nullif(trim(kundeidverein), '') AS t_kundeidverein, nullif(trim(rabatt1), '') AS t_rabatt1, nullif(trim(rabatt2), '') AS t_rabatt2, nullif(trim(rabatt3), '') AS t_rabatt3
    FROM raw_load_webshop_vereinspartner
), typed_load_webshop_vereinspartner AS (
    SELECT *, nullif(trim(vereinspartnerid), '') AS v_vereinspartnerid, nullif(trim(kundeidverein), '') AS v_kundeidverein, TRY_CAST(nullif(trim(rabatt1), '') AS DECIMAL(38,0)) AS v_rabatt1, TRY_CAST(nullif(trim(rabatt2), '') AS DECIMAL(38,0)) AS v_rabatt2, TRY_CAST(nullif(trim(rabatt3), '') AS DECIMAL(38,0)) AS v_rabatt3,
           NOT field_count_ok OR (t_rabatt1 IS NOT NULL AND v_rabatt1 IS NULL) OR (t_rabatt2 IS NOT NULL AND v_rabatt2 IS NULL) OR (t_rabatt3 IS NOT NULL AND v_rabatt3 IS NULL) AS type_failed,
           CASE WHEN field_count_ok THEN concat_ws(', ', CASE WHEN t_rabatt1 IS NOT NULL AND v_rabatt1 IS NULL THEN 'rabatt1' END, CASE WHEN t_rabatt2 IS NOT NULL AND v_rabatt2 IS NULL THEN 'rabatt2' END, CASE WHEN t_rabatt3 IS NOT NULL AND v_rabatt3 IS NULL THEN 'rabatt3' END) ELSE 'field_count' END AS type_names,
           dense_rank() OVER (PARTITION BY ldts, t_vereinspartnerid, t_kundeidverein ORDER BY file_name, row_number) = 1 AS dub_ok,
           t_vereinspartnerid IS NOT NULL AS key_ok
    FROM stamped_load_webshop_vereinspartner
), load_webshop_vereinspartner AS (
    SELECT v_vereinspartnerid AS vereinspartnerid, v_kundeidverein AS kundeidverein, v_rabatt1 AS rabatt1, v_rabatt2 AS rabatt2, v_rabatt3 AS rabatt3, ldts, edts_in, file_name AS rsrc, row_number, raw_data,
           dub_ok AS is_dub_check_ok, key_ok AS is_key_check_ok, dub_ok AND key_ok AND NOT type_failed AS is_check_ok,
           list_filter([CASE WHEN NOT dub_ok THEN '{"dub_check": "ldts, vereinspartnerid, kundeidverein"}' END, CASE WHEN NOT key_ok THEN '{"key_check": "vereinspartnerid"}' END,
                        CASE WHEN type_failed THEN '{"type_check": "' || type_names || '"}' END], lambda x: x IS NOT NULL) AS chk_all_msg
    FROM typed_load_webshop_vereinspartner
), u AS (SELECT nullif(upper(trim(vereinspartnerid)), '') AS bk, md5('"' || replace(replace(nullif(upper(trim(vereinspartnerid)), ''), '\', '\\'), '"', '\"') || '"') AS hk, ldts, 0 AS src_rank, row_number, rsrc FROM load_roadshow_bestellung WHERE is_check_ok AND nullif(upper(trim(vereinspartnerid)), '') IS NOT NULL UNION ALL SELECT nullif(upper(trim(vereinspartnerid)), '') AS bk, md5('"' || replace(replace(nullif(upper(trim(vereinspartnerid)), ''), '\', '\\'), '"', '\"') || '"') AS hk, ldts, 1 AS src_rank, row_number, rsrc FROM load_webshop_kunde WHERE is_check_ok AND nullif(upper(trim(vereinspartnerid)), '') IS NOT NULL UNION ALL SELECT nullif(upper(trim(vereinspartnerid)), '') AS bk, md5('"' || replace(replace(nullif(upper(trim(vereinspartnerid)), ''), '\', '\\'), '"', '\"') || '"') AS hk, ldts, 2 AS src_rank, row_number, rsrc FROM load_webshop_vereinspartner WHERE is_check_ok AND nullif(upper(trim(vereinspartnerid)), '') IS NOT NULL)
SELECT hk AS hk_associationpartner_h, bk AS associationpartner_bk, ldts, rsrc FROM (
    SELECT *, row_number() OVER (PARTITION BY bk ORDER BY ldts, src_rank, row_number, rsrc) AS rn FROM u
) WHERE rn = 1
