-- First arrival of every key combination of the link.
WITH raw_load_webshop_kunde AS (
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
), u AS (SELECT md5(coalesce('"' || replace(replace(CASE WHEN nullif(upper(trim(kundeid)), '') IS NOT NULL THEN nullif(upper(trim(kundeid)), '') END, '\', '\\'), '"', '\"') || '"', '~') || ',' || coalesce('"' || replace(replace(CASE WHEN nullif(upper(trim(vereinspartnerid)), '') IS NOT NULL THEN nullif(upper(trim(vereinspartnerid)), '') END, '\', '\\'), '"', '\"') || '"', '~')) AS hk_customer_associationpartner_l, CASE WHEN nullif(upper(trim(kundeid)), '') IS NOT NULL THEN md5('"' || replace(replace(nullif(upper(trim(kundeid)), ''), '\', '\\'), '"', '\"') || '"') ELSE '00000000000000000000000000000000' END AS hk_customer_h, CASE WHEN nullif(upper(trim(kundeid)), '') IS NOT NULL THEN nullif(upper(trim(kundeid)), '') END AS customer_bk, CASE WHEN nullif(upper(trim(vereinspartnerid)), '') IS NOT NULL THEN md5('"' || replace(replace(nullif(upper(trim(vereinspartnerid)), ''), '\', '\\'), '"', '\"') || '"') ELSE '00000000000000000000000000000000' END AS hk_associationpartner_h, CASE WHEN nullif(upper(trim(vereinspartnerid)), '') IS NOT NULL THEN nullif(upper(trim(vereinspartnerid)), '') END AS associationpartner_bk, ldts, rsrc, row_number, 0 AS src_rank FROM load_webshop_kunde WHERE is_check_ok AND nullif(upper(trim(kundeid)), '') IS NOT NULL)
SELECT hk_customer_associationpartner_l, hk_customer_h, hk_associationpartner_h, customer_bk, associationpartner_bk, ldts, rsrc FROM (
    SELECT *, row_number() OVER (PARTITION BY hk_customer_associationpartner_l ORDER BY ldts, src_rank, row_number, rsrc) AS rn FROM u
) WHERE rn = 1
