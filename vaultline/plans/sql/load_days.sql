-- Distinct days with at least one accepted row over all feeds.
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
),
raw_load_webshop_wohnort AS (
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
),
raw_load_webshop_lieferadresse AS (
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
raw_load_roadshow_bestellung AS (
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
),
lines_load_webshop_produktkategorie AS (
    SELECT file_name, line_no, line, list_transform(regexp_extract_all(';' || line, ';((?:[^;\\]|\\.|\\$)*)', 1), lambda x: CASE WHEN x = '\N' THEN NULL ELSE regexp_replace(x, '\\([;\\])', '\1', 'g') END) AS fs
    FROM feed_lines WHERE starts_with(file_name, 'ldts/webshop/produktkategorie/') AND line_no > 1
), raw_load_webshop_produktkategorie AS (
    SELECT CASE WHEN len(fs) = 3 THEN fs[1] END AS katid, CASE WHEN len(fs) = 3 THEN fs[2] END AS oberkatid, CASE WHEN len(fs) = 3 THEN fs[3] END AS name, file_name, line_no AS row_number, line AS raw_data, len(fs) = 3 AS field_count_ok
    FROM lines_load_webshop_produktkategorie
), stamped_load_webshop_produktkategorie AS (
    SELECT *, strptime(regexp_extract(file_name, '_(\d{8})_(\d{8})_(\d{6})\.csv$', 2) || regexp_extract(file_name, '_(\d{8})_(\d{8})_(\d{6})\.csv$', 3), '%Y%m%d%H%M%S') AS ldts,
           strptime(regexp_extract(file_name, '_(\d{8})_(\d{8})_(\d{6})\.csv$', 1), '%Y%m%d')::DATE AS edts_in, nullif(trim(katid), '') AS t_katid, nullif(trim(oberkatid), '') AS t_oberkatid, nullif(trim(name), '') AS t_name
    FROM raw_load_webshop_produktkategorie
), typed_load_webshop_produktkategorie AS (
    SELECT *, nullif(trim(katid), '') AS v_katid, nullif(trim(oberkatid), '') AS v_oberkatid, nullif(trim(name), '') AS v_name,
           NOT field_count_ok OR false AS type_failed,
           CASE WHEN field_count_ok THEN '' ELSE 'field_count' END AS type_names,
           dense_rank() OVER (PARTITION BY ldts, t_katid ORDER BY file_name, row_number) = 1 AS dub_ok,
           t_katid IS NOT NULL AS key_ok
    FROM stamped_load_webshop_produktkategorie
), load_webshop_produktkategorie AS (
    SELECT v_katid AS katid, v_oberkatid AS oberkatid, v_name AS name, ldts, edts_in, file_name AS rsrc, row_number, raw_data,
           dub_ok AS is_dub_check_ok, key_ok AS is_key_check_ok, dub_ok AND key_ok AND NOT type_failed AS is_check_ok,
           list_filter([CASE WHEN NOT dub_ok THEN '{"dub_check": "ldts, katid"}' END, CASE WHEN NOT key_ok THEN '{"key_check": "katid"}' END,
                        CASE WHEN type_failed THEN '{"type_check": "' || type_names || '"}' END], lambda x: x IS NOT NULL) AS chk_all_msg
    FROM typed_load_webshop_produktkategorie
),
lines_load_webshop_ref_produkt_typ AS (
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
),
lines_load_webshop_lieferdienst AS (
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
),
lines_load_misc_kategorie_termintreue AS (
    SELECT file_name, line_no, line, list_transform(regexp_extract_all(';' || line, ';((?:[^;\\]|\\.|\\$)*)', 1), lambda x: CASE WHEN x = '\N' THEN NULL ELSE regexp_replace(x, '\\([;\\])', '\1', 'g') END) AS fs
    FROM feed_lines WHERE starts_with(file_name, 'ldts/misc/kategorie_termintreue/') AND line_no > 1
), raw_load_misc_kategorie_termintreue AS (
    SELECT CASE WHEN len(fs) = 4 THEN fs[1] END AS anzahl_tage_von, CASE WHEN len(fs) = 4 THEN fs[2] END AS anzahl_tage_bis, CASE WHEN len(fs) = 4 THEN fs[3] END AS bezeichnung, CASE WHEN len(fs) = 4 THEN fs[4] END AS bewertung, file_name, line_no AS row_number, line AS raw_data, len(fs) = 4 AS field_count_ok
    FROM lines_load_misc_kategorie_termintreue
), stamped_load_misc_kategorie_termintreue AS (
    SELECT *, strptime(regexp_extract(file_name, '_(\d{8})_(\d{8})_(\d{6})\.csv$', 2) || regexp_extract(file_name, '_(\d{8})_(\d{8})_(\d{6})\.csv$', 3), '%Y%m%d%H%M%S') AS ldts,
           strptime(regexp_extract(file_name, '_(\d{8})_(\d{8})_(\d{6})\.csv$', 1), '%Y%m%d')::DATE AS edts_in, nullif(trim(anzahl_tage_von), '') AS t_anzahl_tage_von, nullif(trim(anzahl_tage_bis), '') AS t_anzahl_tage_bis, nullif(trim(bezeichnung), '') AS t_bezeichnung, nullif(trim(bewertung), '') AS t_bewertung
    FROM raw_load_misc_kategorie_termintreue
), typed_load_misc_kategorie_termintreue AS (
    SELECT *, nullif(trim(anzahl_tage_von), '') AS v_anzahl_tage_von, nullif(trim(anzahl_tage_bis), '') AS v_anzahl_tage_bis, nullif(trim(bezeichnung), '') AS v_bezeichnung, nullif(trim(bewertung), '') AS v_bewertung,
           NOT field_count_ok OR false AS type_failed,
           CASE WHEN field_count_ok THEN '' ELSE 'field_count' END AS type_names,
           dense_rank() OVER (PARTITION BY ldts, t_bewertung ORDER BY file_name, row_number) = 1 AS dub_ok,
           t_bewertung IS NOT NULL AS key_ok
    FROM stamped_load_misc_kategorie_termintreue
), load_misc_kategorie_termintreue AS (
    SELECT v_anzahl_tage_von AS anzahl_tage_von, v_anzahl_tage_bis AS anzahl_tage_bis, v_bezeichnung AS bezeichnung, v_bewertung AS bewertung, ldts, edts_in, file_name AS rsrc, row_number, raw_data,
           dub_ok AS is_dub_check_ok, key_ok AS is_key_check_ok, dub_ok AND key_ok AND NOT type_failed AS is_check_ok,
           list_filter([CASE WHEN NOT dub_ok THEN '{"dub_check": "ldts, bewertung"}' END, CASE WHEN NOT key_ok THEN '{"key_check": "bewertung"}' END,
                        CASE WHEN type_failed THEN '{"type_check": "' || type_names || '"}' END], lambda x: x IS NOT NULL) AS chk_all_msg
    FROM typed_load_misc_kategorie_termintreue
)
SELECT DISTINCT ldts::DATE AS load_date FROM (SELECT ldts FROM load_webshop_kunde WHERE is_check_ok UNION ALL SELECT ldts FROM load_webshop_wohnort WHERE is_check_ok UNION ALL SELECT ldts FROM load_webshop_lieferadresse WHERE is_check_ok UNION ALL SELECT ldts FROM load_webshop_bestellung WHERE is_check_ok UNION ALL SELECT ldts FROM load_webshop_position WHERE is_check_ok UNION ALL SELECT ldts FROM load_webshop_lieferung WHERE is_check_ok UNION ALL SELECT ldts FROM load_roadshow_bestellung WHERE is_check_ok UNION ALL SELECT ldts FROM load_webshop_produkt WHERE is_check_ok UNION ALL SELECT ldts FROM load_webshop_produktkategorie WHERE is_check_ok UNION ALL SELECT ldts FROM load_webshop_ref_produkt_typ WHERE is_check_ok UNION ALL SELECT ldts FROM load_webshop_lieferdienst WHERE is_check_ok UNION ALL SELECT ldts FROM load_webshop_vereinspartner WHERE is_check_ok UNION ALL SELECT ldts FROM load_misc_kategorie_termintreue WHERE is_check_ok)
