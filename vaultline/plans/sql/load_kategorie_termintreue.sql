-- Typed, checked and lineage-stamped rows of every misc/kategorie_termintreue delivery.
WITH lines_load_misc_kategorie_termintreue AS (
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
SELECT * FROM load_misc_kategorie_termintreue
