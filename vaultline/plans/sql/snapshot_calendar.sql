-- One snapshot per day at 23:59:59 from 2022-01-01 through the later of 2022-03-31 and the last load day.
WITH paths AS (
    SELECT file_name FROM kunde UNION SELECT file_name FROM wohnort UNION SELECT file_name FROM lieferadresse
    UNION SELECT file_name FROM bestellung UNION SELECT file_name FROM bestellposition
    UNION SELECT file_name FROM lieferung UNION SELECT file_name FROM roadshow_bestellung
    UNION SELECT file_name FROM feed_lines
), last_day AS (
    SELECT max(strptime(regexp_extract(file_name, '_(\d{8})_(\d{8})_(\d{6})\.csv$', 2), '%Y%m%d')::DATE) AS d FROM paths
)
SELECT (day + INTERVAL 86399 SECOND)::TIMESTAMP AS sdts, day::TIMESTAMP AS replacement_sdts
FROM last_day, generate_series(DATE '2022-01-01', greatest(DATE '2022-03-31', last_day.d), INTERVAL 1 DAY) AS g(day)
