-- Fiscal year (from 1 February, named for the year it ends in), quarter and month of every day.
WITH paths AS (
    SELECT file_name FROM kunde UNION SELECT file_name FROM wohnort UNION SELECT file_name FROM lieferadresse
    UNION SELECT file_name FROM bestellung UNION SELECT file_name FROM bestellposition
    UNION SELECT file_name FROM lieferung UNION SELECT file_name FROM roadshow_bestellung
    UNION SELECT file_name FROM feed_lines
), last_day AS (
    SELECT max(strptime(regexp_extract(file_name, '_(\d{8})_(\d{8})_(\d{6})\.csv$', 2), '%Y%m%d')::DATE) AS d FROM paths
), days AS (
    SELECT g.day::DATE AS date_day FROM last_day,
         generate_series(DATE '2022-01-01', greatest(DATE '2023-12-31', (last_day.d + INTERVAL 1 YEAR)::DATE), INTERVAL 1 DAY) AS g(day)
), f AS (
    SELECT date_day,
           CASE WHEN month(date_day) = 1 THEN year(date_day) ELSE year(date_day) + 1 END AS fiscal_year,
           CASE WHEN month(date_day) = 1 THEN 12 ELSE month(date_day) - 1 END AS fiscal_month
    FROM days
)
SELECT date_day, fiscal_year::INTEGER AS fiscal_year, ((fiscal_month + 2) // 3)::INTEGER AS fiscal_quarter,
       fiscal_month::INTEGER AS fiscal_month,
       'FY' || lpad((fiscal_year % 100)::VARCHAR, 2, '0') || '-Q' || ((fiscal_month + 2) // 3)::VARCHAR AS fiscal_quarter_label,
       'FY' || lpad((fiscal_year % 100)::VARCHAR, 2, '0') || '-' || strftime(date_day, '%b') AS fiscal_month_label,
       fiscal_year::VARCHAR || '-Q' || ((fiscal_month + 2) // 3)::VARCHAR AS quarter_label
FROM f
