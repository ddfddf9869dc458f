-- Sales, requested, delivery and reporting date dimensions for March 2022.
SELECT role, g.day::DATE AS role_date, year(g.day)::VARCHAR || '-' || month(g.day)::VARCHAR AS role_month,
       year(g.day)::INTEGER AS role_year, year(g.day)::VARCHAR || '-' || weekofyear(g.day + INTERVAL 1 DAY)::VARCHAR AS role_week
FROM (VALUES ('sales'), ('requested'), ('delivery'), ('reporting')) AS r(role),
     generate_series(DATE '2022-03-01', DATE '2022-04-01', INTERVAL 1 DAY) AS g(day)
