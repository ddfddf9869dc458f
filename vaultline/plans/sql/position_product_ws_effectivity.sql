-- Validity intervals of the relationship in the full extract, the driving key closing older partners.
WITH raw_load_webshop_position AS (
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
d AS (SELECT ldts, min(rsrc) AS d_rsrc, row_number() OVER (ORDER BY ldts) AS idx FROM load_webshop_position GROUP BY ldts),
pr AS (
    SELECT md5(coalesce('"' || replace(replace(CASE WHEN nullif(upper(trim(produktid)), '') IS NOT NULL THEN nullif(upper(trim(produktid)), '') END, '\', '\\'), '"', '\"') || '"', '~') || ',' || coalesce('"' || replace(replace(CASE WHEN nullif(upper(trim(bestellungid)), '') IS NOT NULL AND nullif(upper(trim(posid)), '') IS NOT NULL THEN nullif(upper(trim(bestellungid)), '') END, '\', '\\'), '"', '\"') || '"', '~') || ',' || coalesce('"' || replace(replace(CASE WHEN nullif(upper(trim(bestellungid)), '') IS NOT NULL AND nullif(upper(trim(posid)), '') IS NOT NULL THEN nullif(upper(trim(posid)), '') END, '\', '\\'), '"', '\"') || '"', '~')) AS hk, CASE WHEN nullif(upper(trim(bestellungid)), '') IS NOT NULL AND nullif(upper(trim(posid)), '') IS NOT NULL THEN nullif(upper(trim(bestellungid)), '') || '_' || nullif(upper(trim(posid)), '') END AS drv, CASE WHEN nullif(upper(trim(produktid)), '') IS NOT NULL THEN nullif(upper(trim(produktid)), '') END AS oth, ldts, rsrc, row_number
    FROM load_webshop_position WHERE is_check_ok AND nullif(upper(trim(bestellungid)), '') IS NOT NULL AND nullif(upper(trim(posid)), '') IS NOT NULL
), p1 AS (
    SELECT hk, drv, oth, ldts, min(rsrc) AS rsrc FROM pr GROUP BY ALL
), pi AS (SELECT p1.*, d.idx FROM p1 JOIN d USING (ldts)),
ev AS (SELECT *, lag(idx) OVER w AS prev, lead(idx) OVER w AS nxt FROM pi WINDOW w AS (PARTITION BY hk ORDER BY idx)),
n AS (SELECT max(idx) AS m FROM d),
opens AS (SELECT hk, drv, oth, ldts, rsrc, idx FROM ev WHERE prev IS NULL OR prev < idx - 1),
dels AS (
    SELECT hk, d.ldts AS del_ldts FROM ev, n, d
    WHERE ((ev.nxt IS NULL AND ev.idx < n.m) OR ev.nxt > ev.idx + 1) AND d.idx = ev.idx + 1
),
ends AS (
    SELECT o.*, (SELECT min(x.del_ldts) FROM dels x WHERE x.hk = o.hk AND x.del_ldts > o.ldts) AS end_self,
           (SELECT min(y.ldts) FROM opens y WHERE y.drv = o.drv AND y.ldts > o.ldts) AS end_switch
    FROM opens o
)
SELECT hk AS hk_position_product_l, drv AS position_bk, oth AS product_bk, ldts,
       coalesce(least(end_self, end_switch) - INTERVAL 1 MICROSECOND, TIMESTAMP '8888-12-31 23:59:59') AS ledts,
       end_self IS NULL AND end_switch IS NULL AS is_current, rsrc
FROM ends
