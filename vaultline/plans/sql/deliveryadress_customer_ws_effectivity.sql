-- Validity intervals of the relationship in the full extract, the driving key closing older partners.
WITH raw_load_webshop_lieferadresse AS (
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
d AS (SELECT ldts, min(rsrc) AS d_rsrc, row_number() OVER (ORDER BY ldts) AS idx FROM load_webshop_lieferadresse GROUP BY ldts),
pr AS (
    SELECT md5(coalesce('"' || replace(replace(CASE WHEN nullif(upper(trim(lieferadrid)), '') IS NOT NULL THEN nullif(upper(trim(lieferadrid)), '') END, '\', '\\'), '"', '\"') || '"', '~') || ',' || coalesce('"' || replace(replace(CASE WHEN nullif(upper(trim(kundeid)), '') IS NOT NULL THEN nullif(upper(trim(kundeid)), '') END, '\', '\\'), '"', '\"') || '"', '~')) AS hk, CASE WHEN nullif(upper(trim(kundeid)), '') IS NOT NULL THEN nullif(upper(trim(kundeid)), '') END AS drv, CASE WHEN nullif(upper(trim(lieferadrid)), '') IS NOT NULL THEN nullif(upper(trim(lieferadrid)), '') END AS oth, ldts, rsrc, row_number
    FROM load_webshop_lieferadresse WHERE is_check_ok AND nullif(upper(trim(kundeid)), '') IS NOT NULL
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
SELECT hk AS hk_deliveryadress_customer_l, drv AS customer_bk, oth AS deliveryadress_bk, ldts,
       coalesce(least(end_self, end_switch) - INTERVAL 1 MICROSECOND, TIMESTAMP '8888-12-31 23:59:59') AS ledts,
       end_self IS NULL AND end_switch IS NULL AS is_current, rsrc
FROM ends
