SELECT g.folio, g.fecha_carta, b.vence, b.vence <= DATE '2025-06-30' AS vencida
FROM gestiones g,
     LATERAL (SELECT max(CAST(x AS DATE)) AS vence FROM (
                SELECT x FROM generate_series(CAST(g.fecha_carta AS TIMESTAMP) + INTERVAL 1 DAY,
                                              CAST(g.fecha_carta AS TIMESTAMP) + INTERVAL 14 DAY, INTERVAL 1 DAY) s(x)
                WHERE isodow(x) <= 5 ORDER BY x LIMIT 5) w) b
WHERE g.fecha_carta IS NOT NULL
