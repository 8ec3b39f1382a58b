SELECT fecha, lag(fecha) OVER w AS fecha_previa, CAST(fecha - lag(fecha) OVER w AS INTEGER) AS dias,
       CAST(total_vencido - lag(total_vencido) OVER w AS DECIMAL(19,2)) AS delta_vencido,
       CAST(expedientes_vencidos - lag(expedientes_vencidos) OVER w AS INTEGER) AS delta_folios,
       CAST(total_cartera - lag(total_cartera) OVER w AS DECIMAL(19,2)) AS delta_cartera
FROM snapshots_cartera WINDOW w AS (ORDER BY fecha)
