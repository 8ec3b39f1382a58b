SELECT CAST(count(*) AS BIGINT) AS pendientes,
       CAST(count(*) FILTER (WHERE fecha_compromiso < DATE '2025-06-30') AS BIGINT) AS vencidos,
       CAST(coalesce(sum(monto), 0) AS DECIMAL(28,2)) AS monto_pendiente
FROM compromisos WHERE estatus = 'pendiente'
