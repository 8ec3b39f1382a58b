SELECT CAST(count(*) FILTER (WHERE status = 'Cobranza') AS BIGINT) AS expedientes_cobranza,
       CAST(coalesce(sum(mensualidad) FILTER (WHERE status = 'Cobranza'), 0) AS DECIMAL(28,2)) AS total_esperado
FROM expedientes
