WITH p AS (
  SELECT sv.monto_vencido,
         CASE WHEN sv.parcialidades_vencidas >= 4 THEN 'critico' WHEN sv.parcialidades_vencidas = 3 THEN 'alto'
              WHEN sv.parcialidades_vencidas = 2 THEN 'medio' ELSE 'bajo' END AS nivel_riesgo
  FROM saldos_vencidos sv LEFT JOIN gestiones g ON g.folio = sv.folio
  WHERE coalesce(g.estatus, 'sin_gestion') NOT IN ('rescindido', 'regularizado'))
SELECT
  (SELECT CAST(count(*) AS BIGINT) FROM expedientes WHERE status = 'Cobranza') AS expedientes_cobranza,
  (SELECT CAST(coalesce(sum(mensualidad), 0) AS DECIMAL(28,2)) FROM expedientes WHERE status = 'Cobranza') AS total_esperado,
  (SELECT CAST(count(*) AS BIGINT) FROM p) AS folios_vencidos,
  (SELECT CAST(coalesce(sum(monto_vencido), 0) AS DECIMAL(28,2)) FROM p) AS total_vencido,
  (SELECT CAST(count(*) AS BIGINT) FROM compromisos WHERE estatus = 'pendiente') AS compromisos_pendientes,
  (SELECT CAST(count(*) AS BIGINT) FROM compromisos WHERE estatus = 'pendiente' AND fecha_compromiso < DATE '2025-06-30') AS compromisos_vencidos,
  (SELECT CAST(coalesce(sum(monto), 0) AS DECIMAL(28,2)) FROM compromisos WHERE estatus = 'pendiente') AS monto_pendiente,
  (SELECT CAST(count(*) AS BIGINT) FROM p WHERE nivel_riesgo = 'critico') AS critico,
  (SELECT CAST(count(*) AS BIGINT) FROM p WHERE nivel_riesgo = 'alto') AS alto,
  (SELECT CAST(count(*) AS BIGINT) FROM p WHERE nivel_riesgo = 'medio') AS medio,
  (SELECT CAST(count(*) AS BIGINT) FROM p WHERE nivel_riesgo = 'bajo') AS bajo
