WITH p AS (
  SELECT sv.folio, sv.cliente, sv.unidad, sv.monto_vencido,
         CASE WHEN sv.parcialidades_vencidas >= 4 THEN 'critico' WHEN sv.parcialidades_vencidas = 3 THEN 'alto'
              WHEN sv.parcialidades_vencidas = 2 THEN 'medio' ELSE 'bajo' END AS nivel_riesgo
  FROM saldos_vencidos sv LEFT JOIN gestiones g ON g.folio = sv.folio
  WHERE coalesce(g.estatus, 'sin_gestion') NOT IN ('rescindido', 'regularizado'))
SELECT folio, cliente, unidad, nivel_riesgo, monto_vencido FROM p
WHERE nivel_riesgo = 'critico'
  AND (contains(folio, lower('Lt 1')) OR contains(lower(cliente), lower('Lt 1')) OR contains(lower(unidad), lower('Lt 1')))
