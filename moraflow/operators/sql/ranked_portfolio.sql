WITH p AS (
  SELECT sv.folio, sv.cliente, sv.parcialidades_vencidas, sv.monto_vencido,
         CASE WHEN sv.parcialidades_vencidas >= 4 THEN 'critico' WHEN sv.parcialidades_vencidas = 3 THEN 'alto'
              WHEN sv.parcialidades_vencidas = 2 THEN 'medio' ELSE 'bajo' END AS nivel_riesgo
  FROM saldos_vencidos sv LEFT JOIN gestiones g ON g.folio = sv.folio
  WHERE coalesce(g.estatus, 'sin_gestion') NOT IN ('rescindido', 'regularizado'))
SELECT CAST(row_number() OVER (ORDER BY parcialidades_vencidas DESC NULLS FIRST, monto_vencido DESC NULLS FIRST,
                               folio) AS INTEGER) AS posicion,
       folio, cliente, parcialidades_vencidas, monto_vencido, nivel_riesgo
FROM p
