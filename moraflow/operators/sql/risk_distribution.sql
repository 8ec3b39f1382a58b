WITH p AS (
  SELECT CASE WHEN sv.parcialidades_vencidas >= 4 THEN 'critico' WHEN sv.parcialidades_vencidas = 3 THEN 'alto'
              WHEN sv.parcialidades_vencidas = 2 THEN 'medio' ELSE 'bajo' END AS nivel_riesgo
  FROM saldos_vencidos sv LEFT JOIN gestiones g ON g.folio = sv.folio
  WHERE coalesce(g.estatus, 'sin_gestion') NOT IN ('rescindido', 'regularizado')),
tiers(nivel_riesgo) AS (VALUES ('critico'), ('alto'), ('medio'), ('bajo')),
tot AS (SELECT count(*) AS total FROM p),
cnt AS (SELECT t.nivel_riesgo, (SELECT count(*) FROM p WHERE p.nivel_riesgo = t.nivel_riesgo) AS n FROM tiers t)
SELECT cnt.nivel_riesgo, CAST(cnt.n AS BIGINT) AS n,
       CAST(CASE WHEN tot.total = 0 THEN 0 ELSE floor(CAST(cnt.n AS DOUBLE) / tot.total * 100 + 0.5) END AS INTEGER) AS pct
FROM cnt, tot
