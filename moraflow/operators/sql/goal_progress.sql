WITH w AS (
  SELECT agente, count(DISTINCT folio) AS n FROM contactos
  WHERE agente IS NOT NULL AND CAST(timezone('America/Mexico_City', fecha) AS DATE) = DATE '2025-06-30'
  GROUP BY agente)
SELECT p.id, p.nombre, CAST(coalesce(w.n, 0) AS BIGINT) AS gestionados,
       CAST(least(100, floor(CAST(coalesce(w.n, 0) AS DOUBLE) / 10 * 100 + 0.5)) AS INTEGER) AS pct
FROM perfiles p LEFT JOIN w ON w.agente = p.nombre
