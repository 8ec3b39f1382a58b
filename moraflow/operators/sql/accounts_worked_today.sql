SELECT agente, CAST(count(DISTINCT folio) AS BIGINT) AS expedientes_gestionados FROM contactos
WHERE agente IS NOT NULL AND CAST(timezone('America/Mexico_City', fecha) AS DATE) = DATE '2025-06-30'
GROUP BY agente
