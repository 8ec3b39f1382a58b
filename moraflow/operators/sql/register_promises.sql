SELECT action_id AS id, folio, fecha AS fecha_compromiso, CAST(monto AS DECIMAL(18,2)) AS monto, 'pendiente' AS estatus,
       actor AS agente, nullif(texto, '') AS notas, ts AS creado_en, CAST(NULL AS TIMESTAMPTZ) AS resuelto_en,
       false AS verificado, CAST(NULL AS DECIMAL(18,2)) AS monto_verificado
FROM (SELECT DISTINCT * FROM acciones a WHERE EXISTS (SELECT 1 FROM perfiles p WHERE p.activo AND p.nombre = a.actor)) WHERE kind = 'promise' AND fecha IS NOT NULL
