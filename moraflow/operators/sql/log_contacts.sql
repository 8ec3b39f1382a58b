SELECT action_id, folio, ts AS fecha, tipo, nullif(texto, '') AS descripcion, actor AS agente
FROM (SELECT DISTINCT * FROM acciones a WHERE EXISTS (SELECT 1 FROM perfiles p WHERE p.activo AND p.nombre = a.actor)) WHERE kind = 'contact'
