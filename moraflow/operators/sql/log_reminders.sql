SELECT action_id, folio, ts AS fecha, 'Recordatorio' AS tipo, actor AS agente,
       'Recordatorio enviado del compromiso del ' || coalesce(strftime(fecha, '%d/%m/%Y'), '—') AS descripcion
FROM (SELECT DISTINCT * FROM acciones a WHERE EXISTS (SELECT 1 FROM perfiles p WHERE p.activo AND p.nombre = a.actor)) WHERE kind = 'remind'
