SELECT a.action_id, a.folio, a.actor, a.kind,
       EXISTS (SELECT 1 FROM perfiles p WHERE p.activo AND p.nombre = a.actor) AS aceptada
FROM (SELECT DISTINCT * FROM acciones) a
