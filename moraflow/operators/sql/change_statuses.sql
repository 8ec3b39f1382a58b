SELECT action_id, folio, ts AS fecha, 'Estatus' AS tipo, actor AS agente,
       'Estatus cambiado a: ' || CASE estatus WHEN 'sin_gestion' THEN 'Sin gestión' WHEN 'sin_accion' THEN 'Sin acción'
         WHEN 'contactado' THEN 'Contactado' WHEN 'plan_pagos' THEN 'Plan de pagos'
         WHEN 'penalidad_verificada' THEN 'Penalidad verificada' WHEN 'haciendo_cambio_ajustes' THEN 'Haciendo cambio/ajustes'
         WHEN 'carta_precancelacion' THEN 'Carta pre-cancelación' WHEN 'en_firma_rescindir' THEN 'En firma para rescindir'
         WHEN 'regularizado' THEN 'Regularizado' WHEN 'rescindido' THEN 'Rescindido' ELSE estatus END AS descripcion,
       estatus IN ('regularizado', 'rescindido') AS limpia
FROM (SELECT DISTINCT * FROM acciones a WHERE EXISTS (SELECT 1 FROM perfiles p WHERE p.activo AND p.nombre = a.actor)) WHERE kind = 'status' AND estatus IS NOT NULL
