WITH f AS (
  SELECT g.*, g.estatus IN ('regularizado', 'rescindido') AND g.prox_accion IS NOT NULL
              AND NOT (g.prox_accion ILIKE 'dar de baja%') AS st
  FROM gestiones g)
SELECT folio, estatus, CASE WHEN st THEN NULL ELSE prox_accion END AS prox_accion,
       CASE WHEN st THEN NULL ELSE prox_fecha END AS prox_fecha,
       notas, cobrador, fecha_contactado, fecha_carta, fecha_aviso_final,
       CASE WHEN st THEN TIMESTAMPTZ '2025-07-01 03:00:00+00' ELSE updated_at END AS updated_at, updated_by
FROM f
