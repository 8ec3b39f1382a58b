SELECT (SELECT CAST(count(*) AS BIGINT) FROM gestiones WHERE prox_fecha > DATE '2025-06-30' AND prox_accion IS NOT NULL) AS acciones,
       (SELECT CAST(count(*) AS BIGINT) FROM compromisos WHERE estatus = 'pendiente' AND fecha_compromiso > DATE '2025-06-30') AS compromisos
