SELECT folio, prox_accion, prox_fecha, cobrador FROM gestiones WHERE prox_fecha > DATE '2025-06-30' AND prox_accion IS NOT NULL
