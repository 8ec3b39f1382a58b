SELECT id, folio, fecha_comprobante, monto_pagado, metodo_pago, concepto, CAST(rango AS INTEGER) AS rango FROM (
  SELECT *, row_number() OVER (PARTITION BY folio ORDER BY fecha_comprobante DESC NULLS FIRST, id DESC) AS rango
  FROM pagos WHERE monto_pagado > 0)
WHERE rango <= 5
