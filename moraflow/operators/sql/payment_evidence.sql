WITH m AS (
  SELECT c.id, sum(p.monto_pagado) AS total, min(p.fecha_comprobante) AS desde
  FROM compromisos c JOIN pagos p
    ON p.folio = c.folio AND p.monto_pagado > 0 AND p.fecha_comprobante >= CAST(timezone('UTC', c.creado_en) AS DATE)
  GROUP BY c.id)
SELECT c.id, CAST(m.total AS DECIMAL(28,2)) AS total, m.desde,
       'Pago(s) por $' || format('{:,.2f}', CAST(m.total AS DOUBLE)) || ' registrados desde el ' || strftime(m.desde, '%d/%m/%Y') AS pago_detectado
FROM compromisos c LEFT JOIN m ON m.id = c.id
