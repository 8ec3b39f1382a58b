SELECT id, folio, fecha_compromiso, monto, estatus, verificado,
       CAST(row_number() OVER (PARTITION BY folio ORDER BY fecha_compromiso DESC, id DESC) AS INTEGER) AS rango
FROM compromisos
