SELECT id, folio, fecha, tipo, descripcion, agente, CAST(rango AS INTEGER) AS rango FROM (
  SELECT *, row_number() OVER (PARTITION BY folio ORDER BY fecha DESC, id DESC) AS rango FROM contactos)
WHERE rango <= 60
