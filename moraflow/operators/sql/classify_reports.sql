WITH kinds AS (
  SELECT file, min(file_seq) AS file_seq, count(*) AS filas,
         bool_or(map_contains(cells, 'FOLIO DE LA VENTA')) AS h_sv, bool_or(map_contains(cells, 'Folio de la venta')) AS h_pg, bool_or(map_contains(cells, '# LOTE')) AS h_inv,
         bool_or(map_contains(cells, 'SALTO TOTAL (ACTUAL)')) AS h_salto, bool_or(map_contains(cells, 'SALDO TOTAL (ACTUAL)')) AS h_saldo,
         count(*) FILTER (WHERE cells['STATUS'] IS NOT NULL AND cells['STATUS'] <> '') AS con,
         count(*) FILTER (WHERE cells['STATUS'] IS NOT NULL AND cells['STATUS'] <> '' AND nullif(regexp_replace(cells['STATUS'], '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') = 'Cancelado') AS canc
  FROM reportes_crudos GROUP BY file),
classified AS (
  SELECT file, file_seq, filas,
         CASE WHEN h_sv THEN 'saldos_vencidos' WHEN h_pg THEN 'pagos' WHEN h_inv THEN 'inventario'
              WHEN h_salto THEN CASE WHEN con > 0 AND CAST(canc AS DOUBLE) / con >= 0.9 THEN 'cancelados' ELSE 'expedientes' END
              WHEN h_saldo THEN 'saldos_expediente' END AS tipo,
         CASE WHEN NOT h_sv AND NOT h_pg AND NOT h_inv AND h_salto AND con > 0 THEN CAST(canc AS DOUBLE) / con * 100 END AS pct
  FROM kinds)
SELECT file, CAST(file_seq AS INTEGER) AS file_seq, tipo, CAST(filas AS BIGINT) AS filas, pct AS pct_cancelado FROM classified
