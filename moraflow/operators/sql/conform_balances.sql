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
  FROM kinds),
typed AS (
  SELECT r.file, r.file_seq, r.row_no, r.cells, c.tipo, CASE WHEN regexp_full_match(nullif(regexp_replace(CASE c.tipo WHEN 'saldos_vencidos' THEN r.cells['FOLIO DE LA VENTA'] WHEN 'pagos' THEN r.cells['Folio de la venta'] WHEN 'inventario' THEN r.cells['FOLIO DE VENTA'] ELSE r.cells['FOLIO'] END, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ''), '[0-9]+\.0') THEN left(nullif(regexp_replace(CASE c.tipo WHEN 'saldos_vencidos' THEN r.cells['FOLIO DE LA VENTA'] WHEN 'pagos' THEN r.cells['Folio de la venta'] WHEN 'inventario' THEN r.cells['FOLIO DE VENTA'] ELSE r.cells['FOLIO'] END, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ''), length(nullif(regexp_replace(CASE c.tipo WHEN 'saldos_vencidos' THEN r.cells['FOLIO DE LA VENTA'] WHEN 'pagos' THEN r.cells['Folio de la venta'] WHEN 'inventario' THEN r.cells['FOLIO DE VENTA'] ELSE r.cells['FOLIO'] END, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '')) - 2) ELSE nullif(regexp_replace(CASE c.tipo WHEN 'saldos_vencidos' THEN r.cells['FOLIO DE LA VENTA'] WHEN 'pagos' THEN r.cells['Folio de la venta'] WHEN 'inventario' THEN r.cells['FOLIO DE VENTA'] ELSE r.cells['FOLIO'] END, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') END AS folio
  FROM reportes_crudos r JOIN classified c ON c.file = r.file WHERE c.tipo IS NOT NULL),
dedup AS (
  SELECT file, folio, max(row_no) AS row_no, count(*) AS repeticiones FROM typed
  WHERE tipo IN ('expedientes', 'saldos_vencidos', 'saldos_expediente', 'cancelados') AND folio IS NOT NULL
  GROUP BY file, folio),
kept AS (
  SELECT t.*, d.repeticiones FROM typed t JOIN dedup d ON d.file = t.file AND d.row_no = t.row_no
  UNION ALL
  SELECT t.*, NULL FROM typed t WHERE (t.tipo = 'pagos' AND t.folio IS NOT NULL) OR t.tipo = 'inventario'),
cur AS (SELECT tipo, arg_max(file, file_seq) AS file FROM kept GROUP BY tipo)
SELECT k.folio AS folio, nullif(regexp_replace(k.cells['NOMBRE DEL CLIENTE'], '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS nombre_cliente, nullif(regexp_replace(k.cells['ETAPA'], '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS etapa, nullif(regexp_replace(k.cells['UNIDAD'], '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS unidad, CASE WHEN (regexp_full_match(regexp_replace(k.cells['SALDO TOTAL (ACTUAL)'], '[$,]|[\s\p{Z}\x{FEFF}]', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND regexp_replace(k.cells['SALDO TOTAL (ACTUAL)'], '[$,]|[\s\p{Z}\x{FEFF}]', '', 'g') NOT IN ('', '-', 'N/A')) AND abs(TRY_CAST(regexp_replace(k.cells['SALDO TOTAL (ACTUAL)'], '[$,]|[\s\p{Z}\x{FEFF}]', '', 'g') AS DOUBLE) * 100 + 0.5) < 1e18 THEN CAST(CAST(CAST(floor(TRY_CAST(regexp_replace(k.cells['SALDO TOTAL (ACTUAL)'], '[$,]|[\s\p{Z}\x{FEFF}]', '', 'g') AS DOUBLE) * 100 + 0.5) AS BIGINT) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) END AS saldo_total, CASE WHEN (regexp_full_match(regexp_replace(k.cells['ÁREA'], '[$,]|[\s\p{Z}\x{FEFF}]', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND regexp_replace(k.cells['ÁREA'], '[$,]|[\s\p{Z}\x{FEFF}]', '', 'g') NOT IN ('', '-', 'N/A')) AND abs(TRY_CAST(regexp_replace(k.cells['ÁREA'], '[$,]|[\s\p{Z}\x{FEFF}]', '', 'g') AS DOUBLE) * 100 + 0.5) < 1e18 THEN CAST(CAST(CAST(floor(TRY_CAST(regexp_replace(k.cells['ÁREA'], '[$,]|[\s\p{Z}\x{FEFF}]', '', 'g') AS DOUBLE) * 100 + 0.5) AS BIGINT) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) END AS area, TRY_CAST(trunc(CASE WHEN (regexp_full_match(regexp_replace(k.cells['PARCIALIDADES PENDIENTES'], '[$,]|[\s\p{Z}\x{FEFF}]', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND regexp_replace(k.cells['PARCIALIDADES PENDIENTES'], '[$,]|[\s\p{Z}\x{FEFF}]', '', 'g') NOT IN ('', '-', 'N/A')) AND abs(TRY_CAST(regexp_replace(k.cells['PARCIALIDADES PENDIENTES'], '[$,]|[\s\p{Z}\x{FEFF}]', '', 'g') AS DOUBLE) * 100 + 0.5) < 1e18 THEN CAST(CAST(CAST(floor(TRY_CAST(regexp_replace(k.cells['PARCIALIDADES PENDIENTES'], '[$,]|[\s\p{Z}\x{FEFF}]', '', 'g') AS DOUBLE) * 100 + 0.5) AS BIGINT) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) END) AS INTEGER) AS parcialidades_pendientes, CAST(try_strptime(CASE WHEN regexp_extract(nullif(regexp_replace(k.cells['FECHA DE ÚLTIMA MENSUALIDAD'], '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ''), '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) <> '' THEN regexp_extract(nullif(regexp_replace(k.cells['FECHA DE ÚLTIMA MENSUALIDAD'], '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ''), '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) WHEN regexp_extract(nullif(regexp_replace(k.cells['FECHA DE ÚLTIMA MENSUALIDAD'], '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ''), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 3) <> '' THEN regexp_extract(nullif(regexp_replace(k.cells['FECHA DE ÚLTIMA MENSUALIDAD'], '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ''), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 3) || '-' || lpad(regexp_extract(nullif(regexp_replace(k.cells['FECHA DE ÚLTIMA MENSUALIDAD'], '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ''), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 2), 2, '0') || '-' || lpad(regexp_extract(nullif(regexp_replace(k.cells['FECHA DE ÚLTIMA MENSUALIDAD'], '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ''), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 1), 2, '0') END, '%Y-%m-%d') AS DATE) AS fecha_ultima_mensualidad, TIMESTAMPTZ '2025-07-01 03:00:00+00' AS importado_en
FROM kept k JOIN cur ON cur.tipo = k.tipo AND cur.file = k.file WHERE k.tipo = 'saldos_expediente'
