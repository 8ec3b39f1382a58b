WITH s AS (
  SELECT DATE '2025-06-30' AS fecha,
         (SELECT CAST(coalesce(sum(monto_vencido), 0) AS DECIMAL(18,2)) FROM saldos_vencidos) AS tv,
         (SELECT CAST(count(*) AS INTEGER) FROM saldos_vencidos) AS ev,
         (SELECT CAST(coalesce(sum(saldo_total), 0) AS DECIMAL(18,2)) FROM expedientes WHERE status = 'Cobranza') AS tc)
SELECT h.fecha, h.total_vencido, h.expedientes_vencidos, h.total_cartera, h.datos, h.creado_en
FROM snapshots_cartera h WHERE h.fecha <> DATE '2025-06-30'
UNION ALL
SELECT s.fecha, s.tv, s.ev, s.tc, h.datos, coalesce(h.creado_en, TIMESTAMPTZ '2025-07-01 03:00:00+00')
FROM s LEFT JOIN snapshots_cartera h ON h.fecha = s.fecha
