SELECT DATE '2025-06-30' AS fecha,
       (SELECT CAST(coalesce(sum(monto_vencido), 0) AS DECIMAL(28,2)) FROM saldos_vencidos) AS total_vencido,
       (SELECT CAST(count(*) AS INTEGER) FROM saldos_vencidos) AS expedientes_vencidos,
       (SELECT CAST(coalesce(sum(saldo_total), 0) AS DECIMAL(28,2)) FROM expedientes WHERE status = 'Cobranza') AS total_cartera
