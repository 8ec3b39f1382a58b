SELECT CAST(count(*) AS BIGINT) AS folios_vencidos, CAST(coalesce(sum(sv.monto_vencido), 0) AS DECIMAL(28,2)) AS total_vencido
FROM saldos_vencidos sv LEFT JOIN gestiones g ON g.folio = sv.folio
WHERE coalesce(g.estatus, 'sin_gestion') NOT IN ('rescindido', 'regularizado')
