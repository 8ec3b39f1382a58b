SELECT sv.folio, (SELECT CAST(timezone('UTC', max(c.fecha)) AS DATE) FROM contactos c WHERE c.folio = sv.folio) AS ultimo
FROM saldos_vencidos sv
