SELECT g.folio, sv.parcialidades_vencidas, sv.monto_vencido, g.fecha_carta, g.cobrador, g.updated_at
FROM gestiones g JOIN saldos_vencidos sv ON sv.folio = g.folio
WHERE g.estatus = 'regularizado'
