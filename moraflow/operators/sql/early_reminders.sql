SELECT c.id, c.folio, coalesce(e.nombre_cliente, sv.cliente) AS cliente, c.fecha_compromiso,
       CAST(c.fecha_compromiso - DATE '2025-06-30' AS INTEGER) AS dias_antes, c.monto, c.agente
FROM compromisos c LEFT JOIN expedientes e ON e.folio = c.folio LEFT JOIN saldos_vencidos sv ON sv.folio = c.folio
WHERE c.estatus = 'pendiente' AND (c.fecha_compromiso - DATE '2025-06-30') IN (2, 3)
