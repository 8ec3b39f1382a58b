SELECT id, folio, fecha_compromiso, monto, agente, notas FROM compromisos
WHERE estatus = 'pendiente' AND fecha_compromiso > DATE '2025-06-30'
