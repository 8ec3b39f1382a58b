WITH m AS (SELECT u.id, r.nombre, r.rol FROM plantilla r JOIN usuarios u ON u.email = r.correo),
bad AS (SELECT count(*) > 0 AS conflicto FROM (SELECT id FROM m GROUP BY id HAVING count(*) > 1)),
nxt AS (
  SELECT p.id, coalesce(m.nombre, p.nombre) AS nombre, coalesce(m.rol, p.rol) AS rol, p.activo, p.creado_en
  FROM perfiles p LEFT JOIN m ON m.id = p.id
  UNION ALL
  SELECT m.id, m.nombre, m.rol, true, TIMESTAMPTZ '2025-07-01 03:00:00+00' FROM m WHERE m.id NOT IN (SELECT id FROM perfiles))
SELECT * FROM nxt WHERE NOT (SELECT conflicto FROM bad)
UNION ALL
SELECT * FROM perfiles WHERE (SELECT conflicto FROM bad)
