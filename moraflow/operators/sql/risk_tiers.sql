SELECT folio, parcialidades_vencidas,
       CASE WHEN parcialidades_vencidas >= 4 THEN 'critico'
            WHEN parcialidades_vencidas = 3 THEN 'alto'
            WHEN parcialidades_vencidas = 2 THEN 'medio'
            ELSE 'bajo' END AS nivel_riesgo
FROM saldos_vencidos
