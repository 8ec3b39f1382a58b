WITH e AS (
  SELECT file, row_no, unnest(map_keys(cells)) AS header, unnest(map_values(cells)) AS v FROM reportes_crudos)
SELECT file, row_no, header, nullif(regexp_replace(v, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') AS as_text, CASE WHEN regexp_full_match(nullif(regexp_replace(v, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ''), '[0-9]+\.0') THEN left(nullif(regexp_replace(v, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ''), length(nullif(regexp_replace(v, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '')) - 2) ELSE nullif(regexp_replace(v, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), '') END AS as_folio, CASE WHEN (regexp_full_match(regexp_replace(v, '[$,]|[\s\p{Z}\x{FEFF}]', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND regexp_replace(v, '[$,]|[\s\p{Z}\x{FEFF}]', '', 'g') NOT IN ('', '-', 'N/A')) AND abs(TRY_CAST(regexp_replace(v, '[$,]|[\s\p{Z}\x{FEFF}]', '', 'g') AS DOUBLE) * 100 + 0.5) < 1e18 THEN CAST(CAST(CAST(floor(TRY_CAST(regexp_replace(v, '[$,]|[\s\p{Z}\x{FEFF}]', '', 'g') AS DOUBLE) * 100 + 0.5) AS BIGINT) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) END AS as_amount,
       TRY_CAST(trunc(CASE WHEN (regexp_full_match(regexp_replace(v, '[$,]|[\s\p{Z}\x{FEFF}]', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND regexp_replace(v, '[$,]|[\s\p{Z}\x{FEFF}]', '', 'g') NOT IN ('', '-', 'N/A')) AND abs(TRY_CAST(regexp_replace(v, '[$,]|[\s\p{Z}\x{FEFF}]', '', 'g') AS DOUBLE) * 100 + 0.5) < 1e18 THEN CAST(CAST(CAST(floor(TRY_CAST(regexp_replace(v, '[$,]|[\s\p{Z}\x{FEFF}]', '', 'g') AS DOUBLE) * 100 + 0.5) AS BIGINT) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) END) AS INTEGER) AS as_count, CAST(try_strptime(CASE WHEN regexp_extract(nullif(regexp_replace(v, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ''), '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) <> '' THEN regexp_extract(nullif(regexp_replace(v, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ''), '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) WHEN regexp_extract(nullif(regexp_replace(v, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ''), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 3) <> '' THEN regexp_extract(nullif(regexp_replace(v, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ''), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 3) || '-' || lpad(regexp_extract(nullif(regexp_replace(v, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ''), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 2), 2, '0') || '-' || lpad(regexp_extract(nullif(regexp_replace(v, '^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$', '', 'g'), ''), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 1), 2, '0') END, '%Y-%m-%d') AS DATE) AS as_date
FROM e
