WITH known AS (
    SELECT 'airport' AS kind, code FROM airport_codes
    UNION SELECT 'carrier', code FROM unique_carriers
), used AS (
    SELECT 'airport' AS kind, unnest([origin, dest]) AS code FROM reports
    UNION ALL SELECT 'carrier', op_unique_carrier FROM reports
)
SELECT used.kind, used.code, count(*) AS mentions, meant.code AS suggested_code
FROM used
ANTI JOIN known USING (kind, code)
LEFT JOIN known meant ON meant.kind = used.kind AND meant.code =
    translate(trim(used.code, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
WHERE used.code IS NOT NULL
GROUP BY ALL
