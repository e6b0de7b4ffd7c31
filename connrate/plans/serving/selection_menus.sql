WITH train AS (
    SELECT * FROM connection_examples WHERE data_split = 'train'
), entries AS (
    SELECT 'airport' AS kind, code, name FROM airport_codes
    WHERE code IN (SELECT origin_a FROM train)
    UNION
    SELECT 'carrier', code, description FROM unique_carriers
    WHERE code IN (SELECT op_unique_carrier_a FROM train)
)
SELECT kind,
       row_number() OVER (PARTITION BY kind ORDER BY code || ' - ' || name NULLS LAST, code)::INT
           AS menu_position,
       code, name, code || ' - ' || name AS label
FROM entries
