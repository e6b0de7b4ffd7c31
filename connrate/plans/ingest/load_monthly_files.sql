WITH core(name, pattern) AS (
    SELECT unnest(['fl_date', 'op_unique_carrier', 'origin', 'dest']), '(?s).*'
    UNION ALL
    SELECT unnest(['crs_dep_time', 'dep_time', 'crs_arr_time', 'arr_time']), '-?\d{1,9}'
    UNION ALL
    SELECT unnest(['dep_delay', 'arr_delay', 'cancelled', 'diverted', 'crs_elapsed_time']),
           '-?\d{1,9}(\.\d+)?'
), well_quoted AS (
    SELECT file_id, line_no,
           regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS fields
    FROM report_file_lines
    WHERE regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
), cells AS (
    SELECT file_id, line_no, width, place,
           nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '') AS content
    FROM (SELECT file_id, line_no, len(fields) AS width, unnest(fields) AS field,
                 generate_subscripts(fields, 1) AS place
          FROM well_quoted)
), layout AS (
    SELECT file_id, width, place, name, pattern
    FROM cells JOIN core ON lower(content) = name WHERE line_no = 1
    QUALIFY count(*) OVER (PARTITION BY file_id) = 13
        AND count(DISTINCT name) OVER (PARTITION BY file_id) = 13
), accepted AS (
    SELECT file_id, line_no, map_from_entries(list((name, content))) AS line
    FROM cells JOIN layout USING (file_id, width, place)
    WHERE line_no > 1
    GROUP BY ALL HAVING bool_and(content IS NULL OR regexp_full_match(content, pattern))
)
SELECT file_id, line_no, line['fl_date'] AS fl_date, line['op_unique_carrier'] AS op_unique_carrier,
       line['origin'] AS origin, line['dest'] AS dest,
       line['crs_dep_time']::INT AS crs_dep_time, line['dep_time']::INT AS dep_time,
       line['dep_delay']::DOUBLE AS dep_delay,
       line['crs_arr_time']::INT AS crs_arr_time, line['arr_time']::INT AS arr_time,
       line['arr_delay']::DOUBLE AS arr_delay,
       line['cancelled']::DOUBLE AS cancelled, line['diverted']::DOUBLE AS diverted,
       line['crs_elapsed_time']::DOUBLE AS crs_elapsed_time
FROM accepted
