WITH RECURSIVE shifts AS (
    SELECT DISTINCT report_id, origin, dest,
           ((arr_clock - dep_clock - crs_elapsed_time::INT + 720) % 1440 + 1440) % 1440 - 720
               AS shift
    FROM reports WHERE origin != dest AND shift IS NOT NULL
), routes AS (
    SELECT origin, dest, first(shift ORDER BY n DESC, shift) AS shift, sum(n) AS flights
    FROM (SELECT origin, dest, shift, count(*) AS n FROM shifts GROUP BY ALL)
    GROUP BY ALL
), walk(airport, hops, via_airport, offset_mins) USING KEY (airport) AS (
    SELECT origin, 0, NULL::TEXT, 0
    FROM (SELECT origin FROM shifts GROUP BY origin ORDER BY count(*) DESC, origin LIMIT 1)
    UNION ALL
    SELECT dest, hops + 1, origin, offset_mins + shift
    FROM walk JOIN routes ON origin = airport
    WHERE dest NOT IN (SELECT airport FROM recurring.walk)
    QUALIFY row_number() OVER (PARTITION BY dest ORDER BY flights DESC, origin) = 1
)
SELECT * FROM walk
