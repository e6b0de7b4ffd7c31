WITH flights AS (
    SELECT DISTINCT * FROM reports WHERE flight_date IS NOT NULL
), known AS (
    SELECT f.report_id, h.arr_delay AS hub_delay,
           if(h.op_unique_carrier = f.op_unique_carrier AND h.origin = f.origin, h.arr_delay, NULL)
               AS route_delay
    FROM flights f LEFT JOIN (SELECT * FROM flights WHERE is_flown) h
        ON h.dest = f.dest AND h.loaded_at < f.flight_date
            AND h.flight_date BETWEEN f.flight_date - 90 AND f.flight_date - 1
)
SELECT report_id, count(route_delay) AS route_flights,
       avg((route_delay >= 15)::INT) AS route_late_rate,
       list_sort(list(route_delay))[(4 * count(route_delay) + 4) // 5] AS route_p80_delay,
       count(hub_delay) AS hub_flights, avg((hub_delay >= 15)::INT) AS hub_late_rate
FROM known GROUP BY report_id
