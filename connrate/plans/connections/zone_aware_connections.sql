WITH shifts AS (
    SELECT DISTINCT report_id, origin, dest,
           ((date_diff('minute', schedule_dep, schedule_arr) - crs_elapsed_time::INT + 720) % 1440
               + 1440) % 1440 - 720 AS shift
    FROM reports WHERE shift IS NOT NULL
), routes AS (
    SELECT origin, dest, first(shift ORDER BY n DESC, shift) AS shift
    FROM (SELECT origin, dest, shift, count(*) AS n FROM shifts GROUP BY ALL)
    GROUP BY ALL
), gaps AS (
    SELECT *, date_diff('minute', schedule_arr, schedule_dep) + shift
                  + coalesce(crs_elapsed_time, 720) AS gap
    FROM flown LEFT JOIN routes USING (origin, dest)
), moved AS (
    SELECT *, floor(gap / 1440)::INT AS whole_days,
           coalesce(whole_days + (gap - 1440 * whole_days > 720)::INT, 0) AS days_moved,
           schedule_arr + to_days(days_moved) AS moved_arr
    FROM gaps
)
SELECT a.report_id AS report_id_a, b.report_id AS report_id_b, a.dest AS hub,
       a.moved_arr AS schedule_arr_a, a.days_moved,
       date_diff('minute', a.moved_arr, b.schedule_dep)::DOUBLE AS scheduled_layover_mins,
       if(scheduled_layover_mins + b.dep_delay - a.arr_delay >= 30, 1, 0) AS made_connection
FROM moved a JOIN flown b ON a.dest = b.origin AND a.flight_date = b.flight_date
WHERE date_diff('minute', a.moved_arr, b.schedule_dep) BETWEEN 30 AND 360
