WITH inbound AS (
    SELECT DISTINCT report_id,
           [carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay] AS delays
    FROM flown
), misses AS (
    SELECT hub,
           CASE WHEN time_left IS NULL THEN 'unknown_delay'
                WHEN list_max(delays) > 0
                THEN ['carrier_delay', 'weather_delay', 'nas_delay', 'security_delay',
                      'late_aircraft_delay'][list_position(delays, list_max(delays))]
                ELSE 'none_reported' END AS cause
    FROM pairs JOIN inbound ON report_id = report_id_a WHERE made_connection = 0
)
SELECT hub, cause, count(*) AS missed, count(*) / sum(count(*)) OVER (PARTITION BY hub) AS share
FROM misses GROUP BY hub, cause
