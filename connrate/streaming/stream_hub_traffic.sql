SELECT origin AS airport, date_trunc('hour', schedule_dep) AS hour_start, count(*) AS scheduled,
       count(*) FILTER (cancelled = 1) AS cancellations,
       count(dep_delay) FILTER (cancelled = 0) AS departed,
       avg(dep_delay) FILTER (cancelled = 0) AS mean_dep_delay,
       max(dep_delay) FILTER (cancelled = 0) AS max_dep_delay
FROM (SELECT DISTINCT * FROM reports)
WHERE origin IS NOT NULL AND schedule_dep IS NOT NULL
GROUP BY ALL
