SELECT data_split, report_month, count(*) AS row_count,
       min(flight_date) AS first_date, max(flight_date) AS last_date
FROM reports GROUP BY ALL
