SELECT hub, count(*) AS scheduled_pairs, count(*) FILTER (is_flown) AS flown_pairs,
       count(*) FILTER (is_flown AND made_connection = 1) AS made,
       made / nullif(flown_pairs, 0) AS flown_rate, made / count(*) AS scheduled_rate
FROM scheduled_pairs GROUP BY hub
