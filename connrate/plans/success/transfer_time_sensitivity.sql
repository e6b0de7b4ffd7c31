SELECT hub, transfer_mins, count(*) AS pairs, count(*) FILTER (time_left >= transfer_mins) AS made,
       made / count(*) AS success_rate
FROM (SELECT hub, time_left, unnest([15, 30, 45, 60, 90]) AS transfer_mins FROM pairs)
GROUP BY hub, transfer_mins
