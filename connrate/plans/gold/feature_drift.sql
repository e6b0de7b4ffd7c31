WITH counts AS (
    SELECT feature, bin, count(*) FILTER (data_split = 'train') AS train,
           count(*) FILTER (data_split = 'test') AS test
    FROM (
        SELECT data_split,
               unnest(['op_unique_carrier_a', 'origin_a', 'dest_a', 'is_same_airline',
                       'hub_congestion_hour', 'scheduled_layover_mins']) AS feature,
               unnest([op_unique_carrier_a, origin_a, dest_a, is_same_airline::TEXT,
                       hub_congestion_hour::TEXT, (layover // 30)::TEXT]) AS bin
        FROM pairs WHERE data_split != 'unused'
    )
    GROUP BY ALL
), shares AS (
    SELECT *,
           (train + 0.5)::DOUBLE / (sum(train) OVER bins + 0.5 * count(*) OVER bins) AS in_train,
           (test + 0.5)::DOUBLE / (sum(test) OVER bins + 0.5 * count(*) OVER bins) AS in_test
    FROM counts WINDOW bins AS (PARTITION BY feature)
)
SELECT feature, count(*) AS bins, count(*) FILTER (train = 0) AS new_bins,
       sum((in_test - in_train) * ln(in_test / in_train)) AS psi
FROM shares GROUP BY ALL HAVING sum(train) > 0 AND sum(test) > 0
