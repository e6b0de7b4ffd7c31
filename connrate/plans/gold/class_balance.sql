SELECT data_split, made_connection, count(*) AS pairs,
       count(*) / sum(count(*)) OVER (PARTITION BY data_split) AS share,
       count(*) - count(time_left) AS null_delay_pairs
FROM pairs GROUP BY data_split, made_connection
