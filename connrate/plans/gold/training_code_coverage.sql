SELECT feature, code, count(*) FILTER (data_split = 'train') AS train_rows,
       count(*) FILTER (data_split = 'test') AS test_rows, train_rows = 0 AS unseen,
       count(*) FILTER (data_split = 'test')
           / (SELECT nullif(count(*), 0) FROM connection_examples WHERE data_split = 'test')
           AS test_share
FROM (
    SELECT unnest(['op_unique_carrier_a', 'origin_a', 'dest_a']) AS feature,
           unnest([op_unique_carrier_a, origin_a, dest_a]) AS code, data_split
    FROM connection_examples
)
WHERE code IS NOT NULL GROUP BY feature, code
