WITH mentions AS (
    SELECT unnest(['op_unique_carrier_a', 'origin_a', 'dest_a']) AS feature,
           unnest([op_unique_carrier_a, origin_a, dest_a]) AS category, 1 AS weight
    FROM connection_examples WHERE data_split = 'train'
    UNION ALL
    SELECT unnest(['op_unique_carrier_a', 'origin_a', 'dest_a']), NULL, 0
)
SELECT feature,
       row_number() OVER (
           PARTITION BY feature ORDER BY category IS NULL, sum(weight) DESC, category
       )::INT - 1 AS category_index,
       category, sum(weight)::BIGINT AS train_rows
FROM mentions GROUP BY feature, category
