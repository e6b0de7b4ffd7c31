WITH mentions AS (
    SELECT example_id, data_split, unnest([1, 2, 3]) AS block_no,
           unnest([op_unique_carrier_a, origin_a, dest_a]) AS category
    FROM connection_examples
), vocabulary AS (
    SELECT block_no, category,
           row_number() OVER (ORDER BY block_no, count(*) DESC, category) - 1 AS slot
    FROM mentions WHERE data_split = 'train' AND category IS NOT NULL
    GROUP BY block_no, category
), entries AS (
    SELECT example_id, slot, 1.0::DOUBLE AS entry
    FROM mentions JOIN vocabulary USING (block_no, category)
    UNION ALL
    SELECT example_id, (SELECT count(*) FROM vocabulary) + unnest([0, 1, 2, 3]),
           unnest([hub_congestion_hour, travel_month, scheduled_layover_mins, is_same_airline])
    FROM connection_examples
)
SELECT example_id, (SELECT count(*) + 4 FROM vocabulary)::INT AS vector_size,
       list(slot::INT ORDER BY slot) AS slots, list(entry ORDER BY slot) AS slot_values
FROM entries WHERE entry != 0 GROUP BY example_id
