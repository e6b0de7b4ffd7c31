SELECT op_unique_carrier_a, origin_a, dest_a, is_same_airline, hub_congestion_hour, travel_month,
       scheduled_layover_mins, made_connection
FROM pairs
