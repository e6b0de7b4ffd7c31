SELECT row_number() OVER (
           ORDER BY op_unique_carrier_a, origin_a, dest_a, dest_b, schedule_dep_a, schedule_dep_b,
                    scheduled_layover_mins, made_connection)::INT AS row_no,
       op_unique_carrier_a, origin_a, dest_a, dest_b, schedule_dep_a, schedule_dep_b,
       scheduled_layover_mins, made_connection
FROM pairs WHERE is_fully_timed
QUALIFY row_no <= 10
