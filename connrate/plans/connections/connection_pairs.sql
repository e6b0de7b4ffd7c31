SELECT report_id_a, report_id_b, op_unique_carrier_a, op_unique_carrier_b, origin_a, dest_a, dest_b,
       schedule_dep_a, schedule_arr_a, schedule_dep_b, scheduled_layover_mins, made_connection
FROM pairs
