SELECT report_id, flight_date, schedule_dep, schedule_arr, actual_dept, actual_arr FROM flown
