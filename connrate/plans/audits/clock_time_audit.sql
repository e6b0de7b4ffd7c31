WITH checks AS (
    SELECT report_id, 'dep' AS side, actual_dept AS rebuilt_time, dep_time AS reported_hhmm
    FROM flown
    UNION
    SELECT report_id, 'arr', actual_arr, arr_time FROM flown
)
SELECT *,
       ((reported_hhmm // 100 * 60 + reported_hhmm % 100
         - hour(rebuilt_time) * 60 - minute(rebuilt_time) + 2160) % 1440 - 720)::INT AS gap_mins
FROM checks
WHERE reported_hhmm BETWEEN 0 AND 2400 AND reported_hhmm % 100 < 60 AND gap_mins != 0
