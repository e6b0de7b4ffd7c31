SELECT report_id, coalesce(counted, 0) AS revisions, revision_id, withdrawn IS TRUE AS withdrawn,
       if(withdrawn, NULL, fl_date) AS fl_date, if(withdrawn, NULL, cancelled) AS cancelled,
       if(withdrawn, NULL, dep_delay) AS dep_delay, if(withdrawn, NULL, arr_delay) AS arr_delay
FROM (
    SELECT DISTINCT * FROM reports ANTI JOIN winners USING (report_id)
    UNION ALL BY NAME
    SELECT * FROM winners
)
LEFT JOIN (SELECT report_id, count(DISTINCT revision_id) AS counted FROM revisions GROUP BY ALL)
    USING (report_id)
