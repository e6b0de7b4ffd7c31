-- Relations that the definitions of the jobs share:
--   reports, revisions: the rows as filed, with their flight date and four timestamps;
--   flown: the completed reports; winners: the latest revision of each report;
--   scheduled_pairs, pairs: every same-day connection among all and among flown reports;
--   scores: holdout rows with an outcome and a score; curve: one row per model and score.
WITH dated AS (
    SELECT *,
           CASE WHEN regexp_full_match(
                         fl_date, '\d\d?/\d\d?/\d{4} (0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AaPp][Mm]')
                     AND fl_date NOT LIKE '%/0000 %'
                THEN try_strptime(split_part(fl_date, ' ', 1), '%m/%d/%Y')::DATE END AS flight_date,
           CASE WHEN crs_dep_time BETWEEN 0 AND 2400 AND crs_dep_time % 100 < 60
                THEN crs_dep_time // 100 * 60 + crs_dep_time % 100 END AS dep_clock,
           CASE WHEN crs_arr_time BETWEEN 0 AND 2400 AND crs_arr_time % 100 < 60
                THEN crs_arr_time // 100 * 60 + crs_arr_time % 100 END AS arr_clock
    FROM (SELECT * FROM ontime_reports UNION ALL BY NAME SELECT * FROM report_revisions)
), timed AS (
    SELECT *,
           flight_date + to_minutes(dep_clock) AS schedule_dep,
           flight_date + to_minutes(arr_clock + if(crs_arr_time < crs_dep_time, 1440, 0))
               AS schedule_arr,
           schedule_dep + to_minutes(dep_delay::BIGINT) AS actual_dept,
           schedule_arr + to_minutes(arr_delay::BIGINT) AS actual_arr,
           coalesce(cancelled = 0 AND diverted = 0, false) AS is_flown,
           dep_delay + arr_delay + dep_time + arr_time + crs_dep_time + crs_arr_time
               + crs_elapsed_time IS NOT NULL AS is_fully_timed,
           CASE WHEN year(flight_date) = 2024 THEN 'train'
                WHEN flight_date BETWEEN '2025-01-01' AND '2025-03-31' THEN 'test'
                ELSE 'unused' END AS data_split
    FROM dated
), reports AS (
    SELECT * EXCLUDE (revision_id, revised_at, withdrawn) FROM timed WHERE revision_id IS NULL
), revisions AS (
    SELECT * FROM timed WHERE revision_id IS NOT NULL
), flown AS (
    SELECT * FROM reports WHERE is_flown
), winners AS (
    SELECT * FROM revisions
    QUALIFY row_number() OVER (
        PARTITION BY report_id ORDER BY revised_at DESC, revision_id DESC) = 1
), scheduled_pairs AS (
    SELECT a.flight_date, a.data_split, a.dest AS hub, a.origin AS origin_a, b.dest AS dest_b,
           a.report_id AS report_id_a, b.report_id AS report_id_b,
           a.op_unique_carrier AS op_unique_carrier_a, b.op_unique_carrier AS op_unique_carrier_b,
           a.op_carrier_fl_num AS fl_num_a, b.op_carrier_fl_num AS fl_num_b,
           a.schedule_dep AS schedule_dep_a, a.schedule_arr AS schedule_arr_a,
           b.schedule_dep AS schedule_dep_b, a.actual_arr AS actual_arr_a,
           a.is_flown AND b.is_flown AS is_flown,
           a.is_fully_timed AND b.is_fully_timed AS is_fully_timed,
           date_diff('minute', a.schedule_arr, b.schedule_dep)::INT AS layover,
           layover + b.dep_delay - a.arr_delay AS time_left,
           a.dest AS dest_a,
           if(a.op_unique_carrier = b.op_unique_carrier, 1, 0) AS is_same_airline,
           hour(b.schedule_dep)::INT AS hub_congestion_hour,
           month(a.flight_date)::INT AS travel_month,
           layover::DOUBLE AS scheduled_layover_mins,
           if(time_left >= 30, 1, 0) AS made_connection
    FROM reports a JOIN reports b ON a.dest = b.origin AND a.flight_date = b.flight_date
    WHERE date_diff('minute', a.schedule_arr, b.schedule_dep) BETWEEN 30 AND 360
), pairs AS (
    SELECT * FROM scheduled_pairs WHERE is_flown
), scores AS (
    SELECT *, (p1 > 0.5)::INT AS prediction
    FROM holdout_scores WHERE made_connection IS NOT NULL AND p1 IS NOT NULL
), curve AS (
    SELECT model_name, p1, sum(made_connection) AS made, sum(1 - made_connection) AS missed,
           sum(sum(made_connection)) OVER from_top AS true_pos,
           sum(sum(1 - made_connection)) OVER from_top AS false_pos,
           sum(sum(made_connection)) OVER (PARTITION BY model_name) AS all_made,
           sum(sum(1 - made_connection)) OVER (PARTITION BY model_name) AS all_missed
    FROM scores GROUP BY model_name, p1
    WINDOW from_top AS (PARTITION BY model_name ORDER BY p1 DESC)
)
