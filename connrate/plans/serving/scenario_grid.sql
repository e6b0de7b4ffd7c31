SELECT scenario_id, layover::DOUBLE AS scheduled_layover_mins, carrier AS op_unique_carrier_a,
       origin AS origin_a, hub AS dest_a, coalesce(same_airline, 1) AS is_same_airline,
       hub_departure_hour AS hub_congestion_hour, travel_month, layover < 30 AS extrapolated
FROM (SELECT *, unnest(range(5, 185, 2)) AS layover FROM (SELECT DISTINCT * FROM scenarios))
WHERE carrier IS NOT NULL AND origin IS NOT NULL AND hub IS NOT NULL
  AND hub_departure_hour BETWEEN 0 AND 23 AND travel_month BETWEEN 1 AND 12
  AND (same_airline IS NULL OR same_airline IN (0, 1))
