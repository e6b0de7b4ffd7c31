WITH RECURSIVE routes AS (
    SELECT DISTINCT date_trunc('month', flight_date)::DATE AS flight_month, origin, dest
    FROM flown WHERE flight_date IS NOT NULL AND origin != dest
), paths(flight_month, origin, dest, legs) USING KEY (flight_month, origin, dest) AS (
    SELECT *, 1 FROM routes
    UNION ALL
    SELECT DISTINCT p.flight_month, p.origin, r.dest, p.legs + 1
    FROM paths p
    JOIN routes r ON r.flight_month = p.flight_month AND r.origin = p.dest
    ANTI JOIN recurring.paths known
        ON known.flight_month = p.flight_month AND known.origin = p.origin AND known.dest = r.dest
)
SELECT * FROM paths WHERE origin != dest
