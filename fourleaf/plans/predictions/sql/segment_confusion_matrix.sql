-- uses: oof_pairs
WITH segments (name, low, high) AS (
    VALUES ('Zero', '-inf'::DOUBLE, 0), ('Low', 0, 50), ('Medium', 50, 150), ('High', 150, 500),
        ('Very high', 500, 'inf'::DOUBLE)
)
SELECT model, a.name AS actual, b.name AS predicted,
    count(*) FILTER (y > a.low AND y <= a.high AND p > b.low AND p <= b.high) AS n_customers
FROM oof_pairs, segments a, segments b
GROUP BY ALL
