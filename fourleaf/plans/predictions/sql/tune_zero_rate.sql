-- uses: usable_scores
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY model ORDER BY p, cust_id) AS r FROM usable_scores WHERE split = 'oof'
), ranges AS (
    SELECT model, count(*) AS n, greatest(0, count(*) FILTER (y = 0) - 0.15 * n) AS low,
        least(0.95 * n, count(*) FILTER (y = 0) + 0.15 * n) AS high, unnest(range(11))::INT AS step
    FROM numbered GROUP BY model
), cuts AS (
    SELECT model, step, (low + (high - low) * step * 0.1)::DOUBLE AS amount, amount / n AS rate,
        round_even(amount, 0)::BIGINT AS n_zeroed
    FROM ranges
), trials AS (
    SELECT model, step, rate, n_zeroed, avg(abs(y - if(r <= n_zeroed, 0, p))) AS mae
    FROM cuts JOIN numbered USING (model) GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY model ORDER BY round(mae, 9), step) = 1 AS best FROM trials
