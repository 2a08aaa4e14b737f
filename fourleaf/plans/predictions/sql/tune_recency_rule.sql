-- uses: usable_scores, customer_recency_features
WITH settings AS (
    SELECT row_number() OVER (ORDER BY penalty_after, zero_after, penalty_rate)::INT AS setting, *
    FROM unnest([365, 400, 450]) a (penalty_after), unnest([500, 550, 600, 730]) b (zero_after),
        unnest([0.1, 0.2, 0.3]::DOUBLE[]) c (penalty_rate)
), damped AS (
    SELECT model, settings.*, y,
        CASE WHEN recency_days > zero_after THEN 0 WHEN recency_days > penalty_after THEN p * penalty_rate ELSE p END AS q
    FROM usable_scores LEFT JOIN customer_recency_features USING (cust_id), settings
    WHERE split = 'oof'
), trials AS (
    SELECT * EXCLUDE (y, q), avg(abs(y - if(q < 5, 0, q))) AS mae FROM damped GROUP BY ALL
), choices AS (
    SELECT model, list_reduce(
        list({'setting': setting, 'mae': mae}) FILTER ((penalty_after, zero_after, penalty_rate) = (400, 500, 0.2))
            || list({'setting': setting, 'mae': mae} ORDER BY setting),
        lambda held, other: if(other.mae < held.mae - 2, other, held)) AS choice
    FROM trials GROUP BY model
)
SELECT trials.*, setting = choice.setting AS chosen FROM trials JOIN choices USING (model)
