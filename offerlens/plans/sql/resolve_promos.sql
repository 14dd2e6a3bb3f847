-- Regular and promo price settled from the regular and the shown price.
WITH o AS (
    SELECT DISTINCT obs_id,
        TRY_CAST(NULLIF(regexp_replace(price, '[^0-9.]', '', 'g'), '') AS DOUBLE) AS regular,
        TRY_CAST(NULLIF(regexp_replace(promo_price, '[^0-9.]', '', 'g'), '') AS DOUBLE) AS shown
    FROM offer_observations
)
SELECT obs_id,
       CASE WHEN regular > 0 THEN regular ELSE shown END AS price,
       CASE WHEN regular > 0 AND shown > 0 AND shown <> regular THEN shown END AS promo_price
FROM o
