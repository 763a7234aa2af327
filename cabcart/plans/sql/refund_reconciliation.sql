-- The nth refund of a trip and amount is matched with its nth charge.
WITH numbered AS (
    SELECT vendorid, total_amount,
        (vendorid, pickup, tpep_dropoff_datetime, pulocationid, dolocationid)::VARCHAR AS trip,
        row_number() OVER (PARTITION BY trip, total_amount) AS nth
    FROM ({{clean_yellow_trips}})
)
SELECT refund.vendorid, count(*) AS refund_count, count(charge.nth) AS matched_count,
    sum(-refund.total_amount) AS refunded_sum,
    sum(if(charge.nth IS NULL, -refund.total_amount, 0)) AS unmatched_sum
FROM numbered refund
LEFT JOIN numbered charge ON charge.trip = refund.trip AND charge.nth = refund.nth
    AND charge.total_amount = -refund.total_amount
WHERE refund.total_amount < 0
GROUP BY ALL
