-- Each derivative execution as the one or two legs that it adds to round trips.
WITH positions AS (
    SELECT *, sum(signed_quantity) OVER (PARTITION BY account_id, contract_type, instrument ORDER BY turn) AS net
    FROM executions
    WHERE contract_type != 'spot'
), legs AS (
    SELECT *, greatest(direction * (net - signed_quantity), 0) AS was, greatest(direction * net, 0) AS held,
           abs(held - was)::DOUBLE AS moved
    FROM (SELECT *, unnest([1, -1]) AS direction FROM positions)
    WHERE held != was
)
SELECT *,
       count(*) FILTER (was = 0) OVER (PARTITION BY account_id, contract_type, instrument ORDER BY turn, held > was)
           AS trip_no
FROM legs
