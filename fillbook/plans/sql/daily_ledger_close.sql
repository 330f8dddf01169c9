WITH runs AS (
    SELECT DISTINCT @utc(arrival)::DATE AS run_date, unnest([0, 1]) AS done
    FROM attempts
    WHERE source = 'poll_responses'
), histories AS (
    SELECT *
    FROM (SELECT * FROM stored_fills
          UNION ALL BY NAME
          SELECT * FROM listed_fills WHERE fill_id IS NOT NULL AND instrument IS NOT NULL)
    JOIN runs ON arrival IS NULL OR @utc(arrival)::DATE < run_date + done
    QUALIFY row_number() OVER (PARTITION BY run_date, done, contract_type, account_id, fill_id
                               ORDER BY poll_ts DESC NULLS LAST, page, response_id, pos) = 1
), ledgers AS (
    SELECT *, @units(quantity) * if(contract_type = 'inverse', 100000000, @units(price)) AS volume,
           coalesce(@units(fee) * if(contract_type = 'inverse', @units(price), 100000000), 0) AS fees
    FROM histories
    WHERE fill_ts IS NOT NULL AND price > 0 AND quantity > 0
      AND if(contract_type = 'spot', side IN ('BUY', 'SELL'),
             side IN ('Buy', 'Sell') AND exec_type IN ('Trade', 'Liquidation'))
)
SELECT run_date, account_id, contract_type, @utc(fill_ts)::DATE AS fill_date, sum(done)::BIGINT AS executions,
       sum(done * volume) / 1e16 AS volume_usd, sum(done * fees) / 1e16 AS fees_usd,
       sum(1 - done)::BIGINT AS previous_executions, sum((1 - done) * volume) / 1e16 AS previous_volume_usd,
       sum((1 - done) * fees) / 1e16 AS previous_fees_usd, fill_date < run_date AS restated
FROM ledgers
GROUP BY run_date, account_id, contract_type, fill_date
HAVING sum(2 * done - 1) != 0 OR sum((2 * done - 1) * volume) != 0 OR sum((2 * done - 1) * fees) != 0
