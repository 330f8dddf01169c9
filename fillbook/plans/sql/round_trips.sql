SELECT account_id, contract_type, instrument AS symbol, trip_no, if(direction = 1, 'Long', 'Short') AS side,
       min(fill_ts) AS opened_ts, max(fill_ts) FILTER (held = 0) AS closed_ts, count(*) AS fills,
       max(held)::DOUBLE AS peak_quantity,
       sum(price * moved) FILTER (held > was) / sum(moved) FILTER (held > was) AS entry_price,
       sum(price * moved) FILTER (held < was) / sum(moved) FILTER (held < was) AS exit_price
FROM trip_legs
GROUP BY ALL
