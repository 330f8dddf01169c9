SELECT contract_type, account_id, fill_id, poll_ts, instrument, side,
       price::DOUBLE AS price, quantity::DOUBLE AS quantity, fee::DOUBLE AS fee, fill_ts
FROM listed_fills
WHERE fill_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY contract_type, account_id, fill_id ORDER BY arrival, poll_ts, page, response_id, pos) = 1
