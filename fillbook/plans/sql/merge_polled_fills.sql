WITH polled AS (
    SELECT contract_type, account_id, fill_id, struct_pack(instrument, side, price, quantity, fee, fill_ts) AS listed
    FROM listed_fills
    WHERE fill_id IS NOT NULL AND instrument IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY contract_type, account_id, fill_id ORDER BY poll_ts DESC, page, response_id, pos) = 1
), versions AS (
    SELECT *, unnest(coalesce(listed, stored))
    FROM (SELECT contract_type, account_id, fill_id,
                 struct_pack(instrument, side, price, quantity, fee, fill_ts) AS stored
          FROM stored_fills)
    FULL JOIN polled USING (contract_type, account_id, fill_id)
)
SELECT contract_type, account_id, fill_id, instrument, side, price::DOUBLE AS price, quantity::DOUBLE AS quantity,
       fee::DOUBLE AS fee, fill_ts,
       CASE WHEN stored IS NULL THEN 'inserted' WHEN listed IS NULL THEN 'kept'
            WHEN stored IS DISTINCT FROM listed THEN 'updated' ELSE 'unchanged' END AS action
FROM versions
