WITH versions AS (
    SELECT contract_type, account_id, fill_id, instrument, side, price, quantity, fee, fill_ts,
           min(poll_ts) AS first_seen, max(poll_ts) AS last_seen
    FROM listed_fills
    WHERE fill_id IS NOT NULL
    GROUP BY ALL
), paired AS (
    SELECT *, row_number() OVER fill - 1 AS revision,
           lag(struct_pack(instrument, side, price, quantity, fee, fill_ts)) OVER fill AS earlier
    FROM versions
    WINDOW fill AS (
        PARTITION BY contract_type, account_id, fill_id
        ORDER BY first_seen, instrument NULLS FIRST, side NULLS FIRST, price NULLS FIRST, quantity NULLS FIRST,
                 fee NULLS FIRST, fill_ts NULLS FIRST)
)
SELECT contract_type, account_id, fill_id, revision, first_seen, last_seen,
       [name FOR name IN [if(instrument IS DISTINCT FROM earlier.instrument, 'instrument', NULL),
                          if(side IS DISTINCT FROM earlier.side, 'side', NULL),
                          if(price IS DISTINCT FROM earlier.price, 'price', NULL),
                          if(quantity IS DISTINCT FROM earlier.quantity, 'quantity', NULL),
                          if(fee IS DISTINCT FROM earlier.fee, 'fee', NULL),
                          if(fill_ts IS DISTINCT FROM earlier.fill_ts, 'fill_ts', NULL)]
        IF name IS NOT NULL] AS changed_fields,
       fee::DOUBLE AS fee, earlier.fee::DOUBLE AS previous_fee
FROM paired
WHERE revision > 0
