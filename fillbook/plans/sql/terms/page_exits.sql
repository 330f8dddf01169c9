-- The pages to complete, without the payload, whose spelling is open.
WITH trips AS (
    SELECT account_id, contract_type, instrument AS asset, trip_no, if(direction = 1, 'Long', 'Short') AS side,
           min(fill_ts) AS opened_ts, max(fill_ts) FILTER (held = 0) AS closed_ts,
           sum(@units(price) * @units(was - held)) FILTER (held < was) AS weighted,
           sum(@units(was - held)) FILTER (held < was) AS weight
    FROM trip_legs
    GROUP BY ALL
), waiting AS (
    SELECT account_id, page_id, asset, side, left(entry_date, 19) || 'Z' AS start, @iso_time(start) AS entry_ts
    FROM current_pages
    WHERE exit_price IS NULL AND exit_date IS NULL
), matched AS (
    SELECT *, (2 * weighted + weight) // (2 * weight) AS eighths
    FROM waiting
    JOIN trips USING (account_id, asset, side)
    WHERE epoch_us(opened_ts) < epoch_us(entry_ts) + 1000000 AND (closed_ts IS NULL OR closed_ts >= entry_ts)
    QUALIFY row_number() OVER (PARTITION BY account_id, page_id ORDER BY contract_type, trip_no DESC) = 1
)
SELECT account_id, page_id, asset, side, entry_ts, contract_type, trip_no, @shown_price(eighths) AS exit_price,
       @entry_date(closed_ts) AS exit_date
FROM matched
WHERE closed_ts IS NOT NULL
