SELECT account_id,
       (row_number() OVER (PARTITION BY account_id ORDER BY first_ts DESC, order_id, product_id))::INT AS recency,
       order_id, product_id, price, size, commission, first_ts
FROM spot_orders
WHERE side = 'BUY'
QUALIFY recency <= 5
