SELECT account_id, fill_id, instrument AS product_id, held::DOUBLE AS held, if(held > 0, average, NULL) AS average_cost,
       taken * average AS cost_of_sale, coalesce(quantity - taken, 0)::DOUBLE AS uncovered
FROM spot_holdings
