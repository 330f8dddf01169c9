-- The distinct closed results that have a value in dollars.
SELECT *, if(contract_type = 'inverse', pnl::DECIMAL(19, 8) * avg_exit_price::DECIMAL(19, 8), pnl) AS usd
FROM (SELECT DISTINCT * FROM closed_pnl)
WHERE usd IS NOT NULL
