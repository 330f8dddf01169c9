-- The distinct stored fills of all markets, as text.
SELECT DISTINCT 'inverse' AS contract_type, * FROM inverse_fills
UNION ALL BY NAME
SELECT DISTINCT 'usdt_perp' AS contract_type, * FROM linear_fills
UNION ALL BY NAME
SELECT DISTINCT 'spot' AS contract_type, * FROM spot_fills
