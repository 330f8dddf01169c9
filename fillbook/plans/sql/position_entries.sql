SELECT e.*
FROM newest_entries e
JOIN open_rows p ON p.account_id = e.account_id AND p.contract_type = e.contract_type AND p.symbol = e.asset
WHERE p.newest AND p.contract_type != 'spot'
