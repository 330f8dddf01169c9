SELECT * EXCLUDE (contract_type, record) FROM listed_derivative_fills WHERE contract_type = 'inverse'
