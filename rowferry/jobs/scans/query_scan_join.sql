SELECT cons_id, cust_id, status_code, contract_cap, username, email
FROM consumers LEFT JOIN src_users ON id = cust_id
WHERE status_code IN ('0', '1') AND contract_cap >= 8
