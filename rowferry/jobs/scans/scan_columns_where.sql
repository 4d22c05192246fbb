SELECT org_no, cons_id, cons_no, contract_cap, build_date
FROM consumers
WHERE status_code <> '9' AND (build_date >= DATE '2023-01-01' OR run_cap > contract_cap)
