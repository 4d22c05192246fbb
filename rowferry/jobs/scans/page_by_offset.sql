SELECT row_number() OVER (ORDER BY org_no NULLS FIRST, cons_id) AS position,
    cons_id, org_no, cons_no, cons_name
FROM consumers
QUALIFY position BETWEEN 101 AND 200
