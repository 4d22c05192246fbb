SELECT * FROM consumers_copy WHERE left(org_no, 5) IS DISTINCT FROM '64407'
UNION ALL
SELECT * EXCLUDE (ppm_flag, ppm_type, user_type) FROM consumers WHERE left(org_no, 5) = '64407'
