SELECT * FROM consumers_copy
UNION ALL
SELECT * EXCLUDE (ppm_flag, ppm_type, user_type) FROM consumers
