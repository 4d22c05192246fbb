WITH ticks AS (
    SELECT run_id, total_records, records,
        greatest(ceil((epoch_us(logged_at) - epoch_us(started_at)) / 5e6), 1)::BIGINT AS tick
    FROM sync_runs JOIN (SELECT DISTINCT * FROM batch_log) USING (run_id)
    WHERE total_records > 0 AND kind = 'written'
), summed AS (
    SELECT DISTINCT run_id, tick, total_records,
        sum(records) OVER (PARTITION BY run_id ORDER BY tick)::BIGINT AS done
    FROM ticks
)
SELECT run_id, tick, done AS processed_records, 100 * done / total_records AS percent_done,
    done / (5 * tick) AS records_per_second,
    if(total_records > done AND done > 0, (total_records - done) / records_per_second, NULL)
        AS seconds_left
FROM summed
