-- uses: checked_rows
SELECT record_id, failed_checks, len(failed_checks) = 0 AS is_valid
FROM checked_rows
WHERE batch_date IS NULL
