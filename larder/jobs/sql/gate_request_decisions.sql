WITH sound AS (
    SELECT *, coalesce([c FOR c IN checks IF c.status = 'FAIL'], []) AS failed
    FROM judged_requests WHERE fault IS NULL
),
explained AS (
    SELECT *, [c.severity || ': ' || coalesce(c.check_name, '') FOR c IN failed] || [r FOR r IN [
        if(true_rate > 0.01, 'error_rate_exceeded', NULL),
        if(true_rate <= 0.01 AND invalid_rows > 0, 'invalid_rows_within_limit', NULL),
        if(warning_rows > 0, 'warning_rows', NULL),
        if(total_rows = 0, 'empty_dataset', NULL)
    ] IF r IS NOT NULL] AS reasons
    FROM sound
)
SELECT request_id, dataset,
    CASE WHEN true_rate > 0.01 OR len([
            c FOR c IN failed
            IF c.severity = 'ERROR' AND c.check_type IN ('REFERENTIAL_INTEGRITY', 'UNIQUENESS')
         ]) > 0 THEN 'BLOCKED'
         WHEN len(reasons) > 0 THEN 'NEEDS_REVIEW'
         ELSE 'APPROVED' END AS status,
    if(len(reasons) = 0, 'no_failures', array_to_string(reasons, '; ')) AS reason,
    len([c FOR c IN failed IF c.severity = 'ERROR'])::INTEGER AS failed_error_checks,
    len([c FOR c IN failed IF c.severity = 'WARNING'])::INTEGER AS failed_warning_checks
FROM explained
