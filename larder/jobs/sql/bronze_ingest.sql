SELECT drop_name, dataset, outcome AS status, if(outcome = 'WRITTEN', records, NULL) AS row_count
FROM (
    SELECT *, CASE
        WHEN bool_or(status != 'OK') OVER whole_drop THEN 'NOT_STARTED'
        WHEN place > min(place) FILTER (malformed > 0) OVER whole_drop THEN 'NOT_STARTED'
        WHEN malformed > 0 THEN 'FAILED'
        ELSE 'WRITTEN' END AS outcome
    FROM source_files WINDOW whole_drop AS (PARTITION BY drop_name)
)
