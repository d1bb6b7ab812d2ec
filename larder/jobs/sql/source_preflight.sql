SELECT drop_name, dataset, file_name, status,
    bool_and(status = 'OK') OVER (PARTITION BY drop_name) AS drop_ready
FROM source_files
