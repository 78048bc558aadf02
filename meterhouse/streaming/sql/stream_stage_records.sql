SELECT landed.source_file, count(*) AS records, count(staged.record_id) AS staged,
    count(unfit.record_id) AS quarantined, count(*) FILTER (landed.service NOT IN ('yellow', 'green')) AS ignored,
    max(pickup_datetime) AS last_pickup
FROM {{landed_objects}} AS landed
LEFT JOIN (SELECT * FROM {{staged_records}} WHERE service != 'fhv') AS staged ON staged.record_id = landed.record_id
LEFT JOIN {{landing_quarantine}} AS unfit ON unfit.record_id = landed.record_id
GROUP BY landed.source_file
