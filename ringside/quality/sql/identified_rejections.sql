SELECT *, if(json_type(document, 'run_id') = 'VARCHAR', document ->> 'run_id', NULL) AS run_id,
    if(json_type(document, 'event_id') = 'VARCHAR', document ->> 'event_id', NULL) AS event_id
FROM (SELECT *, TRY_CAST(body AS JSON) AS document FROM rejections)
