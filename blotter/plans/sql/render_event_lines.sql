SELECT event_id AS row_id,
    coalesce(strftime(ts, '%m/%d/%Y %I:%M:%S %p'), '') || ',' || coalesce(event_type, '') || ',x,'
        || coalesce(CASE WHEN event_id % 50 <> 0 THEN CAST(user_id % 77 + 1 AS VARCHAR) END, '') AS line
FROM events
