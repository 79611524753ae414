-- The stored facts as if all pending ones had been reconciled.
SELECT * REPLACE (if(excessively_late, coalesce(corrected_at, ingested_at), corrected_at) AS corrected_at)
FROM raw_events
