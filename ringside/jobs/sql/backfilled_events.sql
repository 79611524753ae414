-- The facts after ingestion and reconciliation, with arrival standing in for the times that those jobs stamp.
-- uses: stream_ingest
SELECT * REPLACE (if(excessively_late, ingested_at, corrected_at) AS corrected_at), ingested_at AS processed_at
FROM stream_ingest
