-- A version's content is the sorted list of its leaves, with numbers in one spelling.
-- uses: checked_records
WITH versions AS (
    SELECT *, row_number() OVER () AS version FROM (
        SELECT namespace, run_id, event_id, body, false AS is_stored FROM checked_records WHERE reason IS NULL
        UNION ALL SELECT namespace, run_id, event_id, envelope, true FROM raw_events
    )
), contents AS (
    SELECT namespace, run_id, event_id, version, is_stored,
        list_sort(list([fullkey, coalesce((TRY_CAST(atom::VARCHAR AS DOUBLE) + 0)::VARCHAR, atom::VARCHAR)])) AS content
    FROM versions, json_tree(body)
    WHERE type NOT IN ('OBJECT', 'ARRAY', 'NULL') AND fullkey != '$.emitted_at'
    GROUP BY ALL
)
SELECT namespace, run_id, event_id, count(DISTINCT content) AS variants, count(*) FILTER (NOT is_stored) AS deliveries,
    bool_or(is_stored) AS stored
FROM contents
GROUP BY ALL
HAVING variants > 1
