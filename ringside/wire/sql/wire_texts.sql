-- Each distinct record as text, with its JSON `document` and the two times that it states.
WITH raw AS (
    SELECT DISTINCT topic, partition_id, kafka_offset, ingested_at,
        [coalesce([h.value FOR h IN headers IF h.key = 'namespace'][-1], 'live'::BLOB), coalesce(body, 'null'::BLOB)]
            AS bytes
    FROM wire_records
), texts AS (
    -- Bytes that are not UTF-8 are cut into characters, whole or broken off, and decoded one by one.
    SELECT * EXCLUDE (bytes), [
        coalesce(try(decode(b)), array_to_string([
            coalesce(try(decode(unhex(piece))), chr(65533)) FOR piece IN regexp_extract_all(hex(b),
                '(C[2-9A-F]|D.)[89AB].|(E0[AB].|ED[89].|E[1-9ABCEF][89AB].)([89AB].)?'
                || '|(F0[9AB].|F[1-3][89AB].|F48.)([89AB].){0,2}|..')
        ], '')) FOR b IN bytes
    ] AS decoded
    FROM raw
), documents AS (
    -- DuckDB forgives trailing commas, NaN and infinities, which JSON does not have.
    SELECT * EXCLUDE (decoded), decoded[1] AS namespace, decoded[2] AS body,
        CASE WHEN json_valid(decoded[2])
            AND NOT regexp_matches(regexp_replace(decoded[2], '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[]}]|nan|inf')
        THEN decoded[2]::JSON END AS document
    FROM texts
)
SELECT *, [
    CASE WHEN regexp_full_match(stated, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:\d\d)')
    THEN TRY_CAST(stated AS TIMESTAMPTZ) END FOR stated IN [document ->> 'event_time', document ->> 'emitted_at']
] AS times
FROM documents
