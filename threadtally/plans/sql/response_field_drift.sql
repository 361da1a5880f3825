-- The top-level keys of all object records.
-- uses: response_records
WITH objects AS (
    SELECT *, count(*) OVER (PARTITION BY record_type) AS n_objects
    FROM response_records
    WHERE json_type(record) = 'OBJECT'
), entries AS (
    SELECT *, unnest(json_keys(record)) AS field, unnest(json_type(record, '$.*')) AS kind
    FROM objects
)
SELECT record_type, field, bool_or(field IN fields) AS declared, count(*) AS n_present,
       count(*) FILTER (kind = 'NULL') AS n_null, max(n_objects) - count(*) AS n_absent,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM entries
GROUP BY record_type, field
