-- Each delivered time text in its three readings.
-- uses: response_records
SELECT record_type AS type, seq, pos, record ->> 'posted' AS posted_text, posted,
       epoch(posted)::BIGINT AS epoch_seconds,
       strftime(posted AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') AS cursor_text
FROM response_records
WHERE record_type <> 'user' AND json_type(record, '$.posted') = 'VARCHAR'
