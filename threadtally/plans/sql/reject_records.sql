-- Bad bodies and invalid records.
-- uses: response_bodies, response_records
SELECT record_type, seq, pos, reason FROM response_records WHERE reason IS NOT NULL
UNION ALL
SELECT source || '_response', seq, -1, 'bad_response' FROM response_bodies WHERE NOT good
