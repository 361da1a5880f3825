-- The part of the archive's status that comes from post times.
-- uses: archive_status
SELECT oldest, newest, before_id, cursor_text FROM archive_status
