-- Streaming stores what one batch collection would.
-- uses: collect_archive
SELECT * FROM collect_archive
