-- The posts of stored users.
SELECT p.*, display_name AS username FROM posts p JOIN users u ON u.id = p.owner_id
