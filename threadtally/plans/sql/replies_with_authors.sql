-- The replies of stored users.
SELECT r.*, display_name AS username FROM replies r JOIN users u ON u.id = r.user_id
