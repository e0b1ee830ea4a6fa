-- The behaviour log with a user_item_id key ('nan' for a null id).
SELECT *, coalesce(CAST(user_id AS VARCHAR), 'nan') || '_' || coalesce(CAST(item_id AS VARCHAR), 'nan') AS user_item_id FROM behavior_log
