-- Actions per user, item, hour text and behaviour; null keys left out.
SELECT CAST(user_id AS VARCHAR) || '_' || CAST(item_id AS VARCHAR) AS user_item_id, user_id, item_id, time, behavior_type, count(*) AS cnt
FROM behavior_log WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND time IS NOT NULL
GROUP BY user_id, item_id, time, behavior_type
