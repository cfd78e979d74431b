-- match_conversation: delivered posts passing one rule term.
SELECT post_id, ingested_at, conversation_id
FROM feed_posts
WHERE coalesce(conversation_id = 1599999999999999777, false)
