-- match_is: delivered posts passing one rule term.
SELECT post_id, ingested_at, is_retweet, is_reply
FROM feed_posts
WHERE coalesce(NOT coalesce(is_retweet, false) AND NOT coalesce(is_reply, false), false)
