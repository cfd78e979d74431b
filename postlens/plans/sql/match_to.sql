-- match_to: delivered posts passing one rule term.
SELECT post_id, ingested_at, reply_to
FROM feed_posts
WHERE coalesce(lower(reply_to) = 'harbordesk', false)
