-- match_from: delivered posts passing one rule term.
SELECT post_id, ingested_at, author
FROM feed_posts
WHERE coalesce(lower(author) = 'trendrelay', false)
