-- match_has: delivered posts passing one rule term.
SELECT post_id, ingested_at, has_media, has_links
FROM feed_posts
WHERE coalesce(coalesce(has_media, false) OR coalesce(has_links, false), false)
