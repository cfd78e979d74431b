-- match_language: delivered posts passing one rule term.
SELECT post_id, ingested_at, lang
FROM feed_posts
WHERE coalesce(lower(lang) = 'en', false)
