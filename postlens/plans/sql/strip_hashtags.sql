-- strip_hashtags: every delivered post with its text and the cleaned text.
SELECT post_id, text, regexp_replace(text, '#[A-Za-z][A-Za-z0-9_-]+', '', 'g') AS out
FROM feed_posts
