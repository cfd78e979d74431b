-- flatten_newlines: every delivered post with its text and the cleaned text.
SELECT post_id, text, regexp_replace(text, '[\r\n]+', ' ', 'g') AS out
FROM feed_posts
