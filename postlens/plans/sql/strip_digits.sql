-- strip_digits: every delivered post with its text and the cleaned text.
SELECT post_id, text, regexp_replace(text, '[0-9]+', '', 'g') AS out
FROM feed_posts
