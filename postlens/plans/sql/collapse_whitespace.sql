-- collapse_whitespace: every delivered post with its text and the cleaned text.
SELECT post_id, text, regexp_replace(text, '[\t-\r\x1c-\x1f\x85\p{Z}]+', ' ', 'g') AS out
FROM feed_posts
