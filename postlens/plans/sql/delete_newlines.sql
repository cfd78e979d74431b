-- delete_newlines: every delivered post with its text and the cleaned text.
SELECT post_id, text, replace(text, chr(10), '') AS out
FROM feed_posts
