-- trim_link_marker: every delivered post with its text and the cleaned text.
SELECT post_id, text, trim(text, '[link]') AS out
FROM feed_posts
