-- strip_punctuation: every delivered post with its text and the cleaned text.
SELECT post_id, text, regexp_replace(text, '[!"$%&''()*+,\-./:;<=>?\[\]^_`{|}~•@â]+', ' ', 'g') AS out
FROM feed_posts
