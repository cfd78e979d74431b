-- lowercase: every delivered post with its text and the cleaned text.
SELECT post_id, text, lower(regexp_replace(replace(text, 'İ', 'i' || chr(775)), '(\p{L})Σ([^\p{L}]|$)', '\1ς\2', 'g')) AS out
FROM feed_posts
