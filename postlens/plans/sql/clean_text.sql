-- clean_text: every delivered post with its text and the cleaned text.
SELECT post_id, text, replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(trim(regexp_replace(regexp_replace(text, 'http[^\t-\r\x1c-\x1f\x85\p{Z}]+', '', 'g'), 'bit[^\n]ly/[^\t-\r\x1c-\x1f\x85\p{Z}]+', '', 'g'), '[link]'), 'RT[\t-\r\x1c-\x1f\x85\p{Z}]@[A-Za-z][A-Za-z0-9_-]+', '', 'g'), '@[A-Za-z][A-Za-z0-9_-]+', '', 'g'), '[!"$%&''()*+,\-./:;<=>?\[\]^_`{|}~•@â]+', ' ', 'g'), '[0-9]+', '', 'g'), '#[A-Za-z][A-Za-z0-9_-]+', '', 'g'), chr(10), '') AS out
FROM feed_posts
