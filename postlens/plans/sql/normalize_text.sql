-- normalize_text: every delivered post with its text and the cleaned text.
SELECT post_id, text, lower(regexp_replace(replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(replace(replace(replace(replace(regexp_replace(regexp_replace(text, 'https?://[^\t-\r\x1c-\x1f\x85\p{Z}]+', '', 'g'), 'http[^\t-\r\x1c-\x1f\x85\p{Z}]+', '', 'g'), '&amp', 'and'), '&lt', '<'), '&gt', '>'), chr(160), ' '), '[\r\n]+', ' ', 'g'), '@[\p{L}\p{N}_]+', '', 'g'), '#[\p{L}\p{N}_]+', '', 'g'), '[\t-\r\x1c-\x1f\x85\p{Z}]+', ' ', 'g'), 'İ', 'i' || chr(775)), '(\p{L})Σ([^\p{L}]|$)', '\1ς\2', 'g')) AS out
FROM feed_posts
