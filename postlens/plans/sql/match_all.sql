-- match_all: delivered posts passing one rule term.
SELECT post_id, ingested_at, text
FROM feed_posts
WHERE coalesce(coalesce(list_contains(regexp_extract_all(lower(regexp_replace(replace(text, 'İ', 'i' || chr(775)), '(\p{L})Σ([^\p{L}]|$)', '\1ς\2', 'g')), '[\p{L}\p{N}_]+'), 'coffee'), false) AND coalesce(list_contains(regexp_extract_all(lower(regexp_replace(replace(text, 'İ', 'i' || chr(775)), '(\p{L})Σ([^\p{L}]|$)', '\1ς\2', 'g')), '[\p{L}\p{N}_]+'), 'good'), false), false)
