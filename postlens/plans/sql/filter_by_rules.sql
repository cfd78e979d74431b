-- filter_by_rules: current posts matched by at least one rule.
WITH current_posts AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY post_id
            ORDER BY ingested_at DESC NULLS LAST, created_at DESC NULLS LAST, author_id DESC NULLS LAST,
                     author DESC NULLS LAST, text DESC NULLS LAST, lang DESC NULLS LAST,
                     conversation_id DESC NULLS LAST, reply_to DESC NULLS LAST, is_retweet DESC NULLS LAST,
                     is_reply DESC NULLS LAST, is_quote DESC NULLS LAST, is_verified DESC NULLS LAST,
                     has_media DESC NULLS LAST, has_links DESC NULLS LAST) AS rn
        FROM feed_posts)
    WHERE rn = 1),
features AS (
    SELECT *, regexp_extract_all(lower(regexp_replace(replace(text, 'İ', 'i' || chr(775)), '(\p{L})Σ([^\p{L}]|$)', '\1ς\2', 'g')), '[\p{L}\p{N}_]+') AS toks, regexp_extract_all(lower(regexp_replace(replace(text, 'İ', 'i' || chr(775)), '(\p{L})Σ([^\p{L}]|$)', '\1ς\2', 'g')), '#([\p{L}\p{N}_]+)', 1) AS tags,
           ' ' || array_to_string(regexp_extract_all(lower(regexp_replace(replace(text, 'İ', 'i' || chr(775)), '(\p{L})Σ([^\p{L}]|$)', '\1ς\2', 'g')), '[\p{L}\p{N}_]+'), ' ') || ' ' AS padded,
           lower(regexp_replace(replace(author, 'İ', 'i' || chr(775)), '(\p{L})Σ([^\p{L}]|$)', '\1ς\2', 'g')) AS author_l, lower(regexp_replace(replace(reply_to, 'İ', 'i' || chr(775)), '(\p{L})Σ([^\p{L}]|$)', '\1ς\2', 'g')) AS reply_to_l, lower(regexp_replace(replace(lang, 'İ', 'i' || chr(775)), '(\p{L})Σ([^\p{L}]|$)', '\1ς\2', 'g')) AS lang_l
    FROM current_posts),
matches AS (
    SELECT f.* EXCLUDE (toks, tags, padded, author_l, reply_to_l, lang_l), r.rule_id, r.tag
    FROM features f, search_rules r
    WHERE coalesce(list_bool_and(list_transform(r.clauses,
              lambda grp: coalesce(list_bool_or(list_transform(grp, lambda term: coalesce(CASE lower(term.kind) WHEN 'keyword' THEN list_contains(f.toks, lower(regexp_replace(replace(term.value, 'İ', 'i' || chr(775)), '(\p{L})Σ([^\p{L}]|$)', '\1ς\2', 'g'))) WHEN 'phrase' THEN CASE WHEN len(regexp_extract_all(lower(regexp_replace(replace(term.value, 'İ', 'i' || chr(775)), '(\p{L})Σ([^\p{L}]|$)', '\1ς\2', 'g')), '[\p{L}\p{N}_]+')) > 0 THEN contains(f.padded, ' ' || array_to_string(regexp_extract_all(lower(regexp_replace(replace(term.value, 'İ', 'i' || chr(775)), '(\p{L})Σ([^\p{L}]|$)', '\1ς\2', 'g')), '[\p{L}\p{N}_]+'), ' ') || ' ') END WHEN 'hashtag' THEN list_contains(f.tags, regexp_replace(lower(regexp_replace(replace(term.value, 'İ', 'i' || chr(775)), '(\p{L})Σ([^\p{L}]|$)', '\1ς\2', 'g')), '^#', '')) WHEN 'from' THEN f.author_l = lower(regexp_replace(replace(term.value, 'İ', 'i' || chr(775)), '(\p{L})Σ([^\p{L}]|$)', '\1ς\2', 'g')) WHEN 'to' THEN f.reply_to_l = lower(regexp_replace(replace(term.value, 'İ', 'i' || chr(775)), '(\p{L})Σ([^\p{L}]|$)', '\1ς\2', 'g')) WHEN 'conversation_id' THEN f.conversation_id = TRY_CAST(term.value AS BIGINT) WHEN 'has' THEN CASE lower(term.value) WHEN 'media' THEN f.has_media WHEN 'links' THEN f.has_links END WHEN 'is' THEN CASE lower(term.value) WHEN 'retweet' THEN f.is_retweet WHEN 'reply' THEN f.is_reply WHEN 'quote' THEN f.is_quote WHEN 'verified' THEN f.is_verified END WHEN 'lang' THEN f.lang_l = lower(regexp_replace(replace(term.value, 'İ', 'i' || chr(775)), '(\p{L})Σ([^\p{L}]|$)', '\1ς\2', 'g')) END, false) <> coalesce(term.negated, false))), false))), false))
SELECT * FROM current_posts WHERE post_id IN (SELECT post_id FROM matches)
