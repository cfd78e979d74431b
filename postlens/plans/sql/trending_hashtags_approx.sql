-- trending_hashtags_approx: each day's hashtags on at least 1% of that day's posts (exact counts).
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
days AS (SELECT post_id, CAST(created_at AS DATE) AS day, regexp_extract_all(lower(regexp_replace(replace(text, 'İ', 'i' || chr(775)), '(\p{L})Σ([^\p{L}]|$)', '\1ς\2', 'g')), '#([\p{L}\p{N}_]+)', 1) AS tags FROM current_posts),
totals AS (SELECT day, count(*) AS n FROM days GROUP BY day),
tagged AS (SELECT DISTINCT day, post_id, unnest(tags) AS hashtag FROM days)
SELECT t.day, t.hashtag, count(*) AS n_posts FROM tagged t JOIN totals d USING (day)
GROUP BY t.day, t.hashtag, d.n HAVING count(*) >= d.n * 0.01
