-- dedupe_posts: the latest delivery of each post.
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
    WHERE rn = 1)
SELECT * FROM current_posts
