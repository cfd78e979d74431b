-- replace_entities: every delivered post with its text and the cleaned text.
SELECT post_id, text, replace(replace(replace(text, '&amp', 'and'), '&lt', '<'), '&gt', '>') AS out
FROM feed_posts
