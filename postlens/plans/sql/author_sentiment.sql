-- author_sentiment: per author: posts, posts per label, mean polarity.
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
cleaned AS (
    SELECT *, replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(trim(regexp_replace(regexp_replace(text, 'http[^\t-\r\x1c-\x1f\x85\p{Z}]+', '', 'g'), 'bit[^\n]ly/[^\t-\r\x1c-\x1f\x85\p{Z}]+', '', 'g'), '[link]'), 'RT[\t-\r\x1c-\x1f\x85\p{Z}]@[A-Za-z][A-Za-z0-9_-]+', '', 'g'), '@[A-Za-z][A-Za-z0-9_-]+', '', 'g'), '[!"$%&''()*+,\-./:;<=>?\[\]^_`{|}~•@â]+', ' ', 'g'), '[0-9]+', '', 'g'), '#[A-Za-z][A-Za-z0-9_-]+', '', 'g'), chr(10), '') AS processed_text FROM current_posts),
tokenised AS (
    SELECT post_id, regexp_extract_all(lower(regexp_replace(replace(processed_text, 'İ', 'i' || chr(775)), '(\p{L})Σ([^\p{L}]|$)', '\1ς\2', 'g')), '\p{L}+') AS toks FROM cleaned),
positions AS (
    SELECT post_id, toks, unnest(generate_series(1, len(toks))) AS pos FROM tokenised WHERE len(toks) > 0),
context AS (
    SELECT post_id, toks[pos] AS token,
           CASE WHEN pos > 1 THEN toks[pos - 1] END AS prev1,
           CASE WHEN pos > 2 THEN toks[pos - 2] END AS prev2
    FROM positions),
hits AS (
    SELECT c.post_id,
           CASE WHEN m.word IS NOT NULL THEN least(greatest(t.polarity * m.intensity, -1), 1) ELSE t.polarity END AS p0,
           CASE WHEN m.word IS NOT NULL THEN least(greatest(t.subjectivity * m.intensity, 0), 1) ELSE t.subjectivity END AS s,
           n.word IS NOT NULL AS negated
    FROM context c
    JOIN lexicon_entries t ON t.kind = 'term' AND t.word = c.token
    LEFT JOIN lexicon_entries m ON m.kind = 'modifier' AND m.word = c.prev1
    LEFT JOIN lexicon_entries n ON n.kind = 'negator'
         AND n.word = CASE WHEN m.word IS NOT NULL THEN c.prev2 ELSE c.prev1 END),
totals AS (
    SELECT post_id,
           sum(CASE WHEN negated THEN p0 * -0.5 ELSE p0 END) AS sum_p,
           sum(s) AS sum_s, count(*) AS n_hits
    FROM hits GROUP BY post_id),
scored AS (
    SELECT c.*,
           CASE WHEN c.processed_text IS NULL THEN NULL WHEN t.n_hits IS NULL THEN 0.0
                ELSE CAST(t.sum_p AS DOUBLE) / t.n_hits END AS polarity,
           CASE WHEN c.processed_text IS NULL THEN NULL WHEN t.n_hits IS NULL THEN 0.0
                ELSE CAST(t.sum_s AS DOUBLE) / t.n_hits END AS subjectivity
    FROM cleaned c LEFT JOIN totals t USING (post_id)),
labelled AS (
    SELECT *, CASE WHEN polarity IS NULL THEN NULL WHEN polarity < 0 THEN 'Negative'
                   WHEN polarity = 0 THEN 'Neutral' ELSE 'Positive' END AS sentiment
    FROM scored)
SELECT author_id, count(*) AS n_posts, count(*) FILTER (WHERE sentiment = 'Negative') AS n_negative,
       count(*) FILTER (WHERE sentiment = 'Neutral') AS n_neutral, count(*) FILTER (WHERE sentiment = 'Positive') AS n_positive,
       avg(polarity) AS avg_polarity
FROM labelled GROUP BY author_id
