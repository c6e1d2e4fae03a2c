WITH worded AS (
    SELECT doc_id, source, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(coalesce(text, ''), chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
    FROM placed
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), repeats AS (
    SELECT doc_id, place FROM windows WHERE phrase IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place) AS n_repeat_words
    FROM (SELECT doc_id, place + unnest([0, 1, 2]) AS place FROM repeats)
    GROUP BY doc_id
), counted AS (
    SELECT doc_id, source, len(words) AS n_words, len(lines) AS n_lines,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM worded LEFT JOIN covered USING (doc_id)
), ruled AS (
    SELECT *, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           base_failed OR n_symbols > 0.1::DOUBLE * n_words OR n_dup_lines > 0.3::DOUBLE * n_lines
               OR word_chars NOT BETWEEN 3 * n_words AND 10 * n_words AS rule_failed
    FROM counted
), hosts AS (
    SELECT source, count(*) AS n, count(*) FILTER (rule_failed) AS failures,
           sum(count(*) FILTER (rule_failed)) OVER () / sum(count(*)) OVER () AS mean
    FROM ruled WHERE source IS NOT NULL GROUP BY source
), prior AS (
    SELECT round(least(1, greatest(0,
               (sum(n * (failures / n - mean) ** 2) / nullif(min(mean * (1 - mean)), 0)
                   - count(*) + 1)
               / nullif(sum(n) - sum(n * n) / sum(n) - count(*) + 1, 0))), 10) AS own
    FROM hosts
), rates AS (
    SELECT source, (own * failures + (1 - own) * mean) / (own * n + (1 - own)) AS host_failure_rate
    FROM hosts, prior
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
       NOT base_failed AND coalesce(host_failure_rate <= 0.5, true) AS kept,
       source, host_failure_rate
FROM ruled LEFT JOIN rates USING (source)
