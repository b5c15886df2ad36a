WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), triples AS (
    SELECT doc_id, unnest(range(len(words) - 2)) AS start, unnest(words[:-3]) AS first, unnest(words[2:-2]) AS second,
           unnest(words[3:]) AS third
    FROM texts WHERE len(words) >= 3
), repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS n
    FROM (SELECT * FROM triples QUALIFY count(*) OVER (PARTITION BY doc_id, first, second, third) > 1),
         range(3) AS steps (step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       NOT (base_failed
            OR word_chars NOT BETWEEN 3 * n_words AND 10 * n_words
            OR 10 * n_symbols > n_words
            OR n_dup_lines > greatest(1, 0.3 * len(lines))
            OR 5 * len([word FOR word IN words IF NOT regexp_matches(word, '\pL')]) > n_words
            OR 2 * len(regexp_extract_all(body, '\p{Lu}')) > word_chars
            OR len([line FOR line IN lines IF regexp_matches(line, '^[\s\v]*[-*•‣◦▪][\s\v]')])
               > 0.9 * len(lines)
            OR len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[ \t\r]*$')])
               > greatest(1, 0.3 * len(lines))) AS kept
FROM texts LEFT JOIN repeats USING (doc_id)
