WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, length(whole) AS n,
           [('0x' || substr(sha256(concat('1:', doc_id)), 1 + 8 * i, 8))::BIGINT FOR i IN range(4)] AS draws
    FROM documents
), cut AS (
    SELECT *, list_sort([draws[1] % (n + 1), draws[2] % (n + 1)]) AS cuts,
           '<P>' || substr(whole, 1, cuts[1]) AS prefix,
           '<M>' || substr(whole, cuts[1] + 1, cuts[2] - cuts[1]) AS middle,
           '<S>' || substr(whole, cuts[2] + 1) AS suffix,
           CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR draws[3] % 100 >= 90 THEN 'plain'
                WHEN draws[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form, if(form = 'plain', NULL, cuts[1]) AS prefix_chars,
       if(form = 'plain', NULL, cuts[2] - cuts[1]) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN prefix || suffix || middle WHEN 'spm' THEN suffix || prefix || middle
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut
