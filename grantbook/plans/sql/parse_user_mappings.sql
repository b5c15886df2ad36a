-- DuckDB has no XML parser. Patterns are enough for documents of plain elements and named entities.
WITH documents AS (
    SELECT request_id, regexp_extract_all(mapping_xml, '<user>(.*?)</user>', 1, 's') AS entries,
           regexp_full_match(mapping_xml, '\s*(<altusers/>|<altusers>.*</altusers>)\s*', 's')
           AND NOT contains(regexp_replace(mapping_xml, '&(amp|lt|gt|apos|quot);', '', 'g'), '&') AS is_whole
    FROM access_requests
    WHERE request_type = 'apply' AND mapping_xml <> ''
), fields AS (
    SELECT request_id, position,
           [nullif(replace(replace(replace(replace(replace(
                regexp_extract(entry, '<' || tag || '(?:/>|>([^<]*)<)', 1),
                '&lt;', '<'), '&gt;', '>'), '&apos;', ''''), '&quot;', '"'), '&amp;', '&'), '')
            FOR tag IN ['original', 'new', 'DefaultSchema', 'LoginName', 'logintype', 'LoginType']] AS texts
    FROM (SELECT request_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS position FROM documents)
), broken AS (
    SELECT request_id FROM documents WHERE NOT is_whole
    UNION
    SELECT request_id FROM fields WHERE texts[1] IS NULL OR texts[2] IS NULL
)
SELECT request_id, position::INTEGER AS position, texts[1] AS original_user, texts[2] AS new_user,
       texts[3] AS default_schema, texts[4] AS login_name, upper(coalesce(texts[5], texts[6])[1]) AS login_type,
       'ok' AS status
FROM fields ANTI JOIN broken USING (request_id)
UNION ALL
SELECT request_id, 0, NULL, NULL, NULL, NULL, NULL, 'invalid_mapping' FROM broken
