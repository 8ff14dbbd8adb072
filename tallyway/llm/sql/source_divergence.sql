-- The summed gaps between every two sources of a language, term by term, and each source's telling terms.
WITH texts AS (
    SELECT row_number() OVER () AS number, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
uses AS (
    SELECT number, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM texts
),
kept AS (SELECT lang, term, count(*) AS lang_count FROM uses GROUP BY ALL HAVING count(DISTINCT number) >= 3),
sources AS (SELECT DISTINCT lang, source FROM texts),
counts AS (
    SELECT lang, source, term, lang_count, coalesce(own, 0) AS own
    FROM sources JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS own FROM uses GROUP BY ALL) USING (lang, source, term)
),
shares AS (
    SELECT lang, source, term, own,
           1 + 1000000000::HUGEINT * (own + 1) // sum(own + 1) OVER (PARTITION BY lang, source) AS p,
           1 + 1000000000::HUGEINT * (lang_count + 1) // sum(lang_count + 1) OVER (PARTITION BY lang, source) AS q
    FROM counts
),
sums AS (
    SELECT lang, one.source, other.source AS item, sum((one.p - other.p) * (one.p - other.p) // other.p) AS value
    FROM shares AS one JOIN shares AS other USING (lang, term)
    GROUP BY ALL
),
items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0)::BIGINT AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang) LEFT JOIN sums USING (lang, source, item)
    WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, ((p - q) * (p - q) // q)::BIGINT FROM shares WHERE own > 0 AND p > q
)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items
QUALIFY part = 'pair' OR rank <= 200
