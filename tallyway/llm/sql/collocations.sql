-- Each language's strongest collocations, from plain counts of all phrases of up to four words.
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(regexp_split_to_array(
               translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
),
counts AS (
    SELECT lang, phrase, size, count(*) AS a
    FROM (SELECT lang, size,
                 unnest([array_to_string(words[place + 1 : place + size], ' ')
                         FOR place IN range(len(words) - size + 1)]) AS phrase
          FROM pieces, range(1, 5) AS sizes(size))
    GROUP BY ALL HAVING a >= 30
),
candidates AS (SELECT *, string_split(phrase, ' ') AS words FROM counts WHERE size > 1),
fragments AS (
    SELECT lang, phrase
    FROM (SELECT lang, array_to_string(words[first : last], ' ') AS phrase, a AS longer
          FROM candidates, range(1, 5) AS firsts(first), range(1, 5) AS lasts(last)
          WHERE first < last AND last <= size AND last - first + 1 < size)
    JOIN counts USING (lang, phrase)
    WHERE 100 * longer >= 80 * a
),
cuts AS (
    SELECT lang, phrase, a, cut,
           array_to_string(words[: cut], ' ') AS head, array_to_string(words[cut + 1 :], ' ') AS tail
    FROM (FROM candidates ANTI JOIN fragments USING (lang, phrase)), range(1, 4) AS places(cut)
    WHERE cut < size
),
weakest AS (
    SELECT lang, phrase, a, l, r, (2000000::HUGEINT * a // (l + r))::BIGINT AS score
    FROM cuts
    JOIN (SELECT lang, phrase AS head, a AS l FROM counts) USING (lang, head)
    JOIN (SELECT lang, phrase AS tail, a AS r FROM counts) USING (lang, tail)
    QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM weakest JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY ALL) USING (lang)
QUALIFY rank <= 2000
