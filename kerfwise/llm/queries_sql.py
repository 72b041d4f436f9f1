"""DuckDB reference implementations of the corpus queries that can be expressed in plain SQL."""

_ASCII_LOWER_SQL = "translate(coalesce({}, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

EXACT_COPIES_SQL = f"""
WITH digests AS (SELECT doc_id, sha256({_ASCII_LOWER_SQL.format("text")}) AS text_sha256 FROM documents)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = keep_id AS kept, text_sha256
FROM digests WINDOW equal AS (PARTITION BY text_sha256)
"""

URL_VERDICTS_SQL = f"""
WITH rules(action, domain, prefix) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
),
urls AS (
    SELECT page_id, {_ASCII_LOWER_SQL.format("regexp_extract(url, '://([^/?#]*)', 1)")} AS host,
        coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, host, path, domain || prefix AS rule, coalesce(action, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(domain || prefix) DESC) = 1
"""

COLLOCATIONS_SQL = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
        regexp_extract_all(unnest(regexp_split_to_array({_ASCII_LOWER_SQL.format("text")}, '[.,;:!?\x0A-\x0D]')), '[^ \t]+') AS w
    FROM documents
),
places AS (SELECT lang, unnest(w) AS w1, unnest(w[2:]) AS w2, unnest(w[3:]) AS w3 FROM pieces),
counts AS (
    SELECT lang, phrase, count(*) AS f
    FROM (SELECT lang, unnest([w1, w1 || ' ' || w2, w1 || ' ' || w2 || ' ' || w3]) AS phrase FROM places)
    WHERE phrase IS NOT NULL GROUP BY ALL
),
candidates AS (SELECT lang, phrase, f AS a, string_split(phrase, ' ') AS w FROM counts WHERE f >= 10 AND len(w) > 1),
cuts AS (
    SELECT *, array_to_string(w[:k], ' ') AS head, array_to_string(w[k + 1:], ' ') AS rest
    FROM (SELECT *, unnest(range(1, len(w))) AS k FROM candidates)
),
covers AS (SELECT lang, unnest([head, rest]) AS phrase, a AS cover FROM cuts),
scored AS (
    SELECT cuts.lang, cuts.phrase, a, l.f AS l, r.f AS r,
        (1000000::HUGEINT * a * a // (l.f::HUGEINT * r.f))::BIGINT AS score
    FROM cuts JOIN counts l ON l.lang = cuts.lang AND l.phrase = head
        JOIN counts r ON r.lang = cuts.lang AND r.phrase = rest
        ANTI JOIN covers ON covers.lang = cuts.lang AND covers.phrase = cuts.phrase AND 100 * cover >= 50 * a
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, count(*) AS n FROM places GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
