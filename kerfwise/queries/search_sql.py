"""SQL equivalents of the :mod:`kerfwise.queries.search` queries, implemented as a join on n-grams."""

WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"

ENTRY_TEXTS_SQL = "SELECT entry_id AS id, concat_ws(' ', status, keywords, cause) AS text FROM knowledge_entries"
REQUEST_TEXTS_SQL = (
    "SELECT DISTINCT request_id AS id, query_text AS text FROM diagnosis_requests"
)


def _ngram_counts_sql(texts_sql: str) -> str:
    return f"""
    SELECT id, gram, count(*) AS occurrences
    FROM (
        SELECT id, unnest([w[i:i + 1] FOR i IN range(1, len(w))] || [w[i:i + 2] FOR i IN range(1, len(w) - 1)]) AS gram
        FROM (SELECT id, ' ' || unnest(string_split_regex(lower(text), '{WHITESPACE_PATTERN}+')) || ' ' AS w FROM ({texts_sql}))
        WHERE w != '  '
    )
    GROUP BY ALL"""


def with_similarities(documents_sql: str, queries_sql: str) -> str:
    return f"""
WITH held AS ({_ngram_counts_sql(documents_sql)}
), asked AS ({_ngram_counts_sql(queries_sql)}
), vocabulary AS (
    SELECT gram, sum(occurrences)::BIGINT AS occurrences, count(*) AS df,
           ln((1 + (SELECT count(*) FROM ({documents_sql}))) / (1 + df)) + 1 AS idf
    FROM held GROUP BY gram
), document_terms AS (
    SELECT id, gram, h.occurrences, df, idf,
           h.occurrences * idf / sqrt(sum((h.occurrences * idf) ** 2) OVER (PARTITION BY id)) AS weight
    FROM held h JOIN vocabulary USING (gram)
), query_terms AS (
    SELECT id, gram, a.occurrences * idf / sqrt(sum((a.occurrences * idf) ** 2) OVER (PARTITION BY id)) AS weight
    FROM asked a JOIN vocabulary USING (gram)
), similarities AS (
    SELECT q.id AS query, d.id AS document, sum(q.weight * d.weight) AS similarity,
           row_number() OVER (PARTITION BY q.id ORDER BY round(similarity, 9) DESC, d.id)::INT AS hit_rank
    FROM query_terms q JOIN document_terms d USING (gram) GROUP BY q.id, d.id
)"""


WITH_KNOWLEDGE = with_similarities(ENTRY_TEXTS_SQL, REQUEST_TEXTS_SQL)
_WITH_CORPUS = with_similarities(
    "SELECT doc_id AS id, text FROM documents",
    "SELECT item_id AS id, text FROM benchmark",
)

KNOWLEDGE_INDEX_SQL = f"{WITH_KNOWLEDGE} SELECT id AS entry_id, gram, occurrences, df, idf, weight FROM document_terms"

SIMILARITIES_SQL = f"{WITH_KNOWLEDGE} SELECT query AS request_id, document AS entry_id, similarity FROM similarities"

CORPUS_VOCABULARY_SQL = f"{_WITH_CORPUS} SELECT * FROM vocabulary"

CORPUS_HITS_SQL = f"""{_WITH_CORPUS}
SELECT query AS item_id, hit_rank, document AS doc_id, similarity FROM similarities WHERE hit_rank <= 3
"""
