"""DuckDB SQL reference implementations of the word count queries."""

_WORD_OCCURRENCES_SQL = r"""
    SELECT doc_id, generate_subscripts(words, 1)::INT AS word_no, unnest(words) AS word
    FROM (
        SELECT doc_id, list_filter(string_split_regex(text, '[ \n\r]'), lambda w: w <> '') AS words
        FROM documents
    )
"""

WORD_COUNTS_SQL = (
    f"SELECT word, count(*) AS cnt FROM ({_WORD_OCCURRENCES_SQL}) GROUP BY word"
)

RUNNING_WORD_COUNTS_SQL = f"""
    SELECT *, row_number() OVER (PARTITION BY word ORDER BY doc_id, word_no) AS running_cnt
    FROM ({_WORD_OCCURRENCES_SQL})
"""
