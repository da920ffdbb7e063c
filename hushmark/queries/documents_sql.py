"""DuckDB statements for the document and page queries."""

from hushmark.queries import dataset_sql as sql
from hushmark.queries.documents import INSULTS

_MODEL = f"""
train AS (SELECT doc_id, text, toxic AS label FROM documents JOIN labels USING (doc_id) WHERE toxic IN (0, 1)),
weights AS {sql.log_odds(sql.count_ngrams_by_class(sql.ngrams("train")))}"""
_CENSORED = sql.censor_texts("documents", "doc_id", str(INSULTS), r"'\pL\pN'")

TRIAGE_DOCUMENTS = f"""
WITH {_MODEL}
SELECT (row_number() OVER (ORDER BY margin DESC, doc_id))::INT AS place, doc_id, margin, p_toxic,
    doc_id IN (SELECT doc_id FROM train) AS trained_on
FROM {sql.score_texts("documents")} QUALIFY place <= 20"""

SCORE_PAGES = f"""
WITH {_MODEL}
SELECT page_id, cleaned, len({sql.tokens("cleaned")}) AS n_words, margin, p_toxic
FROM (SELECT *, {sql.cleaned("text")} AS cleaned FROM {sql.score_texts("(SELECT page_id, html AS text FROM pages)")})"""

CENSOR_DOCUMENTS = f"SELECT doc_id, display, n_hits AS n_masked FROM {_CENSORED}"
