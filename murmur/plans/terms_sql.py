"""Reference SQL (DuckDB dialect) for the term jobs in ``terms.py`` whose
result is fixed by the clean post table alone."""

from __future__ import annotations

from murmur.plans.posts_sql import CLEAN_POSTS

# Kept tokens of every clean post with an id, with their position among kept tokens.
_KEPT_TOKENS = f"""
SELECT id, label, tok, row_number() OVER (PARTITION BY id ORDER BY i) AS k FROM (
  SELECT id, label, unnest(toks) AS tok, unnest(range(len(toks))) AS i FROM (
    SELECT id, label, regexp_extract_all(lower(full_text), '[\\p{{L}}\\p{{N}}_]{{2,}}') AS toks
    FROM ({CLEAN_POSTS}) WHERE id IS NOT NULL
  )
) WHERE tok NOT IN (SELECT word FROM stop_words)
"""

_TERMS = f"""
SELECT id, label, tok AS term FROM ({_KEPT_TOKENS})
UNION ALL
SELECT id, label, term FROM (
  SELECT id, label, tok || ' ' || lead(tok) OVER (PARTITION BY id ORDER BY k) AS term FROM ({_KEPT_TOKENS})
) WHERE term IS NOT NULL
"""

NGRAM_TERMS = f"SELECT id, term, count(*) AS n FROM ({_TERMS}) GROUP BY id, term"

DISTRESS_TERMS_BY_LABEL = f"""
SELECT label, rank, term, total FROM (
  SELECT label, term, total,
         CAST(row_number() OVER (PARTITION BY label ORDER BY total DESC, term) AS INTEGER) AS rank
  FROM (SELECT label, term, count(*) AS total FROM ({_TERMS}) GROUP BY label, term)
) WHERE rank <= 50
"""
