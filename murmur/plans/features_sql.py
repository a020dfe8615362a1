"""Reference SQL (DuckDB dialect) for the feature-table jobs in ``features.py``."""

from __future__ import annotations

from murmur.plans.posts_sql import CLEAN_POSTS

_POSTS = f"SELECT * FROM ({CLEAN_POSTS}) WHERE id IS NOT NULL AND length(full_text) > 0"

BUILD_POST_FEATURES = f"""
SELECT p.id,
       list_transform(e.embedding, lambda x: CAST(x AS DOUBLE))
         || [CAST(length(p.full_text) AS DOUBLE), CAST(p.score + p.num_comments AS DOUBLE)] AS features,
       p.label
FROM ({_POSTS}) p JOIN post_embeddings e ON p.id = e.id
WHERE e.embedding IS NOT NULL
"""

FEATURE_TABLE_ROUNDTRIP = BUILD_POST_FEATURES

FEATURE_SHAPE = f"""
SELECT count(*) AS rows, CAST(min(len(features)) AS INTEGER) AS min_width,
       CAST(max(len(features)) AS INTEGER) AS max_width, count(label) AS labels
FROM ({BUILD_POST_FEATURES})
"""

PREVIEW_FEATURES = f"""
SELECT id, features[1:10] AS head, label FROM ({BUILD_POST_FEATURES}) ORDER BY id LIMIT 5
"""

POSTS_MISSING_EMBEDDINGS = f"""
SELECT p.id, CASE WHEN e.id IS NULL THEN 'absent' ELSE 'null' END AS reason
FROM ({_POSTS}) p LEFT JOIN post_embeddings e ON p.id = e.id
WHERE e.embedding IS NULL
"""
