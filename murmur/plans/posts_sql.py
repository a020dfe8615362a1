"""Reference SQL (DuckDB dialect) for the feed jobs in ``posts.py``.

Each constant states, over the input tables registered as views under their
own names, what the job of the same name returns.  Tests run both and
compare.  The patterns are the same Unicode classes as the Spark jobs use;
DuckDB's RE2 has no look-behind, which the Spark e-mail pattern only uses to
avoid backtracking.
"""

from __future__ import annotations

WS = r"\t-\r\x1c-\x1f\x85\p{Z}"
URL = rf"http[^{WS}]+|www[^{WS}]+"
EMAIL = rf"[^{WS}]+@[^{WS}]+"
PHONE = r"\+?\p{Nd}[\p{Nd} -]{8,12}\p{Nd}"
SYMBOL = rf"[^\p{{L}}\p{{N}}_{WS}!?.]"
SPACES = rf"[{WS}]+"


def emoji_sql(x: str) -> str:
    """Replace listed emoji by name, longest first, in DuckDB."""
    pairs = "(SELECT list(emoji || chr(1) || name ORDER BY length(emoji) DESC, emoji) FROM emoji_names)"
    return (
        f"list_reduce(list_prepend({x}, {pairs}), "
        "lambda acc, p: replace(acc, split_part(p, chr(1), 1), split_part(p, chr(1), 2)))"
    )


def squeeze_sql(x: str) -> str:
    return f"trim(regexp_replace({x}, '{SPACES}', ' ', 'g'), ' ')"


def _strip(x: str, pattern: str) -> str:
    return f"regexp_replace({x}, '{pattern}', '', 'g')"


def tombstone_sql(x: str) -> str:
    return f"CASE WHEN {x} IS NULL OR {x} IN ('[deleted]', '[removed]') THEN '' ELSE {x} END"


def lower_sql(x: str) -> str:
    """Unicode lower-casing as Python does it: dotted capital I keeps its dot,
    and a capital sigma ending a word becomes the final form."""
    dotted = f"replace({x}, '\u0130', 'i\u0307')"
    final = f"regexp_replace({dotted}, '(\\p{{L}})\u03a3([^\\p{{L}}]|$)', '\\1\u03c2\\2', 'g')"
    return f"lower({final})"


def strict_sql(x: str) -> str:
    t = lower_sql(emoji_sql(tombstone_sql(x)))
    for p in (URL, EMAIL, PHONE, SYMBOL):
        t = _strip(t, p)
    return squeeze_sql(t)


def light_sql(x: str) -> str:
    t = lower_sql(emoji_sql(f"coalesce({x}, '')"))
    for p in (URL, EMAIL, PHONE):
        t = _strip(t, p)
    return squeeze_sql(t)


def flair_sql(primary: str = "link_flair", fallback: str = "link_flair_text") -> str:
    return f"CASE WHEN {primary} IS NOT NULL AND {primary} <> '' THEN {primary} ELSE coalesce({fallback}, '') END"


def json_present_sql(x: str) -> str:
    t = f"regexp_replace({x}, '^[ \\t\\n\\r]+|[ \\t\\n\\r]+$', '', 'g')"
    return (
        f"({x} IS NOT NULL AND NOT ({t} IN ('null', '{{}}', '[]', '\"\"', 'false', '') "
        f"OR regexp_full_match({t}, '(\\{{[ \\t\\n\\r]*\\}}|\\[[ \\t\\n\\r]*\\])') "
        f"OR regexp_full_match({t}, '-?0(\\.0+)?([eE][+-]?[0-9]+)?')))"
    )


def created_sql(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '[0-9]{{1,11}}(\\.[0-9]*)?') "
        f"THEN make_timestamp(CAST(regexp_extract({x}, '^([0-9]+)', 1) AS BIGINT) * 1000000) "
        f"WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} UTC') "
        f"THEN try_strptime({x}, '%Y-%m-%d %H:%M:%S UTC') END"
    )


def compose_sql(*parts: str) -> str:
    return "concat_ws(' ', " + ", ".join(f"nullif({p}, '')" for p in parts) + ")"


RECORDS = "SELECT * FROM feed_posts QUALIFY row_number() OVER (PARTITION BY source_file, pos) = 1"

KEPT = (
    f"SELECT * FROM ({RECORDS}) QUALIFY id IS NULL "
    "OR row_number() OVER (PARTITION BY id ORDER BY source_file, pos) = 1"
)

CLEAN_POSTS = f"""
SELECT source_file, pos, id, title, selftext, flair, subreddit, created_utc, score, num_comments,
       upvote_ratio, has_media, {compose_sql('title', 'flair', 'selftext')} AS full_text, label
FROM (
  SELECT source_file, pos, id,
         {strict_sql('title')} AS title,
         {strict_sql('selftext')} AS selftext,
         {strict_sql(flair_sql())} AS flair,
         coalesce(subreddit, '') AS subreddit,
         {created_sql('created_utc')} AS created_utc,
         coalesce(score, 0) AS score,
         coalesce(num_comments, 0) AS num_comments,
         coalesce(upvote_ratio, 0.0) AS upvote_ratio,
         CASE WHEN {json_present_sql('media')} OR {json_present_sql('preview')} THEN 1 ELSE 0 END AS has_media,
         coalesce(label, 0) AS label
  FROM ({KEPT})
)
"""

CLEAN_FEED_POSTS = CLEAN_POSTS

DEDUP_FEED_POSTS = f"""
SELECT source_file, pos, id, title, selftext, score, num_comments, created_utc, label FROM ({KEPT})
"""

DEDUP_REPORT = f"""
SELECT count(*) AS rows_before,
       count(DISTINCT id) + count(*) FILTER (WHERE id IS NULL) AS rows_after,
       count(*) - count(DISTINCT id) - count(*) FILTER (WHERE id IS NULL) AS removed,
       count(*) FILTER (WHERE id IS NULL) AS null_ids
FROM ({RECORDS})
"""

RESOLVE_POST_FLAIR = f"SELECT source_file, pos, {flair_sql()} AS raw_flair FROM ({RECORDS})"

FLAG_MEDIA_POSTS = f"""
SELECT source_file, pos,
       CASE WHEN {json_present_sql('media')} OR {json_present_sql('preview')} THEN 1 ELSE 0 END AS has_media
FROM ({RECORDS})
"""

COMPOSE_FULL_TEXT = f"""
SELECT source_file, pos,
       {compose_sql(strict_sql('title'), strict_sql(flair_sql()), strict_sql('selftext'))} AS full_text
FROM ({RECORDS})
"""


def _body(expr: str, name: str = "body") -> str:
    return f"SELECT source_file, pos, {expr} AS {name} FROM ({RECORDS})"


CLEAN_TEXT_STRICT = _body(strict_sql("selftext"), "clean")
CLEAN_TEXT_LIGHT = _body(light_sql("selftext"), "clean")
BLANK_TOMBSTONES = _body(tombstone_sql("selftext"))
NAME_EMOJI = _body(emoji_sql("selftext"))
STRIP_URLS = _body(_strip("selftext", URL))
STRIP_EMAILS = _body(_strip("selftext", EMAIL))
STRIP_PHONES = _body(_strip("selftext", PHONE))
STRIP_SYMBOLS = _body(_strip("selftext", SYMBOL))
SQUEEZE_SPACES = _body(squeeze_sql("selftext"))

ENSURE_FULL_TEXT = _body(
    f"regexp_replace(coalesce(title, '') || ' ' || coalesce(selftext, ''), '^[{WS}]+|[{WS}]+$', '', 'g')",
    "full_text",
)

FORMAT_CREATED = _body(
    "CASE WHEN regexp_full_match(created_utc, '[0-9]{1,11}(\\.[0-9]*)?') "
    "THEN strftime(make_timestamp(CAST(regexp_extract(created_utc, '^([0-9]+)', 1) AS BIGINT) * 1000000), "
    "'%Y-%m-%d %H:%M:%S') || ' UTC' "
    "WHEN regexp_full_match(created_utc, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC') "
    "THEN created_utc END",
    "created_text",
)

DROP_EMPTY_TEXT = f"SELECT source_file, pos, id, full_text FROM ({CLEAN_POSTS}) WHERE length(full_text) > 0"

POST_TEXT_FEATURES = f"""
SELECT source_file, pos, length(full_text) AS text_length, score + num_comments AS engagement_score
FROM ({CLEAN_POSTS})
"""

COMMUNITY_FROM_URL = """
SELECT page_id,
       coalesce(string_split(regexp_extract(url, '^(?:[a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*)?([^?#]*)', 1), '/')[3],
                'UnknownSubreddit') AS community
FROM stored_pages
"""


def whole_sql(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]{{1,18}}(\\.0*)?') "
        f"THEN CAST(regexp_extract({x}, '^([+-]?[0-9]+)', 1) AS BIGINT) END"
    )


PAGE_POST_NUMBERS = f"""
SELECT poll_ts, postId, {whole_sql('score')} AS votes, {whole_sql('comments')} AS comments FROM page_posts
"""


def _unsentinel(x: str) -> str:
    return f"CASE WHEN {x} NOT IN ('Not found', 'No flair') THEN {x} END"


UNION_FEED_AND_PAGE_POSTS = f"""
SELECT 'feed' AS origin, id, title, selftext, link_flair_text, subreddit, score, num_comments FROM feed_posts
UNION ALL
SELECT 'page', postId, {_unsentinel('title')}, {_unsentinel('content')}, {_unsentinel('flair')}, NULL,
       {whole_sql('score')}, {whole_sql('comments')}
FROM page_posts
"""

NEWEST_POSTS = f"""
SELECT subreddit, rank, id, created_utc FROM (
  SELECT subreddit, id, created_utc,
         row_number() OVER (PARTITION BY subreddit ORDER BY created_utc DESC, id) AS rank
  FROM ({CLEAN_POSTS}) WHERE id IS NOT NULL AND created_utc IS NOT NULL
) WHERE rank <= 100
"""

LABEL_DISTRIBUTION = f"SELECT label, count(*) AS posts FROM ({CLEAN_POSTS}) GROUP BY label"

MINIMUM_SLICE_REPORT = f"""
SELECT label, count(*) AS posts, sum(length(full_text)) AS text_chars FROM ({CLEAN_POSTS}) GROUP BY label
"""

COMMUNITY_DISTRESS_RATES = f"""
SELECT subreddit, count(*) AS posts, count(*) FILTER (WHERE label = 1) AS distressed,
       count(*) FILTER (WHERE label = 1) / count(*) AS share
FROM ({CLEAN_POSTS}) GROUP BY subreddit
"""
