"""Independent DuckDB SQL reference implementations of the corpus jobs. Tests compare job output against them."""

_LOWERCASE_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_VERBATIM_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_CASELESS_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"
_ALPHANUMERIC_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)


def _ngrams_sql(table: str, key: str, width: str) -> str:
    """Build a query for all n-grams of length ``width`` over ``words`` in ``table``, with 1-based start positions."""
    return f"""
    SELECT {key}, start, width, string_agg(word, ' ') OVER ahead AS run
    FROM (SELECT {key}, {width} AS width, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM {table})
    WINDOW ahead AS (PARTITION BY {key}, width ORDER BY start ROWS BETWEEN CURRENT ROW AND width - 1 FOLLOWING)
    QUALIFY count(*) OVER ahead = width"""


REPEATED_PASSAGES = f"""
WITH docs AS (SELECT doc_id, {_VERBATIM_WORDS} AS words FROM documents),
later AS (
    SELECT doc_id, start FROM ({_ngrams_sql("docs", "doc_id", "20")})
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, start) > 1),
removed AS (SELECT DISTINCT doc_id, unnest(range(start, start + 20)) AS place FROM later),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS remainder
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(1, len(words) + 1)) AS place FROM docs)
    ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(remainder, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""

NEAR_DUPLICATES = f"""
WITH RECURSIVE docs AS (SELECT doc_id, {_CASELESS_WORDS} AS words FROM documents),
shingles AS (SELECT DISTINCT doc_id, run FROM ({_ngrams_sql("docs", "doc_id", "least(5, len(words))")})),
sizes AS (SELECT doc_id, count(run) AS n FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
pairs AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common FROM shingles x JOIN shingles y USING (run) GROUP BY ALL),
links AS (
    SELECT a, b FROM pairs JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 75 * (x.n + y.n - common)),
reached AS (SELECT doc_id, doc_id AS other FROM docs UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

BENCHMARK_OVERLAPS = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_ALPHANUMERIC_WORDS} AS words FROM benchmark),
windows AS (SELECT item_id, width, run FROM ({_ngrams_sql("items", "item_id", "least(13, len(words))")})),
found AS (
    SELECT doc_id, item_id, unnest(range(start, start + width)) AS place
    FROM ({_ngrams_sql("docs, (SELECT DISTINCT width AS size FROM windows)", "doc_id", "size")})
    JOIN windows USING (width, run)),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS hit, list_sort(list_distinct(list(item_id))) AS ids
    FROM found GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

QUALITY_MEASURES = rf"""
WITH docs AS (
    SELECT doc_id, coalesce(text, '') AS whole, {_VERBATIM_WORDS} AS words,
        [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
repeated AS (
    SELECT doc_id, start FROM ({_ngrams_sql("docs", "doc_id", "3")}) QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(start, start + 3)) AS place FROM repeated) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM docs LEFT JOIN covered USING (doc_id)
"""

LICENSE_PHRASES = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
phrases(run, label) AS (
    VALUES ('gnu general public license', 'gpl'), ('apache license', 'apache'), ('cc by', 'cc-by'),
        ('mit license', 'mit')),
found AS (
    SELECT * FROM ({_ngrams_sql("docs", "doc_id", "2")} UNION ALL {_ngrams_sql("docs", "doc_id", "4")}) JOIN phrases USING (run))
SELECT doc_id, len(words) AS n_words, count(start) AS n_base, min(start) - 1 AS first_word, max(start) - 1 AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM docs LEFT JOIN found USING (doc_id) GROUP BY doc_id, len(words)
"""

URL_RULE_MATCHES = """
WITH urls AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages),
rules(site, folder) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'), ('com', '/de/'))
SELECT page_id, host, path, arg_max(site || folder, length(site || folder)) AS rule
FROM urls LEFT JOIN rules ON (host = site OR ends_with(host, '.' || site)) AND starts_with(path, folder)
GROUP BY ALL
"""

BENCHMARK_RANKINGS = f"""
WITH words AS (SELECT doc_id, unnest({_ALPHANUMERIC_WORDS}) AS term FROM documents),
asked AS (SELECT item_id, unnest({_ALPHANUMERIC_WORDS}) AS term FROM benchmark),
postings AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
corpus AS (SELECT count(DISTINCT doc_id) AS size, count(*) AS total FROM words),
norms AS (SELECT doc_id, 25 + 75 * count(*) * size // total AS m FROM words, corpus GROUP BY doc_id, size, total),
weights AS (
    SELECT term, floor(1000 * ln((2 * size + 2) / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, corpus GROUP BY term, size),
scores AS (
    SELECT item_id, doc_id, sum(w * (1000000000 * tf // (1000 * tf + 8 * m)))::BIGINT AS score
    FROM asked JOIN weights USING (term) JOIN postings USING (term) JOIN norms USING (doc_id) GROUP BY ALL)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 10
"""
