"""DuckDB reference queries for the corpus query results that can be expressed in SQL."""

# The ``url_verdicts`` columns determined by the site rules; the verdict is null if no rule matches.
SITE_RULE_VERDICTS = """
WITH rules(rule_host, rule_path, verdict) AS (
    VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'),
           ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, verdict
FROM parts LEFT JOIN rules
  ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

# Groups the words in ``occurrences(word)`` as ``spelling_variants`` does. Two words match if they
# differ by a single insertion, deletion or substitution, which is detected by deleting one letter
# from one word, or the same position from both.
SPELLING_GROUPS_FROM_OCCURRENCES = """
WITH RECURSIVE words AS (
    SELECT word, count(*) AS n FROM occurrences
    WHERE length(word) >= 5 GROUP BY word HAVING count(*) >= 3
), shortened AS (
    SELECT word, place, word[:place - 1] || word[place + 1:] AS rest
    FROM (SELECT word, unnest(range(1, length(word) + 1)) AS place FROM words)
), pairs(word, near) AS (
    SELECT a.word, b.word FROM shortened a JOIN shortened b USING (place, rest)
    WHERE a.word <> b.word
    UNION SELECT word, rest FROM shortened WHERE rest IN (SELECT word FROM words)
    UNION SELECT rest, word FROM shortened WHERE rest IN (SELECT word FROM words)
), nearest AS (
    SELECT pairs.word, count(*) AS n_near, first(near ORDER BY n DESC, near) AS best,
           max(n) AS best_n
    FROM pairs JOIN words ON words.word = near GROUP BY pairs.word
), forms AS (
    SELECT word, n, coalesce(n_near, 0) AS n_near,
           CASE WHEN best_n >= 2 * n THEN best END AS form,
           CASE WHEN best_n >= 2 * n THEN best_n END AS form_n
    FROM words LEFT JOIN nearest USING (word)
), paths(word, root, onward) AS (
    SELECT word, word, form FROM forms
    UNION ALL SELECT paths.word, onward, form FROM paths JOIN forms ON forms.word = onward
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN paths USING (word) WHERE onward IS NULL
"""

LETTER_RUNS = r"""
SELECT doc_id, translate(run, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS word
FROM (SELECT doc_id, unnest(regexp_extract_all(text, '[A-Za-z\x{C0}-\x{FF}]+')) AS run
      FROM documents)
"""

SPELLING_GROUPS = f"WITH occurrences AS ({LETTER_RUNS}) SELECT * FROM ({SPELLING_GROUPS_FROM_OCCURRENCES})"

PASSAGE_REMOVALS = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word,
           generate_subscripts(words, 1) AS place
    FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS content
    FROM placed
), judged AS (
    SELECT *, place + 49 <= n_words AND min(doc_id) OVER (PARTITION BY content) < doc_id
              AS is_repeat
    FROM windows
), covered AS (
    SELECT doc_id, place, word,
           bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING)
             AS is_removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), ''))
         AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

# Mines triplets from ``labelled(vec_id, embedding, label)``, using every 50th id as an anchor.
TRIPLETS_FROM_LABELLED = """
WITH usable AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM labelled
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT a.vec_id AS anchor_id, b.vec_id AS id, a.label = b.label AS is_alike,
           list_dot_product(a.vector, b.vector)::BIGINT AS score
    FROM usable a JOIN usable b ON a.vec_id <> b.vec_id WHERE a.vec_id % 50 = 0
), positives AS (
    SELECT * FROM scored WHERE is_alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, id) <= 5
)
SELECT anchor_id, p.id AS positive_id,
       row_number() OVER (PARTITION BY anchor_id, p.id ORDER BY n.score DESC, n.id)::INT AS rank,
       n.id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scored n USING (anchor_id)
WHERE NOT n.is_alike AND 100 * n.score BETWEEN 50 * p.score AND 95 * p.score
QUALIFY rank <= 3
"""

HARD_NEGATIVE_TRIPLETS = (
    f"WITH labelled AS (FROM embeddings) FROM ({TRIPLETS_FROM_LABELLED})"
)
