"""DuckDB reference SQL for the citation queries. MEDLINE text is parsed line by line."""

_RECORDS_CTE = r"""
WITH RECURSIVE lines AS (
    SELECT fetch_id, fetched_at, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line
    FROM (SELECT *, regexp_split_to_array(medline, '\r?\n') AS parts FROM citation_fetches)
), classed AS (
    SELECT *, regexp_full_match(line[:4], '[A-Z]+ *') AND line[5] = '-' AS is_field,
           starts_with(line, repeat(' ', 6)) AS continues,
           count(*) FILTER (line = '') OVER (PARTITION BY fetch_id ORDER BY line_no) AS block_no
    FROM lines
), pieces AS (
    SELECT *, trim(line[6:], ' ') AS piece,
           count(*) FILTER (is_field) OVER (PARTITION BY fetch_id, block_no ORDER BY line_no)
             AS field_no
    FROM classed WHERE is_field OR continues
), fields AS (
    SELECT fetch_id, fetched_at, field_no,
           dense_rank() OVER (PARTITION BY fetch_id ORDER BY block_no) AS record_no,
           rtrim(arg_min(line, line_no)[:4]) AS tag,
           coalesce(string_agg(nullif(piece, ''), ' ' ORDER BY line_no), '') AS field_value
    FROM pieces WHERE field_no > 0 GROUP BY fetch_id, fetched_at, block_no, field_no
), records AS (
    SELECT fetch_id, fetched_at, record_no, count(DISTINCT tag) AS tag_count,
           nullif(arg_min(field_value, field_no) FILTER (tag = 'PMID'), '') AS pmid,
           arg_min(field_value, field_no) FILTER (tag = 'TI') AS title,
           arg_min(field_value, field_no) FILTER (tag = 'AB') AS abstract,
           try_cast(regexp_extract(arg_min(field_value, field_no) FILTER (tag = 'DP'), '[0-9]{4}')
                    AS INT) AS pub_year,
           coalesce(list(field_value ORDER BY field_no) FILTER (tag = 'OT'), []) AS keywords
    FROM fields GROUP BY fetch_id, fetched_at, record_no
), latest AS (
    SELECT *, count(*) OVER (PARTITION BY pmid) AS times_fetched,
           contains(lower(title), 'graph database') AS in_title,
           contains(lower(abstract), 'graph database') AS in_abstract
    FROM records WHERE pmid IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY pmid ORDER BY fetched_at DESC, fetch_id DESC, record_no DESC) = 1
), mentions AS (
    SELECT DISTINCT pmid, pub_year, lower(given) AS keyword
    FROM (SELECT pmid, pub_year, unnest(keywords) AS given FROM latest) WHERE given <> ''
), pairs AS (
    SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS citation_count
    FROM mentions a JOIN mentions b ON a.pmid = b.pmid AND a.keyword <> b.keyword GROUP BY 1, 2
)"""

_ROW_LITERAL = r"""
'(''' || replace(replace(pmid, '\', '\\'), '''', '''''') || ''', CAST('''
    || replace(replace(keywords_json, '\', '\\'), '''', '''''') || ''' AS JSON))'
"""

MEDLINE_PARSE_FIELDS = f"""{_RECORDS_CTE}
SELECT fetch_id, record_no, field_no, tag, field_value FROM fields
"""

CITATION_FETCH_AUDIT = f"""{_RECORDS_CTE}
SELECT fetch_id, count(record_no) AS record_count, count(record_no) - count(pmid) AS without_id,
       count(record_no) - count(pub_year) AS without_year,
       count(*) FILTER (keywords = []) AS without_keywords, count(DISTINCT pmid) AS distinct_ids,
       (SELECT count(*) FROM classed
        WHERE classed.fetch_id = f.fetch_id AND line <> '' AND NOT (is_field OR continues))
         AS stray_lines
FROM citation_fetches f LEFT JOIN records USING (fetch_id) GROUP BY fetch_id
"""

CITATION_ID_BATCHES = f"""{_RECORDS_CTE}
SELECT batch_no, count(*) AS id_count, min(pmid) AS first_id, max(pmid) AS last_id,
       string_agg(pmid, ',' ORDER BY pmid) AS id_list
FROM (SELECT pmid, (row_number() OVER (ORDER BY pmid) - 1) // 100 AS batch_no FROM latest)
GROUP BY batch_no
"""

CITATION_INDEX_SEARCH = f"""{_RECORDS_CTE}, phrases(phrase) AS (
    SELECT keyword FROM mentions UNION SELECT 'graph database'
), texts AS MATERIALIZED (
    SELECT pmid, lower(coalesce(title, '')) AS title, lower(coalesce(abstract, '')) AS abstract
    FROM latest WHERE pub_year = 2025
)
SELECT phrase, pmid, contains(title, phrase) AS in_title, contains(abstract, phrase) AS in_abstract
FROM phrases JOIN texts ON contains(title, phrase) OR contains(abstract, phrase)
"""

CITATION_SEARCH_COUNTS = f"""{_RECORDS_CTE}
SELECT pub_year, count(*) AS citation_count, count(*) FILTER (in_title OR in_abstract) AS hit_count,
       count(*) FILTER (in_title) AS title_hit_count
FROM latest GROUP BY pub_year
"""

CITATION_SEARCH_TO_SQL = f"""{_RECORDS_CTE}
SELECT pmid, (row_number() OVER (ORDER BY pmid) - 1) // 100 AS batch_no,
       len(keywords) AS keyword_count, {_ROW_LITERAL} AS value_sql
FROM (SELECT *, to_json(keywords)::TEXT AS keywords_json FROM latest)
WHERE pub_year = 2025 AND (in_title OR in_abstract)
"""

CITATION_RECORDS_TO_JSON = f"""{_RECORDS_CTE}
SELECT fetch_id, record_no, pmid, tag_count, title, to_json(keywords)::TEXT AS keywords_json
FROM records WHERE pmid IS NOT NULL
"""

CITATION_LATEST_UPSERT = f"""{_RECORDS_CTE}
SELECT pmid, fetch_id, pub_year, title, len(keywords) AS keyword_count, times_fetched FROM latest
"""

CURRENT_KEYWORDS = f"""{_RECORDS_CTE}
SELECT pmid, fetch_id, to_json(keywords)::TEXT AS keywords_json FROM latest
"""

ABSTRACT_WORD_COUNT = f"""{_RECORDS_CTE}
SELECT word, count(*) AS occurrences, count(DISTINCT pmid) AS citation_count
FROM (SELECT pmid, unnest(string_split(abstract, ' ')) AS word FROM latest) GROUP BY word
"""

KEYWORD_TRENDS = f"""{_RECORDS_CTE}
SELECT keyword, pub_year, count(*) AS citation_count, count(*) / any_value(total) AS year_share
FROM mentions JOIN (SELECT pub_year, count(*) AS total FROM latest GROUP BY 1) USING (pub_year)
GROUP BY 1, 2
"""

KEYWORD_COOCCURRENCE = f"{_RECORDS_CTE} FROM pairs WHERE keyword_a < keyword_b"

KEYWORD_GRAPH_COMPONENTS = f"""{_RECORDS_CTE}, links AS MATERIALIZED (
    FROM pairs WHERE citation_count >= 2
), reached AS (
    SELECT DISTINCT keyword, keyword AS origin FROM mentions
    UNION
    SELECT keyword_b, origin FROM reached JOIN links ON keyword_a = keyword AND origin < keyword_b
), labelled AS (
    SELECT keyword, min(origin) AS component FROM reached GROUP BY keyword
)
SELECT keyword, (SELECT count(*) FROM links WHERE keyword_a = keyword) AS degree, component,
       count(*) OVER (PARTITION BY component) AS component_size
FROM labelled
"""

KEYWORD_NORMALIZE = r"""
WITH files AS (
    SELECT file_id, json_extract(if(json_valid(content), content, NULL), '$[*]') AS entries
    FROM keyword_files
), entries AS (
    SELECT file_id, generate_subscripts(entries, 1) AS record_no, unnest(entries) AS entry
    FROM files
), cleaned AS (
    SELECT file_id, record_no,
           regexp_replace(entry ->> '$.PMID', '^[\s\v\pZ\x1c-\x1f\x85]+|[\s\v\pZ\x1c-\x1f\x85]+$',
                          '', 'g') AS pmid,
           CASE WHEN json_type(entry, '$.OT') IS NULL THEN '[]'
                WHEN json_type(entry, '$.OT') = 'ARRAY' THEN (entry -> '$.OT')::TEXT
                ELSE '[' || coalesce((entry -> '$.OT')::TEXT, 'null') || ']' END AS keywords_json
    FROM entries WHERE json_type(entry, '$.PMID') IN ('VARCHAR', 'BIGINT', 'UBIGINT')
)
SELECT *, json_array_length(keywords_json)::BIGINT AS keyword_count FROM cleaned WHERE pmid <> ''
"""

KEYWORD_JSON_TO_SQL = f"""
SELECT place // 100 AS batch_no, count(*) AS row_count,
       'INSERT INTO pubmed_raw (PMID, OT) VALUES' || chr(10)
         || string_agg({_ROW_LITERAL}, ',' || chr(10) ORDER BY place) || ';' || chr(10) AS sql_text
FROM (
    SELECT *, row_number() OVER (ORDER BY file_id, record_no) - 1 AS place
    FROM ({KEYWORD_NORMALIZE})
) GROUP BY 1
"""
