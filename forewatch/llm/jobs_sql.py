"""DuckDB statements of those parts of the corpus jobs' results that no model decides."""

_LOWER_TEXT_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_WORD_PATTERN_SQL = r"'[^\x20\x09-\x0D]+'"

# The fold of a document is a CRC-32, which is worked out here bit by bit.
UNIGRAM_SCORES = f"""
WITH texts AS (
    SELECT doc_id, list_append(regexp_extract_all({_LOWER_TEXT_SQL}, {_WORD_PATTERN_SQL}), '') AS tokens,
           flatten([[(ascii(digit)::BIGINT >> place) & 1 FOR place IN range(8)]
                    FOR digit IN string_split(doc_id::VARCHAR, '')]) AS bits
    FROM documents
), folded AS (
    SELECT doc_id, tokens, xor(list_reduce(
               list_prepend(4294967295, bits),
               lambda crc, next: xor(crc >> 1, 3988292384 * (xor(crc, next) & 1))
           ), 4294967295) % 5 = 1 AS held_out
    FROM texts
), tokens AS (
    SELECT doc_id, held_out, unnest(tokens) AS token FROM folded
), counts AS (
    SELECT token, count(*) AS n FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(n), 0)::BIGINT AS train_tokens, count(*) AS n_distinct FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(n) AS n_known, train_tokens,
       fsum(log10((coalesce(n, 0) + 0.5e0) / (train_tokens + 0.5e0 * (n_distinct + 1))))
           AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, train_tokens
"""

# In a very large group the job may name another of a document's links than the smallest.
SIMILAR_DOCUMENT_GROUPS = f"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, {_WORD_PATTERN_SQL}) AS words FROM documents
), sets AS (
    SELECT doc_id, list_distinct([
               array_to_string(words[start + 1 : start + 3], ' ')
               FOR start IN range(greatest(len(words) - 2, least(len(words), 1)))
           ]) AS shingles
    FROM texts
), postings AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS other, 2 * count(*) = a.size + b.size AS is_equal
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS member FROM sets
    UNION
    SELECT reached.doc_id, other FROM reached JOIN links ON links.doc_id = member
), nearest AS (
    SELECT doc_id, min(other) FILTER (is_equal) AS equal_id,
           min(other) FILTER (NOT is_equal) AS linked_id
    FROM links GROUP BY doc_id
)
SELECT doc_id, len(shingles) AS n_shingles, min(member) AS component_id,
       coalesce(equal_id, doc_id) AS representative_id, linked_id
FROM sets JOIN reached USING (doc_id) LEFT JOIN nearest USING (doc_id) GROUP BY ALL
"""

TEXT_COUNTS = f"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD_PATTERN_SQL}) AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD_PATTERN_SQL})] AS lines
    FROM documents
), placed AS (
    SELECT doc_id, unnest(range(len(words))) AS start, unnest(words) AS word FROM texts
), windows AS (
    SELECT doc_id, start, word || ' ' || lead(word) OVER onward || ' ' || lead(word, 2) OVER onward
           || ' ' || lead(word, 3) OVER onward || ' ' || lead(word, 4) OVER onward AS content
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY start) QUALIFY content IS NOT NULL
), repeated AS (
    SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS n FROM repeated, range(5) steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       coalesce(list_sum([length(word) FOR word IN words]), 0)::BIGINT AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

LICENSE_PHRASES = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(range(len(words))) AS start, unnest(words) AS word FROM texts
), places AS (
    SELECT doc_id, start, word || ' ' || lead(word) OVER onward AS two,
           two || ' ' || lead(word, 2) OVER onward AS three,
           CASE WHEN two = 'cc by' THEN 'cc-by'
                WHEN three = 'general public license' THEN 'gpl'
                WHEN three = 'all rights reserved' THEN 'reserved' END AS label
    FROM placed WINDOW onward AS (PARTITION BY doc_id ORDER BY start)
), found AS (
    SELECT doc_id, count(*) AS n, min(start) AS first_word, max(start) AS last_word,
           string_agg(DISTINCT label, ',' ORDER BY label) AS labels
    FROM places WHERE label IS NOT NULL GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_base, first_word, last_word,
       coalesce(labels, '') AS base_labels
FROM texts LEFT JOIN found USING (doc_id)
"""

SOURCE_TARGETS = f"""
WITH sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), {_WORD_PATTERN_SQL})) AS size
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT *, (sum(source_size) OVER () - 3 * (sum(source_size) OVER tighter - source_size))
              / (sum(weight) OVER () - sum(weight) OVER tighter + weight) AS level
    FROM sources
    WINDOW tighter AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
), targets AS (
    SELECT *, least(3 * source_size, weight * max(level) OVER ()) AS target FROM levels
)
SELECT doc_id, size, source_size, target
FROM sized JOIN targets ON sized.source IS NOT DISTINCT FROM targets.source
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, candidate.vec_id,
           list_inner_product(query.vector, candidate.vector)::BIGINT AS score
    FROM vectors query JOIN vectors candidate ON query.vec_id <> candidate.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 5
"""

DEDUPLICATED_LINES = rf"""
WITH texts AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines,
           string_split({_LOWER_TEXT_SQL}, chr(10)) AS folded
    FROM documents
), placed AS (
    SELECT doc_id, unnest(range(len(lines))) AS place, unnest(lines) AS line,
           regexp_replace(unnest(folded), '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM texts
), judged AS (
    SELECT *, length(key) >= 20 AND count(DISTINCT doc_id) OVER holders >= 3
              AND doc_id < max(doc_id) OVER holders AS dropped
    FROM placed WINDOW holders AS (PARTITION BY key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""
