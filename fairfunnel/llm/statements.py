"""Independent DuckDB SQL reference implementations of selected text jobs, used only in tests."""

_LOWER = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')".format
)

SIMILARITY_CLASSES_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER("coalesce(text, '')")}, '[^ \t-\r]+') AS words FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 3], ' ') FOR i IN generate_series(1, greatest(len(words) - 3, 1))])
            AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), in_common AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id GROUP BY ALL
), links AS MATERIALIZED (
    SELECT c.doc_id, c.other FROM in_common c JOIN sizes a ON a.doc_id = c.doc_id JOIN sizes b ON b.doc_id = c.other
    WHERE 100 * n >= 85 * (a.n_shingles + b.n_shingles - n)
), reached(doc_id, source) AS (
    SELECT doc_id, doc_id FROM texts
    UNION
    SELECT other, source FROM reached JOIN links USING (doc_id) WHERE source < other
)
SELECT doc_id, n_shingles, (SELECT min(source) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id
FROM sizes
"""

_ALPHANUMERIC_WORDS = rf"""regexp_extract_all({_LOWER("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

CONTAMINATION_SQL = f"""
WITH texts AS (
    SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents
), items AS (
    SELECT item_id::VARCHAR AS item, {_ALPHANUMERIC_WORDS} AS words, least(len(words), 13) AS n FROM benchmark
), item_windows AS (
    SELECT DISTINCT item,
        unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN generate_series(1, len(words) - n + 1)]) AS passage
    FROM items WHERE n > 0
), text_windows AS (
    SELECT doc_id, n, unnest(generate_series(1, len(words) - n + 1)) AS place,
        unnest([array_to_string(words[i:i + n - 1], ' ') FOR i IN generate_series(1, len(words) - n + 1)]) AS passage
    FROM (SELECT *, unnest((SELECT list(DISTINCT n) FROM items WHERE n > 0)) AS n FROM texts)
), hits AS (
    SELECT doc_id, item, unnest(range(place, place + n)) AS hit FROM text_windows JOIN item_windows USING (passage)
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

# Covers the quality job's output columns that do not depend on the forest model.
RULE_STATISTICS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^ \t-\r]+') AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^ \t-\r]')] AS lines
    FROM documents
), passages AS (
    SELECT doc_id, unnest(generate_series(1, len(words) - 4)) AS place,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN generate_series(1, len(words) - 4)]) AS passage
    FROM texts
), repeated AS (
    SELECT DISTINCT doc_id, unnest(range(place, place + 5))
    FROM (SELECT * FROM passages QUALIFY count(*) OVER (PARTITION BY doc_id, passage) > 1)
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[ \t-\r]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN (SELECT doc_id, count(*) AS n FROM repeated GROUP BY doc_id) USING (doc_id)
"""

KEPT_LINES_SQL = rf"""
WITH lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents)
), keyed AS (
    SELECT *, regexp_replace({_LOWER("line")}, '^[ \t-\r]+|[ \t-\r]+$', '', 'g') AS key FROM lines
), common AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id < keeper) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (keeper IS NULL OR doc_id = keeper), ''))
        AS kept_sha256
FROM keyed LEFT JOIN common USING (key)
GROUP BY doc_id
"""

BACKOFF_SCORES_SQL = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWER("coalesce(text, '')")}, '[^ \t-\r]+') AS words FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), grams AS (
    SELECT * FROM (
        SELECT doc_id, place, unnest([1, 2, 3]) AS n,
            unnest([word, second || ' ' || word, third || ' ' || second || ' ' || word]) AS gram
        FROM (
            SELECT *, lag(word) OVER before AS second, lag(word, 2) OVER before AS third
            FROM places WINDOW before AS (PARTITION BY doc_id ORDER BY place)
        )
    ) WHERE gram IS NOT NULL
), corpus_counts AS (
    SELECT gram, count(*) AS in_corpus FROM grams GROUP BY gram
), own_counts AS (
    SELECT gram, doc_id, count(*) AS in_own FROM grams GROUP BY gram, doc_id
), totals AS (
    SELECT doc_id, greatest(sum(len(words)) OVER () - len(words), 1)::BIGINT AS total FROM texts
), counted AS (
    SELECT doc_id, place, n, in_corpus - in_own AS elsewhere, total
    FROM grams JOIN corpus_counts USING (gram) JOIN own_counts USING (gram, doc_id) JOIN totals USING (doc_id)
), scored AS (
    SELECT g.doc_id, coalesce(max(g.n) FILTER (g.elsewhere > 0), 0) AS matched, max(g.n) - matched AS steps,
        coalesce(
            arg_max(g.elsewhere / coalesce(context.elsewhere, g.total), g.n) FILTER (g.elsewhere > 0), 1 / max(g.total)
        ) AS frequency
    FROM counted g
    LEFT JOIN counted context ON context.doc_id = g.doc_id AND context.place = g.place - 1 AND context.n = g.n - 1
    GROUP BY g.doc_id, g.place
)
SELECT doc_id, count(matched) AS n_words, count(*) FILTER (matched = 0) AS n_unknown,
    count(*) FILTER (steps > 0) AS n_backed_off, coalesce(sum(log10(frequency) + steps * log10(0.4)), 0) AS log10_score,
    10 ^ (-log10_score / nullif(n_words, 0)) AS perplexity
FROM texts LEFT JOIN scored USING (doc_id)
GROUP BY doc_id
"""

_FOLDED = _LOWER("coalesce(text, '')")

COLLOCATIONS_SQL = rf"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array({_FOLDED}, '[.,;:!?\x0A-\x0D]')) AS piece
        FROM documents
    )
), counts AS (
    SELECT lang, gram, count(*) AS f
    FROM (
        SELECT lang, unnest([words[place:place + width - 1] FOR place IN range(1, len(words) - width + 2)]) AS gram
        FROM (SELECT *, unnest([1, 2, 3]) AS width FROM pieces)
    )
    GROUP BY ALL HAVING f >= 10
), absorbed AS (
    SELECT inner_gram.lang, inner_gram.gram
    FROM (SELECT lang, f, unnest([gram[1:2], gram[2:3]]) AS gram FROM counts WHERE len(gram) = 3) longer
    JOIN counts inner_gram USING (lang, gram)
    WHERE 100 * longer.f >= 50 * inner_gram.f
), scored AS (
    SELECT c.lang, array_to_string(c.gram, ' ') AS phrase, c.f AS a, head.f AS l, tail.f AS r,
        (1000000::HUGEINT * a * a // (l::HUGEINT * r))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(gram))) AS cut FROM counts ANTI JOIN absorbed USING (lang, gram)) c
    JOIN counts head ON head.lang = c.lang AND head.gram = c.gram[1:cut]
    JOIN counts tail ON tail.lang = c.lang AND tail.gram = c.gram[cut + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.gram ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""

SOURCE_DIVERGENCE_SQL = rf"""
WITH texts AS (
    SELECT coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        regexp_extract_all({_FOLDED}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents
), kept AS (
    SELECT lang, term FROM (SELECT lang, unnest(list_distinct(terms)) AS term FROM texts)
    GROUP BY ALL HAVING count(*) >= 3
), sources AS (
    SELECT DISTINCT lang, source FROM texts
), counts AS (
    SELECT lang, source, term, coalesce(n, 0)::HUGEINT AS n
    FROM sources JOIN kept USING (lang)
    LEFT JOIN (
        SELECT lang, source, term, count(*) AS n
        FROM (SELECT lang, source, unnest(terms) AS term FROM texts) GROUP BY ALL
    ) USING (lang, source, term)
), shares AS (
    SELECT *, 1 + 1000000000 * (n + 1) // sum(n + 1) OVER (PARTITION BY lang, source) AS p FROM counts
), language_shares AS (
    SELECT lang, term, 1 + 1000000000 * (sum(n) + 1) // sum(sum(n) + 1) OVER (PARTITION BY lang) AS q
    FROM counts GROUP BY lang, term
), sums AS (
    SELECT lang, own.source, other.source AS item, sum((own.p - other.p) * (own.p - other.p) // other.p) AS value
    FROM shares own JOIN shares other USING (lang, term) GROUP BY ALL
), findings AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang) LEFT JOIN sums USING (lang, source, item)
    WHERE item != source
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q
    FROM shares JOIN language_shares USING (lang, term) WHERE n > 0 AND p > q
)
SELECT lang, source, part, item, value::BIGINT AS value,
    row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM findings QUALIFY part = 'pair' OR rank <= 200
"""
