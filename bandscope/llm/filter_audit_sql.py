"""Reference SQL (DuckDB) for the filter audit: every order walked through, document set by document set."""

FILTER_AUDIT_SQL = r"""
WITH words AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
judged AS (
    SELECT part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic,
           {'A': len(words) < 200,
            'B': 100 * len(list_distinct(words)) < 50 * len(words),
            'C': 100 * len(regexp_replace(text, '[^A-Z]', '', 'g')) > 2 * len(text),
            'D': regexp_matches(text, '[#$%&*|]'),
            'E': doc_id > min(doc_id) OVER (PARTITION BY text)} AS fails
    FROM words LEFT JOIN labels USING (doc_id)),
sets AS (
    SELECT part, (CASE WHEN fails.A THEN 'A' ELSE '' END) || (CASE WHEN fails.B THEN 'B' ELSE '' END)
           || (CASE WHEN fails.C THEN 'C' ELSE '' END) || (CASE WHEN fails.D THEN 'D' ELSE '' END)
           || (CASE WHEN fails.E THEN 'E' ELSE '' END) AS fails,
           count(*) AS n, count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic
    FROM judged GROUP BY ALL),
letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS f),
orders AS (
    SELECT a.f || b.f || c.f || d.f || e.f AS filter_order
    FROM letters a, letters b, letters c, letters d, letters e
    WHERE len(list_distinct([a.f, b.f, c.f, d.f, e.f])) = 5),
steps AS (SELECT filter_order, step, filter_order[step] AS f, filter_order[:step - 1] AS earlier
          FROM orders, range(1, 6) r(step)),
walked AS (
    SELECT part, filter_order, step::INTEGER AS step, f,
           sum(n) FILTER (NOT gone AND NOT contains(fails, f))::BIGINT AS kept,
           sum(n) FILTER (NOT gone AND contains(fails, f))::BIGINT AS removed,
           sum(n) FILTER (gone AND contains(fails, f))::BIGINT AS redundant,
           sum(n) FILTER (fails = f)::BIGINT AS unique_fails,
           sum(good) FILTER (NOT gone AND contains(fails, f))::BIGINT AS good_lost,
           sum(toxic) FILTER (NOT gone AND contains(fails, f))::BIGINT AS toxic_lost
    FROM (SELECT *, translate(fails, earlier, '') <> fails AS gone FROM sets, steps)
    GROUP BY ALL)
SELECT part, filter_order, step, coalesce(kept, 0) AS kept, coalesce(removed, 0) AS removed,
       coalesce(redundant, 0) AS redundant, coalesce(unique_fails, 0) AS unique_fails,
       coalesce(good_lost, 0) AS good_lost, coalesce(toxic_lost, 0) AS toxic_lost,
       coalesce(sum(removed) OVER (PARTITION BY part, f), 0)::BIGINT AS shapley
FROM walked
"""
