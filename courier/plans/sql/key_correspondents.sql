-- Everyone who writes or receives mail, scored by how much mail from well-connected people reaches them.
WITH RECURSIVE m AS (
  SELECT from_addr, to_addrs
  FROM (SELECT DISTINCT uuid, message_id, from_addr, to_addrs FROM mail_records)
  QUALIFY row_number() OVER (PARTITION BY CASE WHEN regexp_replace(message_id, '[ \t\n\x0B\f\r]', '', 'g') <> '' THEN 'id ' || message_id ELSE 'uuid ' || uuid END ORDER BY uuid) = 1
),
ends AS (SELECT row_number() OVER () AS k, from_addr AS a, to_addrs FROM m),
each AS (SELECT k, a, unnest(to_addrs) AS b FROM ends),
plain AS (
  SELECT DISTINCT k,
    lower(trim(CASE WHEN contains(a, '<') AND contains(string_split(a, '<')[-1], '>') THEN string_split(string_split(a, '<')[-1], '>')[1] ELSE a END, E' \t\r\n')) AS a,
    lower(trim(CASE WHEN contains(b, '<') AND contains(string_split(b, '<')[-1], '>') THEN string_split(string_split(b, '<')[-1], '>')[1] ELSE b END, E' \t\r\n')) AS b
  FROM each
),
w AS MATERIALIZED (SELECT a, b, count(*) AS n FROM plain WHERE a <> '' AND b <> '' AND a <> b GROUP BY a, b),
people AS MATERIALIZED (SELECT address, CAST(sum(n) AS BIGINT) AS n_received FROM (SELECT b AS address, n FROM w UNION ALL SELECT a, 0 FROM w) GROUP BY address),
shares AS MATERIALIZED (SELECT a, b, n / sum(n) OVER (PARTITION BY a) AS share FROM w),
silent AS MATERIALIZED (SELECT address FROM people WHERE address NOT IN (SELECT a FROM w)),
steps AS (
  SELECT 0 AS step, address, 1.0::DOUBLE / (SELECT count(*) FROM people) AS score FROM people
  UNION ALL
  SELECT any_value(step) + 1, address, sum(part)
  FROM (
    SELECT s.step, h.b AS address, 0.85 * s.score * h.share AS part FROM steps s JOIN shares h ON s.address = h.a
    UNION ALL
    SELECT t.step, p.address, (0.15 + 0.85 * t.silent_sum) / t.n
    FROM (SELECT any_value(step) AS step, count(*) AS n, coalesce(sum(score) FILTER (address IN (SELECT address FROM silent)), 0) AS silent_sum FROM steps) t, people p
  )
  WHERE step < 120
  GROUP BY address
)
SELECT address, score, n_received FROM steps JOIN people USING (address) WHERE step = 120
