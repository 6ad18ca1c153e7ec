"""Reusable pieces of the DuckDB statements that state what jobs return.

Each job module keeps its own statement as a top-level constant beside the job;
these fragments spell out the shared rules once: distinct records, and the
committed offsets of a feed's current checkpoint file.  Tables are read as
views named after the tables; ``offset`` and ``partition`` are quoted because
they are SQL keywords.
"""

# Distinct records of the log: copies share topic, partition and offset.
RECORDS_CTE = """recs AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "key", "value", "timestamp"
  FROM log_records)"""


def lines_cte(name: str = "parsed") -> str:
    """Every checkpoint line trimmed, split on its feed's delimiter and parsed."""
    return f"""{name} AS (
  SELECT c.feed, c.file, c.written_at, c.line_no, c.line, f.topic, f.part_num,
         regexp_replace(c.line, '^[ \\r]+|[ \\r]+$', '', 'g') AS t,
         string_split(regexp_replace(c.line, '^[ \\r]+|[ \\r]+$', '', 'g'), f.delimiter) AS parts
  FROM checkpoint_lines c JOIN feeds f USING (feed)),
{name}2 AS (
  SELECT *,
         CASE WHEN len(parts) = 2 AND regexp_full_match(parts[1], '[+-]?[0-9]+')
              THEN TRY_CAST(parts[1] AS INTEGER) END AS p,
         CASE WHEN len(parts) = 2 AND regexp_full_match(parts[2], '[+-]?[0-9]+')
              THEN TRY_CAST(parts[2] AS BIGINT) END AS o
  FROM {name})"""


def committed_cte(feed: str) -> str:
    """``committed(partition, committed)`` from the feed's current file."""
    return f"""{lines_cte()},
cur AS (
  SELECT file FROM checkpoint_lines WHERE feed = '{feed}'
  ORDER BY written_at DESC, file DESC LIMIT 1),
committed AS (
  SELECT p AS "partition", arg_max(o, line_no) AS committed
  FROM parsed2
  WHERE feed = '{feed}' AND file = (SELECT file FROM cur)
    AND p IS NOT NULL AND o IS NOT NULL AND p < part_num
  GROUP BY p)"""
