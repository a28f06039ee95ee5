"""Reference SQL (DuckDB dialect) stating what each job returns.

Each constant is a complete query over the input tables registered as views
under their own names; timestamps come out as UTC wall-clock values without a
zone, as Spark returns them in a UTC session (``documents``, ``file_lines``, ``ingest_calls``,
``lookup_requests``, ``stored_sentences``, ``text_versions``).  They are
written for clarity, not speed: whole-document windows and plain joins that
a single machine runs fine on test-sized tables.  Tests compare every job
with its statement here.
"""

from __future__ import annotations

# Cutting rules in DuckDB terms.  ``string_split`` splits on a literal '.'
# and keeps empty pieces; RE2's ``$`` matches only at the very end of text.
_SENTENCES = (
    "CASE WHEN {v} = '' THEN [''] WHEN rtrim({v}, '.') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim({v}, '.'), '.') END"
)
_LINES = (
    "CASE WHEN {t} IS NULL OR {t} = '' THEN []::VARCHAR[] "
    "ELSE string_split(regexp_replace(regexp_replace({t}, '(\r\n|\r|\n)$', ''), '\r\n|\r', chr(10), 'g'), chr(10)) END"
)


def _sentences(v: str) -> str:
    return _SENTENCES.format(v=v)


def _text_sentences(t: str) -> str:
    return "flatten([" + _sentences("l") + " FOR l IN " + _LINES.format(t=t) + "])"


# Distinct landed lines of every call, numbered in reading order, and their sentences.
CALL_SENTENCES_CTE = f"""
calls AS (SELECT DISTINCT call_id, name_arg, called_at, landed_at FROM ingest_calls),
dlines AS (SELECT DISTINCT call_id, file_path, line_start, value FROM file_lines),
cut AS (SELECT *, {_sentences('value')} AS a FROM dlines),
numbered AS (
  SELECT *,
    coalesce(sum(len(a)) OVER (PARTITION BY call_id ORDER BY file_path, line_start
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off,
    row_number() OVER (PARTITION BY call_id ORDER BY file_path, line_start) - 1 AS line_no
  FROM cut),
exploded AS (
  SELECT call_id, file_path, line_start, off, unnest(range(len(a))) AS pos, unnest(a) AS line FROM numbered),
call_sentences AS (
  SELECT e.call_id, c.name_arg, c.called_at, e.file_path, c.name_arg AS filename,
         (e.off + e.pos)::BIGINT AS linenum, e.line
  FROM exploded e JOIN calls c USING (call_id)),
call_counts AS (
  SELECT c.call_id, c.name_arg, coalesce(n.n, 0)::BIGINT AS n_sentences
  FROM calls c LEFT JOIN (SELECT call_id, sum(len(a)) AS n FROM cut GROUP BY call_id) n USING (call_id))
"""

# Replay of all calls onto the stored table: the last writer per key wins.
REPLAY_CTE = (
    CALL_SENTENCES_CTE
    + """,
writes AS (SELECT filename, linenum, line, called_at AS v_at, call_id AS v_id FROM call_sentences),
all_rows AS (
  SELECT filename, linenum, line, NULL::TIMESTAMPTZ AS v_at, NULL::BIGINT AS v_id, 0 AS w FROM stored_sentences
  UNION ALL SELECT filename, linenum, line, v_at, v_id, 1 FROM writes),
final AS (
  SELECT filename, linenum, line, v_at, v_id FROM (
    SELECT *, row_number() OVER (PARTITION BY filename, linenum ORDER BY w DESC, v_at DESC, v_id DESC) AS rn
    FROM all_rows) WHERE rn = 1)
"""
)

# Sentences of shared documents, each standing for doc_<doc_id>.txt.
DOCUMENT_SENTENCES_CTE = f"""
doc_arrays AS (SELECT 'doc_' || doc_id || '.txt' AS filename, {_text_sentences('text')} AS a FROM documents),
doc_sentences AS (
  SELECT filename, unnest(range(len(a)))::BIGINT AS linenum, unnest(a) AS line FROM doc_arrays)
"""

VERSION_SENTENCES_CTE = f"""
version_arrays AS (SELECT text_id, name, written_at, {_text_sentences('body')} AS a FROM text_versions),
version_sentences AS (
  SELECT text_id, name, written_at, unnest(range(len(a)))::BIGINT AS linenum, unnest(a) AS line
  FROM version_arrays)
"""

# Parsed lookup requests.
VALID_REQUESTS_CTE = r"""
parsed AS (
  SELECT request_id, name, asked_at,
    CASE command WHEN '2' THEN 'point' WHEN '3' THEN 'range' WHEN '4' THEN 'file' END AS kind,
    TRY_CAST(CASE WHEN regexp_full_match(translate(arg1, '{digits_from}', '{digits_to}'), '[+-]?[0-9]+')
                  THEN translate(arg1, '{digits_from}', '{digits_to}') END AS BIGINT) AS a1,
    TRY_CAST(CASE WHEN regexp_full_match(translate(arg2, '{digits_from}', '{digits_to}'), '[+-]?[0-9]+')
                  THEN translate(arg2, '{digits_from}', '{digits_to}') END AS BIGINT) AS a2
  FROM lookup_requests),
checked AS (
  SELECT *, CASE WHEN kind IS NULL THEN 'bad_command'
                 WHEN name IS NULL THEN 'no_name'
                 WHEN kind = 'point' AND a1 IS NULL THEN 'bad_number'
                 WHEN kind = 'range' AND (a1 IS NULL OR a2 IS NULL) THEN 'bad_number' END AS reason
  FROM parsed),
requests AS (
  SELECT request_id, kind, name, asked_at, reason IS NULL AS valid, reason,
    CASE WHEN reason IS NULL AND kind IN ('point', 'range') THEN a1 END AS start,
    CASE WHEN reason IS NULL AND kind = 'range' THEN a2 WHEN reason IS NULL AND kind = 'point' THEN a1 END AS stop
  FROM checked),
valid AS (SELECT * FROM requests WHERE valid)
"""


def _valid_requests_cte() -> str:
    from sentvault.functions.text import _DIGITS_FROM, _DIGITS_TO

    return VALID_REQUESTS_CTE.replace("{digits_from}", _DIGITS_FROM).replace("{digits_to}", _DIGITS_TO)


def _answers_cte(store: str) -> str:
    return (
        _valid_requests_cte()
        + f""",
answers AS (
  SELECT v.request_id, s.filename, s.linenum, s.line FROM valid v JOIN {store} s
    ON s.filename = v.name
   AND (v.kind = 'file' OR s.linenum BETWEEN v.start AND v.stop))
"""
    )


LARGEST_DOCUMENT_CTE = """
largest AS (SELECT filename FROM stored_sentences GROUP BY filename ORDER BY count(*) DESC, filename LIMIT 1)
"""

RENDER = "concat(coalesce({p}filename, 'null'), ' ', coalesce({p}linenum::VARCHAR, 'null'), ' ', coalesce({p}line, 'null'))"


def _render(prefix: str = "") -> str:
    return RENDER.format(p=prefix)


# -- shared documents -----------------------------------------------------------

INGEST_DOCUMENTS_SQL = f"WITH {DOCUMENT_SENTENCES_CTE} SELECT filename, linenum, line FROM doc_sentences"

DOCUMENTS_SENTENCE_COUNTS_SQL = f"""
WITH {DOCUMENT_SENTENCES_CTE}
SELECT filename, len(a)::BIGINT AS n_sentences FROM doc_arrays
"""

DOCUMENT_RANGE_SLICE_SQL = f"""
WITH {DOCUMENT_SENTENCES_CTE}
SELECT filename, linenum, line, {_render()} AS rendered FROM doc_sentences
WHERE filename = 'doc_1.txt' AND linenum BETWEEN 2 AND 5 ORDER BY linenum
"""

STORE_WRITE_SQL = INGEST_DOCUMENTS_SQL

# -- text versions --------------------------------------------------------------

SPLIT_LINES_SQL = f"""
WITH v AS (SELECT text_id, {_LINES.format(t='body')} AS a FROM text_versions)
SELECT text_id, unnest(range(len(a)))::BIGINT AS line_no, unnest(a) AS line FROM v
"""

NUMBER_SENTENCES_SQL = f"WITH {VERSION_SENTENCES_CTE} SELECT text_id, linenum, line FROM version_sentences"

SENTENCE_COUNT_SQL = f"""
WITH {VERSION_SENTENCES_CTE}
SELECT text_id, name, len(a)::BIGINT AS n_sentences FROM version_arrays
"""

INGEST_TEXT_VERSIONS_SQL = f"""
WITH {VERSION_SENTENCES_CTE}
SELECT name AS filename, linenum, line FROM (
  SELECT *, row_number() OVER (PARTITION BY name, linenum ORDER BY written_at DESC, text_id DESC) AS rn
  FROM version_sentences) WHERE rn = 1
"""

STORE_UPSERT_SQL = f"""
WITH {VERSION_SENTENCES_CTE},
latest AS (
  SELECT text_id FROM (
    SELECT text_id, row_number() OVER (PARTITION BY name ORDER BY written_at DESC, text_id DESC) AS rn
    FROM text_versions) WHERE rn = 1),
fresh AS (SELECT name AS filename, linenum, line FROM version_sentences WHERE text_id IN (SELECT text_id FROM latest))
SELECT s.filename, s.linenum, s.line FROM stored_sentences s
  WHERE NOT EXISTS (SELECT 1 FROM fresh f WHERE f.filename = s.filename AND f.linenum = s.linenum)
UNION ALL SELECT filename, linenum, line FROM fresh
"""

# -- landed file lines -----------------------------------------------------------

READ_TEXT_LINES_SQL = f"""
WITH {CALL_SENTENCES_CTE}
SELECT call_id, file_path, line_start, line_no::BIGINT AS line_no, value FROM numbered
"""

SPLIT_SENTENCES_SQL = f"""
WITH {CALL_SENTENCES_CTE}
SELECT call_id, file_path, line_start, pos::BIGINT AS pos, line AS sentence FROM exploded
"""

TAG_SOURCE_SQL = f"""
WITH {CALL_SENTENCES_CTE}
SELECT l.call_id, c.name_arg AS filename, l.file_path, l.line_start, l.value FROM dlines l JOIN calls c USING (call_id)
"""

INGEST_CALL_COUNTS_SQL = f"WITH {CALL_SENTENCES_CTE} SELECT call_id, name_arg, n_sentences FROM call_counts"

INGEST_CALL_SQL = f"""
WITH {CALL_SENTENCES_CTE},
hot AS (
  SELECT l.call_id FROM dlines l JOIN calls c USING (call_id)
  GROUP BY l.call_id ORDER BY count(*) DESC, l.call_id LIMIT 1)
SELECT filename, linenum, line FROM call_sentences WHERE call_id = (SELECT call_id FROM hot)
"""

INGEST_PER_FILE_SQL = f"""
WITH {CALL_SENTENCES_CTE},
per_file AS (
  SELECT *, coalesce(sum(len(a)) OVER (PARTITION BY call_id, file_path ORDER BY line_start
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS foff
  FROM cut),
pf_exploded AS (
  SELECT call_id, file_path, foff, unnest(range(len(a))) AS pos, unnest(a) AS line FROM per_file),
rows_ AS (
  SELECT e.file_path AS filename, (e.foff + e.pos)::BIGINT AS linenum, e.line, c.called_at, c.call_id
  FROM pf_exploded e JOIN calls c USING (call_id))
SELECT filename, linenum, line FROM (
  SELECT *, row_number() OVER (PARTITION BY filename, linenum ORDER BY called_at DESC, call_id DESC) AS rn
  FROM rows_) WHERE rn = 1
"""

DIRECTORY_FILE_COUNTS_SQL = f"""
WITH {CALL_SENTENCES_CTE},
files AS (
  SELECT call_id, file_path, count(*)::BIGINT AS n_lines, sum(len(a))::BIGINT AS n_sentences
  FROM cut WHERE call_id IN (SELECT call_id FROM calls) GROUP BY call_id, file_path),
multi AS (SELECT call_id FROM files GROUP BY call_id HAVING count(*) >= 2),
ordered AS (
  SELECT *, coalesce(sum(n_sentences) OVER (PARTITION BY call_id ORDER BY file_path
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS first_
  FROM files WHERE call_id IN (SELECT call_id FROM multi))
SELECT call_id, file_path, n_lines, n_sentences,
       CASE WHEN n_sentences > 0 THEN first_::BIGINT END AS first_linenum FROM ordered
"""

# -- replay ---------------------------------------------------------------------

REPLAY_INGEST_CALLS_SQL = f"WITH {REPLAY_CTE} SELECT filename, linenum, line FROM final"

INCREMENTAL_INGEST_SQL = REPLAY_INGEST_CALLS_SQL

SENTENCE_HISTORY_SQL = f"""
WITH {REPLAY_CTE},
ordered AS (
  SELECT *, lag(line) OVER k AS prev_line, lag(1) OVER k IS NOT NULL AS existed FROM all_rows
  WINDOW k AS (PARTITION BY filename, linenum ORDER BY w, v_at, v_id))
SELECT filename, linenum, v_id AS call_id, timezone('UTC', v_at) AS called_at, line,
       (NOT existed OR prev_line IS DISTINCT FROM line) AS changed
FROM ordered WHERE w = 1
"""

CALL_EFFECTS_SQL = f"""
WITH {REPLAY_CTE},
ordered AS (
  SELECT *, lag(line) OVER k AS prev_line, lag(1) OVER k IS NOT NULL AS existed FROM all_rows
  WINDOW k AS (PARTITION BY filename, linenum ORDER BY w, v_at, v_id)),
per_call AS (
  SELECT v_id AS call_id,
    count(*) FILTER (WHERE NOT existed) AS n_added,
    count(*) FILTER (WHERE existed AND prev_line IS DISTINCT FROM line) AS n_changed,
    count(*) FILTER (WHERE existed AND prev_line IS NOT DISTINCT FROM line) AS n_unchanged
  FROM ordered WHERE w = 1 GROUP BY v_id)
SELECT c.call_id, c.name_arg, c.n_sentences,
  coalesce(p.n_added, 0)::BIGINT AS n_added, coalesce(p.n_changed, 0)::BIGINT AS n_changed,
  coalesce(p.n_unchanged, 0)::BIGINT AS n_unchanged
FROM call_counts c LEFT JOIN per_call p USING (call_id)
"""

UPSERT_DIFF_SQL = f"""
WITH {REPLAY_CTE}
SELECT f.filename, f.linenum, CASE WHEN s.filename IS NULL THEN 'added' ELSE 'changed' END AS status,
       s.line AS old_line, f.line AS new_line
FROM final f LEFT JOIN stored_sentences s USING (filename, linenum)
WHERE s.filename IS NULL OR s.line IS DISTINCT FROM f.line
"""

STALE_TAIL_REPORT_SQL = f"""
WITH {REPLAY_CTE},
last_call AS (
  SELECT name_arg, call_id AS last_call_id FROM (
    SELECT *, row_number() OVER (PARTITION BY name_arg ORDER BY called_at DESC, call_id DESC) AS rn FROM calls)
  WHERE rn = 1),
ends AS (SELECT l.name_arg AS filename, l.last_call_id, c.n_sentences
         FROM last_call l JOIN call_counts c ON c.call_id = l.last_call_id)
SELECT f.filename, f.linenum, f.line, e.last_call_id FROM final f JOIN ends e USING (filename)
WHERE f.linenum < 0 OR f.linenum >= e.n_sentences
"""

DOCUMENT_VERSIONS_SQL = f"""
WITH {CALL_SENTENCES_CTE},
per_call AS (SELECT c.*, n.n_sentences FROM calls c JOIN call_counts n USING (call_id)),
ranked AS (SELECT *, row_number() OVER (PARTITION BY name_arg ORDER BY called_at DESC, call_id DESC) AS rn FROM per_call)
SELECT name_arg, count(*)::BIGINT AS n_calls, timezone('UTC', min(called_at)) AS first_called_at,
       timezone('UTC', max(called_at)) AS last_called_at,
       max(call_id) FILTER (WHERE rn = 1) AS last_call_id, max(n_sentences) FILTER (WHERE rn = 1) AS last_count,
       max(n_sentences) AS max_count
FROM ranked GROUP BY name_arg
"""

# -- store and single lookups ---------------------------------------------------

STORE_SCAN_SQL = "SELECT filename, linenum, line FROM stored_sentences"
COMPACT_STORE_SQL = STORE_SCAN_SQL
TEXT_EXPORT_SQL = f"SELECT {_render()} AS rendered FROM stored_sentences"
RENDER_ROWS_SQL = f"SELECT filename, linenum, {_render()} AS rendered FROM stored_sentences"
KEY_BY_RENDERED_SQL = f"SELECT {_render()} AS row_key, filename, linenum, line FROM stored_sentences"

DOCUMENT_PREVIEW_SQL = """
SELECT filename, rank, linenum, line FROM (
  SELECT *, (row_number() OVER (PARTITION BY filename ORDER BY linenum) - 1)::BIGINT AS rank FROM stored_sentences)
WHERE rank < 3
"""

FILE_ROWS_SQL = f"""
WITH {LARGEST_DOCUMENT_CTE}
SELECT filename, linenum, line FROM stored_sentences WHERE filename = (SELECT filename FROM largest) ORDER BY linenum
"""

POINT_LOOKUP_SQL = f"""
WITH {LARGEST_DOCUMENT_CTE}
SELECT filename, linenum, line, {_render()} AS rendered FROM stored_sentences
WHERE filename = (SELECT filename FROM largest) AND linenum = 1
"""

RANGE_LOOKUP_SQL = f"""
WITH {LARGEST_DOCUMENT_CTE}
SELECT {_render()} AS row_key, filename, linenum, line FROM stored_sentences
WHERE filename = (SELECT filename FROM largest) AND linenum BETWEEN 0 AND 9 ORDER BY linenum
"""

FIRST_MATCH_SQL = f"""
WITH {LARGEST_DOCUMENT_CTE}
SELECT {_render()} AS rendered FROM stored_sentences
WHERE filename = (SELECT filename FROM largest) AND linenum = 1
"""

# -- request batches --------------------------------------------------------------

VALIDATE_REQUESTS_SQL = (
    "WITH " + _valid_requests_cte() + " SELECT request_id, kind, start, stop, valid, reason FROM requests"
)

RUN_REQUESTS_SQL = (
    "WITH " + _answers_cte("stored_sentences")
    + f" SELECT request_id, filename, linenum, line, {_render()} AS rendered FROM answers"
)

BATCH_POINT_LOOKUPS_SQL = (
    "WITH " + _answers_cte("stored_sentences")
    + " SELECT a.request_id, a.filename, a.linenum, a.line FROM answers a JOIN valid v USING (request_id)"
    " WHERE v.kind = 'point'"
)

BATCH_RANGE_LOOKUPS_SQL = (
    "WITH " + _answers_cte("stored_sentences")
    + f" SELECT a.request_id, {_render('a.')} AS row_key, a.filename, a.linenum, a.line"
    " FROM answers a JOIN valid v USING (request_id) WHERE v.kind = 'range' ORDER BY a.request_id, a.linenum"
)

BATCH_FILE_FETCH_SQL = (
    "WITH " + _answers_cte("stored_sentences")
    + " SELECT a.request_id, a.filename, a.linenum, a.line FROM answers a JOIN valid v USING (request_id)"
    " WHERE v.kind = 'file' ORDER BY a.request_id, a.linenum"
)

LOOKUP_ANSWER_COUNTS_SQL = (
    "WITH " + _answers_cte("stored_sentences")
    + " SELECT v.request_id, v.kind, count(a.request_id)::BIGINT AS n_rows"
    " FROM valid v LEFT JOIN answers a USING (request_id) GROUP BY v.request_id, v.kind"
)

LOOKUP_MISS_REPORT_SQL = (
    "WITH " + _answers_cte("stored_sentences")
    + """
SELECT v.request_id, v.kind, v.name,
  CASE WHEN NOT EXISTS (SELECT 1 FROM stored_sentences s WHERE s.filename = v.name) THEN 'unknown_name'
       WHEN v.kind = 'range' AND v.start > v.stop THEN 'inverted'
       ELSE 'out_of_range' END AS reason
FROM valid v WHERE NOT EXISTS (SELECT 1 FROM answers a WHERE a.request_id = v.request_id)
"""
)

CONTEXT_WINDOW_LOOKUPS_SQL = (
    "WITH " + _valid_requests_cte()
    + """
SELECT v.request_id, (s.linenum::HUGEINT - v.start)::BIGINT AS "offset", s.linenum, s.line
FROM valid v JOIN stored_sentences s ON s.filename = v.name
 AND s.linenum::HUGEINT BETWEEN v.start::HUGEINT - 2 AND v.start::HUGEINT + 2
WHERE v.kind = 'point'
"""
)

REQUEST_HOT_NAMES_SQL = (
    "WITH " + _valid_requests_cte()
    + """
SELECT row_number() OVER (ORDER BY n_requests DESC, name)::BIGINT AS rank, name, n_requests FROM (
  SELECT name, count(*)::BIGINT AS n_requests FROM valid GROUP BY name ORDER BY n_requests DESC, name LIMIT 20)
"""
)

ANSWER_REQUESTS_AFTER_REPLAY_SQL = (
    "WITH " + REPLAY_CTE + ", " + _answers_cte("final")
    + f" SELECT request_id, filename, linenum, line, {_render()} AS rendered FROM answers"
)

ASOF_LOOKUPS_SQL = (
    "WITH " + CALL_SENTENCES_CTE + ", " + _valid_requests_cte()
    + """,
pts AS (SELECT request_id, name AS filename, start AS linenum, asked_at FROM valid WHERE kind = 'point'),
seen AS (
  SELECT request_id, line FROM (
    SELECT p.request_id, w.line,
           row_number() OVER (PARTITION BY p.request_id ORDER BY w.called_at DESC, w.call_id DESC) AS rn
    FROM pts p JOIN call_sentences w USING (filename, linenum) WHERE w.called_at <= p.asked_at)
  WHERE rn = 1)
SELECT p.request_id, p.filename, p.linenum, CASE WHEN w.request_id IS NOT NULL THEN w.line ELSE s.line END AS line
FROM pts p LEFT JOIN seen w USING (request_id) LEFT JOIN stored_sentences s USING (filename, linenum)
WHERE w.request_id IS NOT NULL OR s.filename IS NOT NULL
"""
)

# -- reports ------------------------------------------------------------------------

STORE_DOCUMENT_STATS_SQL = """
SELECT filename, count(*)::BIGINT AS n_rows, min(linenum) AS min_linenum, max(linenum) AS max_linenum,
       (max(linenum) - min(linenum) + 1 - count(*))::BIGINT AS n_missing,
       count(*) FILTER (WHERE line = '')::BIGINT AS n_empty, count(*) FILTER (WHERE line IS NULL)::BIGINT AS n_null,
       coalesce(sum(length(line)), 0)::BIGINT AS n_chars
FROM stored_sentences GROUP BY filename
"""

STORE_INTEGRITY_CHECK_SQL = """
SELECT * FROM (
  SELECT filename, min(linenum) = 0 AS starts_at_zero,
    (CASE WHEN max(linenum) >= 0 THEN max(linenum) + 1 - count(*) FILTER (WHERE linenum >= 0) ELSE 0 END)::BIGINT
      AS n_missing,
    count(*) FILTER (WHERE linenum < 0)::BIGINT AS n_negative,
    count(*) FILTER (WHERE line IS NULL)::BIGINT AS n_null_lines,
    count(*) FILTER (WHERE contains(line, '.'))::BIGINT AS n_period_lines
  FROM stored_sentences GROUP BY filename)
WHERE NOT starts_at_zero OR n_missing > 0 OR n_negative > 0 OR n_null_lines > 0 OR n_period_lines > 0
"""

TOP_LONGEST_SENTENCES_SQL = """
SELECT row_number() OVER (ORDER BY n_chars DESC, filename, linenum)::BIGINT AS rank, filename, linenum, n_chars
FROM (SELECT filename, linenum, length(line)::BIGINT AS n_chars FROM stored_sentences WHERE line IS NOT NULL
      ORDER BY n_chars DESC, filename, linenum LIMIT 20)
"""

FREQUENT_SENTENCES_TOPK_SQL = """
SELECT row_number() OVER (ORDER BY n_rows DESC, line)::BIGINT AS rank, line, n_rows, n_files
FROM (SELECT line, count(*)::BIGINT AS n_rows, count(DISTINCT filename)::BIGINT AS n_files
      FROM stored_sentences WHERE line IS NOT NULL GROUP BY line ORDER BY n_rows DESC, line LIMIT 20)
"""

SENTENCE_LENGTH_STATS_SQL = """
SELECT filename, count(*)::BIGINT AS n_lines, min(length(line))::BIGINT AS min_chars,
       max(length(line))::BIGINT AS max_chars, avg(length(line))::DOUBLE AS mean_chars
FROM stored_sentences WHERE line IS NOT NULL GROUP BY filename
"""

REBUILD_DOCUMENT_TEXT_SQL = """
SELECT filename, count(*)::BIGINT AS n_rows, string_agg(coalesce(line, ''), '.' ORDER BY linenum) AS text
FROM stored_sentences GROUP BY filename
"""

REPLACEMENT_CHAR_REPORT_SQL = """
SELECT call_id, file_path, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE contains(value, chr(65533)))::BIGINT AS n_bad_lines
FROM (SELECT DISTINCT call_id, file_path, line_start, value FROM file_lines)
GROUP BY call_id, file_path HAVING count(*) FILTER (WHERE contains(value, chr(65533))) > 0
"""

INPUT_HYGIENE_REPORT_SQL = """
WITH l AS (SELECT call_id, count(*) - count(DISTINCT (file_path, line_start)) AS extra FROM file_lines GROUP BY call_id),
c AS (SELECT call_id, count(*) - 1 AS extra FROM ingest_calls GROUP BY call_id),
j AS (SELECT coalesce(l.call_id, c.call_id) AS call_id, c.call_id IS NULL AS orphan,
             coalesce(c.extra, 0)::BIGINT AS extra_call_rows, coalesce(l.extra, 0)::BIGINT AS extra_line_rows
      FROM l FULL JOIN c USING (call_id))
SELECT * FROM j WHERE orphan OR extra_call_rows > 0 OR extra_line_rows > 0
"""

OUT_OF_ORDER_CALLS_SQL = """
WITH c AS (SELECT DISTINCT call_id, name_arg, called_at, landed_at FROM ingest_calls)
SELECT a.call_id, a.name_arg, timezone('UTC', a.called_at) AS called_at, timezone('UTC', a.landed_at) AS landed_at,
       count(*)::BIGINT AS n_overtaking,
       bool_or(b.name_arg = a.name_arg) AS same_name
FROM c a JOIN c b ON b.called_at > a.called_at AND b.landed_at < a.landed_at
GROUP BY a.call_id, a.name_arg, a.called_at, a.landed_at
"""

ALIAS_NAMES_REPORT_SQL = r"""
WITH s AS (SELECT DISTINCT filename AS name FROM stored_sentences),
c AS (SELECT DISTINCT name_arg AS name FROM ingest_calls),
n AS (SELECT coalesce(s.name, c.name) AS name,
             CASE WHEN s.name IS NOT NULL AND c.name IS NOT NULL THEN 'both'
                  WHEN s.name IS NOT NULL THEN 'store' ELSE 'call' END AS source
      FROM s FULL JOIN c USING (name)),
k AS (SELECT *, lower(regexp_replace(regexp_replace(
         regexp_replace(name, '^[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'),
         '^(\./)+', ''), '/+', '/', 'g')) AS cleaned FROM n)
SELECT cleaned, name, source, count(*) OVER (PARTITION BY cleaned)::BIGINT AS n_variants FROM k
QUALIFY n_variants >= 2
"""

# -- streaming jobs (their final results) ---------------------------------------------

STREAM_INGEST_CALLS_SQL = REPLAY_INGEST_CALLS_SQL
STREAM_INGEST_TEXT_VERSIONS_SQL = INGEST_TEXT_VERSIONS_SQL
STREAM_LOOKUP_ANSWERS_SQL = RUN_REQUESTS_SQL

HOURLY_REQUEST_VOLUME_SQL = (
    "WITH " + _valid_requests_cte()
    + """
SELECT timezone('UTC', to_timestamp(floor(epoch(asked_at) / 3600) * 3600)) AS hour_start, count(*)::BIGINT AS n_requests,
  count(*) FILTER (WHERE NOT valid)::BIGINT AS n_invalid,
  count(*) FILTER (WHERE valid AND kind = 'point')::BIGINT AS n_point,
  count(*) FILTER (WHERE valid AND kind = 'range')::BIGINT AS n_range,
  count(*) FILTER (WHERE valid AND kind = 'file')::BIGINT AS n_file
FROM requests GROUP BY 1
"""
)

HOURLY_INGEST_VOLUME_SQL = f"""
WITH {CALL_SENTENCES_CTE}
SELECT timezone('UTC', to_timestamp(floor(epoch(c.called_at) / 3600) * 3600)) AS hour_start, count(*)::BIGINT AS n_calls,
  sum(n.n_sentences)::BIGINT AS n_sentences,
  count(*) FILTER (WHERE c.landed_at > c.called_at + INTERVAL 1 HOUR)::BIGINT AS n_late
FROM calls c JOIN call_counts n USING (call_id) GROUP BY 1
"""

PASSAGES_SQL = """
SELECT r.request_id, s.filename, s.linenum, s.line
FROM passage_requests r JOIN stored_sentences s
  ON s.filename = r.filename AND s.linenum BETWEEN r.start_linenum AND r.stop_linenum
"""

VERSION_TEXT_CHANGES_SQL = f"""
WITH v AS (
  SELECT text_id, name, body, lag(text_id) OVER (PARTITION BY name ORDER BY written_at, text_id) AS prev_id FROM text_versions),
s AS (SELECT text_id, unnest({_text_sentences('body')}) AS line FROM v),
c AS (SELECT text_id, line, count(*) AS n FROM s GROUP BY ALL),
k AS (SELECT v.text_id, v.name, v.prev_id, c.line FROM v JOIN c ON c.text_id IN (v.text_id, v.prev_id) GROUP BY ALL)
SELECT k.text_id, k.name, k.line, coalesce(b.n, 0)::BIGINT AS n_before, coalesce(a.n, 0)::BIGINT AS n_after
FROM k LEFT JOIN c a ON a.text_id = k.text_id AND a.line = k.line
       LEFT JOIN c b ON b.text_id = k.prev_id AND b.line = k.line
WHERE coalesce(b.n, 0) != coalesce(a.n, 0)
"""

WORD_INDEX_SQL = r"""
WITH w AS (
  SELECT filename, linenum, unnest(regexp_extract_all(line, '[\p{L}\p{M}\p{N}]+')) AS word FROM stored_sentences)
SELECT lower(word) AS word, filename, linenum, count(*)::BIGINT AS n_times FROM w GROUP BY ALL
"""

WITHDRAW_PASSAGES_SQL = """
SELECT filename, linenum, line FROM stored_sentences s
WHERE NOT EXISTS (SELECT 1 FROM passage_requests r WHERE r.filename = s.filename AND s.linenum BETWEEN r.start_linenum AND r.stop_linenum)
"""

FIND_QUOTATIONS_SQL = rf"""
WITH {VERSION_SENTENCES_CTE},
p AS (
  SELECT text_id, linenum AS text_linenum, [lower(w) FOR w IN regexp_extract_all(line, '[\p{{L}}\p{{M}}\p{{N}}]+')] AS w FROM version_sentences),
q AS (
  SELECT filename, linenum, [lower(w) FOR w IN regexp_extract_all(line, '[\p{{L}}\p{{M}}\p{{N}}]+')] AS w FROM stored_sentences),
places AS (SELECT filename, linenum, w, unnest(range(len(w) - 3)) AS i FROM q WHERE len(w) >= 4)
SELECT text_id, text_linenum, filename, linenum, min(i)::BIGINT AS word_pos
FROM places JOIN (SELECT * FROM p WHERE len(w) >= 4) p ON places.w[i + 1 : i + 4] = p.w[1:4] AND places.w[i + 1 : i + len(p.w)] = p.w
GROUP BY ALL
"""

DOCUMENT_KEYWORDS_SQL = rf"""
WITH entries AS ({WORD_INDEX_SQL}),
f AS (SELECT filename, word, sum(n_times)::BIGINT AS n_times FROM entries GROUP BY ALL),
d AS (SELECT word, count(*) AS n_files FROM f GROUP BY word),
s AS (
  SELECT filename, word, n_times, n_files, round(n_times * ln((SELECT count(DISTINCT filename) FROM f)::DOUBLE / n_files), 6) AS score
  FROM f JOIN d USING (word) WHERE n_files < (SELECT count(DISTINCT filename) FROM f))
SELECT filename, rank, word, n_times, n_files, score FROM (
  SELECT *, row_number() OVER (PARTITION BY filename ORDER BY score DESC, word) AS rank FROM s) WHERE rank <= 10
"""

INGEST_SESSIONS_SQL = """
WITH c AS (SELECT DISTINCT call_id, host, called_at, name_arg, landed_at FROM ingest_calls),
o AS (
  SELECT *, called_at - lag(called_at) OVER (PARTITION BY host ORDER BY called_at, call_id) <= INTERVAL 30 MINUTE AS follows FROM c),
n AS (
  SELECT *, sum(CASE WHEN follows THEN 0 ELSE 1 END) OVER (PARTITION BY host ORDER BY called_at, call_id) AS nth FROM o)
SELECT host, min(called_at) AS started_at, max(called_at) AS ended_at, count(*)::BIGINT AS n_calls,
  count(DISTINCT name_arg)::BIGINT AS n_names, max(landed_at) AS last_landed_at
FROM n GROUP BY host, nth
"""

ANSWERS_MISSING_CALLS_SQL = (
    "WITH " + _valid_requests_cte() + """
SELECT l.request_id, c.call_id, l.name, l.asked_at, c.called_at, c.landed_at
FROM lookup_requests l JOIN requests r USING (request_id)
JOIN (SELECT DISTINCT call_id, name_arg, called_at, landed_at FROM ingest_calls) c
  ON c.name_arg = l.name AND c.called_at <= l.asked_at AND l.asked_at < c.landed_at
WHERE r.valid
"""
)

RANKED_SEARCH_SQL = rf"""
WITH r AS (
  SELECT filename, linenum, line, [lower(w) FOR w IN regexp_extract_all(line, '[\p{{L}}\p{{M}}\p{{N}}]+')] AS words
  FROM ({INGEST_DOCUMENTS_SQL})),
rows AS (SELECT * FROM r WHERE len(words) > 0),
size AS (SELECT count(*) AS total, avg(len(words)) AS mean FROM rows),
f AS (SELECT filename, linenum, len(words) AS l, word, count(*) AS f FROM (SELECT *, unnest(words) AS word FROM rows) GROUP BY ALL),
n AS (SELECT word, count(*) AS n FROM f GROUP BY word),
q AS (SELECT DISTINCT item_id, lower(unnest(regexp_extract_all(text, '[\p{{L}}\p{{M}}\p{{N}}]+'))) AS word FROM benchmark),
s AS (
  SELECT item_id, filename, linenum,
    round(sum(ln(1 + (total - n + 0.5::DOUBLE) / (n + 0.5::DOUBLE)) * 2.2::DOUBLE * f / (f + 1.2::DOUBLE * (0.25::DOUBLE + 0.75::DOUBLE * l / mean))), 6) AS score
  FROM q JOIN f USING (word) JOIN n USING (word), size GROUP BY ALL)
SELECT item_id, rank, filename, linenum, line, score FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, filename, linenum) AS rank FROM s)
JOIN rows USING (filename, linenum) WHERE rank <= 10
"""

FRAGMENT_SEARCH_SQL = rf"""
WITH entries AS ({WORD_INDEX_SQL}),
v AS (SELECT DISTINCT word FROM entries),
f AS (
  SELECT DISTINCT lower(w) AS fragment FROM (SELECT unnest(regexp_extract_all(body, '[\p{{L}}\p{{M}}\p{{N}}]+')) AS w FROM text_versions)
  WHERE lower(w) NOT IN (SELECT word FROM v)),
held AS (SELECT DISTINCT fragment, filename, linenum FROM f JOIN v ON contains(word, fragment) JOIN entries USING (word))
SELECT fragment, count(*) AS n_rows, min((filename, linenum))[1] AS first_filename, min((filename, linenum))[2] AS first_linenum
FROM held GROUP BY fragment
"""
