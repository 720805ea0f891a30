"""DuckDB SQL stating the results of the access-log queries, over a view ``access_feed``.

Parsing uses DuckDB's own regular-expression engine on the same line pattern;
windows are formed by giving every row each of its windows explicitly (no
panes), and the incremental-window variants by a dense grid of slides joined to
per-slide counts, so these statements check the Spark plans independently.
"""

from loglens.functions.access_format import LENIENT_LINE_PATTERN, LINE_PATTERN


def _avg(total: str, count: str) -> str:
    return f"(CASE WHEN {count} > 0 THEN sign({total}) * ((abs({total}) * 200 + {count}) // (2 * {count})) / 100.0 END)"


def _sql_text(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


_NAMES = "['ip', 'client', 'remote_user', 'tm', 'request', 'status', 'bytes', 'referer', 'agent']"


def _parsed(pattern: str, apply_offset: bool = False) -> str:
    local = "try_strptime(split_part(g.tm, ' ', 1), '%d/%b/%Y:%H:%M:%S')"
    if apply_offset:
        off = "substr(g.tm, strpos(g.tm, ' ') + 1)"
        ts = f"""CASE WHEN strpos(g.tm, ' ') = 0 THEN {local}
             WHEN regexp_full_match({off}, '[+-][0-9]{{4}}')
             THEN {local} - to_seconds((CASE WHEN substr({off}, 1, 1) = '-' THEN -1 ELSE 1 END)
                  * (CAST(substr({off}, 2, 2) AS BIGINT) * 3600 + CAST(substr({off}, 4, 2) AS BIGINT) * 60)) END"""
    else:
        ts = local
    p = _sql_text(pattern)
    return f"""
matched AS (
    SELECT "partition", "offset", kafka_ts, regexp_extract(value, {p}, {_NAMES}) AS g
    FROM access_feed WHERE coalesce(regexp_full_match(value, {p}), false)
),
parsed_all AS (
    SELECT "partition", "offset", kafka_ts,
        nullif(g.ip, '') AS ip, g.client AS client, g.remote_user AS remote_user,
        {ts} AS ts,
        g.request AS request, CAST(g.status AS INTEGER) AS status,
        coalesce(CASE WHEN regexp_full_match(g.bytes, '[+-]?[0-9]+') THEN TRY_CAST(g.bytes AS BIGINT) END, 0) AS bytes,
        g.referer AS referer, g.agent AS agent
    FROM matched
),
parsed AS (
    SELECT *, epoch_us(ts) // 1000000 AS s,
        CASE WHEN len(string_split(rtrim(request, ' '), ' ')) = 3
             THEN string_split(rtrim(request, ' '), ' ')[2] END AS url
    FROM parsed_all WHERE ts IS NOT NULL
)"""


_COLUMNS = "ip, client, remote_user, ts, request, status, bytes, referer, agent"

PARSED_ACCESS_LOG = "WITH " + _parsed(LINE_PATTERN) + f"\nSELECT {_COLUMNS} FROM parsed\n"

PARSED_ACCESS_LOG_LENIENT = "WITH " + _parsed(LENIENT_LINE_PATTERN) + f"\nSELECT {_COLUMNS} FROM parsed\n"

PARSED_ACCESS_LOG_OFFSET_APPLIED = "WITH " + _parsed(LINE_PATTERN, True) + f"\nSELECT {_COLUMNS} FROM parsed\n"

ACCESS_LOG_WITH_URL = "WITH " + _parsed(LINE_PATTERN) + f"\nSELECT {_COLUMNS}, url FROM parsed WHERE url IS NOT NULL\n"

REJECTED_ACCESS_MESSAGES = "WITH " + _parsed(LINE_PATTERN) + """
SELECT f."partition", f."offset", f.value FROM access_feed f
WHERE NOT EXISTS (SELECT 1 FROM parsed p WHERE p."partition" = f."partition" AND p."offset" = f."offset")
"""

TOPIC_LINES = "SELECT value FROM access_feed\n"

_MONITOR_CLASS = """CASE WHEN status BETWEEN 200 AND 299 THEN '2xx Success'
    WHEN status BETWEEN 300 AND 399 THEN '3xx Redirection'
    WHEN status BETWEEN 400 AND 499 THEN '4xx Client error'
    ELSE '5xx Server error' END"""


def _ts(seconds: str) -> str:
    return f"make_timestamp(({seconds}) * 1000000)"


def _monitor_rows(label: str, where: str = "true", visitor: str = "(ip, agent)", seconds: str = "s") -> str:
    # Every row in each of its 30 windows: starts at multiples of 10 s in (s - 300, s].
    return f"""
spread AS (
    SELECT ({seconds}) // 10 * 10 - 10 * j AS ws, {label} AS label, ip, agent, bytes
    FROM parsed CROSS JOIN range(30) AS t(j) WHERE {where}
),
monitor AS (
    SELECT {_ts('ws')} AS window_start, {_ts('ws + 300')} AS window_end, label,
        count(*)::BIGINT AS hits, sum(bytes)::BIGINT AS tx_amount,
        {_avg('sum(bytes)', 'count(*)')} AS avg_tx,
        count(DISTINCT {visitor})::BIGINT AS visitors
    FROM spread GROUP BY ws, label
)"""


def _monitor(label: str, where: str = "true", visitor: str = "(ip, agent)", seconds: str = "s") -> str:
    return "WITH " + _parsed(LINE_PATTERN) + "," + _monitor_rows(label, where, visitor, seconds) + "\nSELECT * FROM monitor\n"


STATUS_MONITOR = _monitor(_MONITOR_CLASS)
URL_MONITOR = _monitor("url", "url IS NOT NULL")
IP_MONITOR = _monitor("ip", visitor="agent")
NOT_FOUND_MONITOR = _monitor("url", "url IS NOT NULL AND status = 404")
STATUS_MONITOR_BY_ARRIVAL = _monitor(_MONITOR_CLASS, seconds="epoch_us(kafka_ts) // 1000000")

_RANK = "row_number() OVER (PARTITION BY window_start ORDER BY hits DESC, label ASC NULLS FIRST)::INTEGER"


def _ranked(monitor_sql: str, k: int | None) -> str:
    limit = f" QUALIFY rank <= {k}" if k else ""
    return (
        "WITH m AS (" + monitor_sql + ")\n"
        f"SELECT window_start, window_end, {_RANK} AS rank, label, hits, tx_amount, avg_tx, visitors FROM m{limit}\n"
    )


STATUS_MONITOR_RANKED = _ranked(STATUS_MONITOR, None)
TOP_URLS_PER_WINDOW = _ranked(URL_MONITOR, 15)
TOP_IPS_PER_WINDOW = _ranked(IP_MONITOR, 15)
TOP_NOT_FOUND_PER_WINDOW = _ranked(NOT_FOUND_MONITOR, 15)

COMMON_MONITORS = (
    "SELECT 'status' AS monitor, * FROM (" + STATUS_MONITOR + ")\nUNION ALL\n"
    "SELECT 'url' AS monitor, * FROM (" + URL_MONITOR + ")\nUNION ALL\n"
    "SELECT 'ip' AS monitor, * FROM (" + IP_MONITOR + ")\nUNION ALL\n"
    "SELECT 'not_found' AS monitor, * FROM (" + NOT_FOUND_MONITOR + ")\n"
)


def _dos(seconds: str) -> str:
    return "WITH " + _parsed(LINE_PATTERN) + f"""
SELECT {_ts('ws')} AS window_start, {_ts('ws + 60')} AS window_end, count(*)::BIGINT AS errors,
       'Dos Attack!' AS message
FROM (SELECT ({seconds}) // 5 * 5 - 5 * j AS ws FROM parsed CROSS JOIN range(12) AS t(j)
      WHERE status BETWEEN 400 AND 599)
GROUP BY ws HAVING count(*) > 50
"""


DOS_ALERTS = _dos("s")
DOS_ALERTS_BY_ARRIVAL = _dos("epoch_us(kafka_ts) // 1000000")

_BRUTE_FORCE_WINDOWS = """
bf AS (
    SELECT ws, ip, count(*)::BIGINT AS errors
    FROM (SELECT s // 10 * 10 - 10 * j AS ws, ip FROM parsed CROSS JOIN range(60) AS t(j)
          WHERE status BETWEEN 400 AND 599)
    GROUP BY ws, ip HAVING count(*) > 30
)"""

BRUTE_FORCE_ALERTS = "WITH " + _parsed(LINE_PATTERN) + "," + _BRUTE_FORCE_WINDOWS + f"""
SELECT {_ts('ws')} AS window_start, {_ts('ws + 600')} AS window_end, ip, errors, 'Brute force attack!' AS message
FROM bf
"""

ATTACK_INCIDENTS = ("WITH " + _parsed(LINE_PATTERN) + "," + _BRUTE_FORCE_WINDOWS + f""",
alerts AS (
    SELECT 'Brute force attack!' AS message, ip, ws, ws + 600 AS we, errors, 10 AS slide FROM bf
    UNION ALL
    SELECT 'Dos Attack!', NULL, ws, ws + 60, count(*), 5
    FROM (SELECT s // 5 * 5 - 5 * j AS ws FROM parsed CROSS JOIN range(12) AS t(j) WHERE status BETWEEN 400 AND 599)
    GROUP BY ws HAVING count(*) > 50
),
numbered AS (SELECT *, ws - slide * row_number() OVER (PARTITION BY message, ip ORDER BY ws) AS run FROM alerts),
runs AS (
    SELECT message, ip, min(ws) AS a, max(we) AS b, count(*) AS alerts, max(errors) AS peak_errors FROM numbered GROUP BY message, ip, run
)
SELECT message, r.ip, {_ts('a')} AS started, {_ts('b')} AS ended, alerts, peak_errors::BIGINT AS peak_errors,
       count(*) FILTER (status BETWEEN 400 AND 599) AS errors, count(*) FILTER (status BETWEEN 200 AND 399) AS successes
FROM runs r JOIN parsed p ON p.s >= a AND p.s < b AND (message = 'Dos Attack!' OR p.ip IS NOT DISTINCT FROM r.ip)
GROUP BY ALL
""").replace("access_feed", "attack_feed")

IP_BLACKLIST = "WITH " + _parsed(LINE_PATTERN) + "," + _BRUTE_FORCE_WINDOWS + f"""
SELECT ip, {_ts('min(ws) + 600')} AS first_listed FROM bf GROUP BY ip
"""

CUMULATIVE_BRUTE_FORCE_ALERTS = "WITH " + _parsed(LINE_PATTERN) + """,
errs AS (SELECT ip, (s // 10 + 1) * 10 AS pe FROM parsed WHERE status BETWEEN 400 AND 599),
horizon AS (SELECT (max(s) // 10 + 1) * 10 AS u FROM parsed),
firsts AS (SELECT ip, min(pe) AS f FROM errs GROUP BY ip),
grid AS (SELECT firsts.ip, g.t FROM firsts CROSS JOIN horizon CROSS JOIN generate_series(firsts.f, horizon.u, 10) AS g(t)),
counts AS (SELECT ip, pe, count(*) AS n FROM errs GROUP BY ip, pe),
dense AS (
    SELECT grid.ip, grid.t, coalesce(counts.n, 0) AS n
    FROM grid LEFT JOIN counts ON counts.ip IS NOT DISTINCT FROM grid.ip AND counts.pe = grid.t
),
cum AS (SELECT ip, t, sum(n) OVER (PARTITION BY ip ORDER BY t) AS e FROM dense),
scored AS (
    SELECT a.ip, a.t, a.e + coalesce(b.e, 0) AS score
    FROM cum a LEFT JOIN cum b ON b.ip IS NOT DISTINCT FROM a.ip AND b.t = a.t - 600
)
SELECT make_timestamp((t - 600) * 1000000) AS window_start, make_timestamp(t * 1000000) AS window_end, ip,
       score::BIGINT AS errors, 'Brute force attack!' AS message
FROM scored WHERE score > 30
"""


def _cumulative(label: str, where: str = "true", visitor: str = "ip, agent") -> str:
    return "WITH " + _parsed(LINE_PATTERN) + f""",
horizon AS (SELECT (max(s) // 10 + 1) * 10 AS u FROM parsed),
keyed AS (SELECT {label} AS label, {visitor}, bytes, (s // 10 + 1) * 10 AS pe FROM parsed WHERE {where}),
firsts AS (SELECT label, min(pe) AS f FROM keyed GROUP BY label),
grid AS (SELECT firsts.label, g.t FROM firsts CROSS JOIN horizon CROSS JOIN generate_series(firsts.f, horizon.u, 10) AS g(t)),
panes AS (SELECT label, pe, count(*) AS h, sum(bytes) AS b FROM keyed GROUP BY label, pe),
first_seen AS (
    SELECT label, fpe, count(*) AS nv
    FROM (SELECT label, min(pe) AS fpe FROM keyed GROUP BY label, {visitor})
    GROUP BY label, fpe
),
dense AS (
    SELECT grid.label, grid.t, coalesce(panes.h, 0) AS h, coalesce(panes.b, 0) AS b, coalesce(first_seen.nv, 0) AS nv
    FROM grid
    LEFT JOIN panes ON panes.label IS NOT DISTINCT FROM grid.label AND panes.pe = grid.t
    LEFT JOIN first_seen ON first_seen.label IS NOT DISTINCT FROM grid.label AND first_seen.fpe = grid.t
),
totals AS (
    SELECT label, t,
        sum(h) OVER (PARTITION BY label ORDER BY t RANGE BETWEEN 290 PRECEDING AND CURRENT ROW) AS hits,
        sum(b) OVER (PARTITION BY label ORDER BY t RANGE BETWEEN 290 PRECEDING AND CURRENT ROW) AS tx_amount,
        sum(nv) OVER (PARTITION BY label ORDER BY t ROWS UNBOUNDED PRECEDING) AS visitors
    FROM dense
)
SELECT make_timestamp((t - 300) * 1000000) AS window_start, make_timestamp(t * 1000000) AS window_end, label,
       hits::BIGINT AS hits, tx_amount::BIGINT AS tx_amount, {_avg('tx_amount::BIGINT', 'hits::BIGINT')} AS avg_tx,
       visitors::BIGINT AS visitors
FROM totals
"""


CUMULATIVE_STATUS_MONITOR = _cumulative(_MONITOR_CLASS)
CUMULATIVE_URL_MONITOR = _cumulative("url", "url IS NOT NULL")
CUMULATIVE_IP_MONITOR = _cumulative("ip", visitor="agent")
CUMULATIVE_NOT_FOUND_MONITOR = _cumulative("url", "url IS NOT NULL AND status = 404")

ERROR_RECORDS = "WITH " + _parsed(LINE_PATTERN) + f"\nSELECT {_COLUMNS} FROM parsed WHERE status BETWEEN 400 AND 599\n"

VISITS = "WITH " + _parsed(LINE_PATTERN) + """,
marked AS (
    SELECT *, coalesce(s - lag(s) OVER w > 1800, false)::INTEGER AS fresh FROM parsed
    WINDOW w AS (PARTITION BY ip, agent ORDER BY ts, "partition", "offset")
),
numbered AS (
    SELECT *, sum(fresh) OVER (PARTITION BY ip, agent ORDER BY ts, "partition", "offset") AS visit FROM marked
)
SELECT ip, agent, min(ts) AS visit_start, max(ts) AS visit_end, count(*)::BIGINT AS hits, sum(bytes)::BIGINT AS tx_amount,
    count(*) FILTER (status BETWEEN 400 AND 599)::BIGINT AS errors, count(DISTINCT url)::BIGINT AS pages,
    first(url ORDER BY ts, "partition", "offset") FILTER (url IS NOT NULL) AS entry_url,
    last(url ORDER BY ts, "partition", "offset") FILTER (url IS NOT NULL) AS exit_url
FROM numbered GROUP BY ip, agent, visit
"""
